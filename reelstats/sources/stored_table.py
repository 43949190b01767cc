"""Parquet tables with atomic, idempotent commits.

Each commit writes its data to a new directory and then creates an empty marker file in
``_commits``. Readers only see committed directories, so an interrupted job leaves the previous
version intact, and a write whose label is already committed is skipped. Nothing is renamed or
deleted, which suits object stores. Each table supports a single writer at a time.
"""

import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from reelstats.operators.pruning import in_batch_values
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import estimated_bytes, can_broadcast
from reelstats.sources.files import exists, join_path, list_names, touch

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED = "_deleted"

DataFrameFilter = Callable[[DataFrame], DataFrame]

_COMMITS, _ANNOUNCED = "_commits", "_announced"

# Commit kinds: plain rows, the delta from one upsert, or a compaction of earlier commits.
ROWS = "rows"
CHANGES = "changes"
MERGED = "merged"

# Compaction rewrites the base snapshot once the deltas reach this fraction of its size.
_REWRITE_SHARE = 0.25

# Parquet page row limit. A page is the smallest unit a reader can fetch from a sorted file.
_ROWS_PER_PAGE = 1000

# Number of append commits that are compacted into one.
_FAN_IN = 16


class _Commit(NamedTuple):
    folder: str
    label: str

    @property
    def kind(self) -> str:
        return self.folder.split("-")[1]


@dataclass(frozen=True)
class StoredTable:
    """Base class that manages a table's commit log and writes new commits."""

    spark: SparkSession
    path: str
    schema: str
    _known: list[_Commit] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def labels(self) -> list[str]:
        """Return the labels committed so far, oldest first."""
        return [commit.label for commit in self._commits() if commit.label]

    def _commits(self) -> list[_Commit]:
        """Return all commits, refreshing the cached log only if a newer commit was announced."""
        if not self._known or exists(self.spark, self._announcement(len(self._known))):
            log_dir = join_path(self.path, _COMMITS)
            entries = (name.partition("_") for name in list_names(self.spark, log_dir))
            self._known[:] = [
                _Commit(folder, unquote(label)) for folder, _, label in entries
            ]
        return list(self._known)

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        """Write ``df``, dropping columns outside the table schema, and record the commit."""
        folder = self._new_folder(kind)
        self._writer(df, kind).parquet(join_path(self.path, folder))
        self._record(folder, label)

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        return df.to(StructType.fromDDL(self.schema)).write

    def _new_folder(self, kind: str) -> str:
        return f"{len(self._commits()):010d}-{kind}-{uuid.uuid4().hex}"

    def _announcement(self, version: int) -> str:
        return join_path(self.path, _ANNOUNCED, str(version))

    def _record(self, folder: str, label: str) -> None:
        previous_commits = self._commits()
        if not exists(
            self.spark, marker_path := self._announcement(len(previous_commits))
        ):
            touch(self.spark, marker_path)
        touch(
            self.spark,
            join_path(self.path, _COMMITS, f"{folder}_{quote(label, safe='')}"),
        )
        # Replace rather than append: a reader thread may have cached this commit already.
        self._known[:] = [*previous_commits, _Commit(folder, label)]

    def _scan(self, commits: Sequence[_Commit], schema: str) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (join_path(self.path, commit.folder) for commit in commits)
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class _CompactedTable(StoredTable, ABC):
    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to expire."""
        stale_commits = set(self._commits()) - set(self._live_commits())
        return sorted(join_path(self.path, commit.folder) for commit in stale_commits)

    @abstractmethod
    def _live_commits(self) -> list[_Commit]:
        """Return the commits that make up the current table version."""


class AppendTable(_CompactedTable):
    """An append-only table with tiered compaction: every 16 commits in a tier merge into one."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` is already committed."""
        if label in self.labels():
            return
        while full_tiers := [
            tier for tier in self._generations() if len(tier) >= _FAN_IN
        ]:
            self._commit(self._scan(full_tiers[0], self.schema), MERGED, "")
        self._commit(df, ROWS, label)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._scan(self._live_commits(), self.schema)

    def _live_commits(self) -> list[_Commit]:
        return [commit for tier in self._generations() for commit in tier]

    def _generations(self) -> list[list[_Commit]]:
        """Group the live commits by compaction tier. Each merge consumes the lowest full tier."""
        tiers = defaultdict(list)
        for commit in self._commits():
            level = 0
            if commit.kind == MERGED:
                level = 1 + min(n for n, tier in tiers.items() if len(tier) >= _FAN_IN)
                tiers[level - 1].clear()
            tiers[level].append(commit)
        return list(tiers.values())


@dataclass(frozen=True)
class KeyedTable(_CompactedTable):
    """A merge-on-read table with one row per primary key, given by the non-null ``keys`` columns.

    An upsert writes only the changed rows as a delta, which readers merge with the base snapshot.
    Compaction runs once ``compact_after`` deltas have accumulated. Files are sorted by key, so a
    predicate on the first key column can skip Parquet pages that cannot match.
    """

    keys: tuple[str, ...]
    compact_after: int = 16

    def read(self, prefilter: DataFrameFilter = lambda df: df) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame.

        ``prefilter`` is applied before row versions are merged, so excluded rows are not shuffled.
        If it keeps a row, it must also keep all later versions of that row.
        """
        base_df, deltas = self._layers()
        if not deltas:
            return prefilter(base_df).select(*base_df.columns)
        flagged_base_df = base_df.withColumn(DELETED, lit(False))
        changed_keys_df = union_shards(*deltas).select(*self.keys)
        if can_broadcast(changed_keys_df) and not can_broadcast(base_df):
            unchanged_df = prefilter(flagged_base_df).join(
                broadcast(changed_keys_df), list(self.keys), "anti"
            )
            merged_df = self._latest(deltas, prefilter).unionByName(unchanged_df)
        else:
            merged_df = self._latest([flagged_base_df, *deltas], prefilter)
        return merged_df.filter(~col(DELETED)).drop(DELETED)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert, update or delete one row per key, unless ``label`` is already committed."""
        if label in self.labels():
            return
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        n_live_commits = len(self._live_commits())
        if n_live_commits == 0:
            self._commit(df.filter(~col(DELETED)), ROWS, label)
            return
        self._commit(df, CHANGES, label)
        if n_live_commits >= self.compact_after:
            self.compact()

    def beside_stored(self, df: DataFrame) -> DataFrame:
        """Left join the table's current values onto ``df`` as a ``stored`` struct, null for new keys."""
        keys = list(self.keys)
        lookup_keys_df = df.select(*keys)
        if can_broadcast(self._scan(self._live_commits(), self.schema)):
            table_df = self.read()
        else:
            key_predicate = in_batch_values(lookup_keys_df, keys[0])
            is_broadcastable = can_broadcast(df)

            def prune_by_key(stored_df: DataFrame) -> DataFrame:
                pruned_df = stored_df.filter(key_predicate)
                return (
                    pruned_df.join(broadcast(lookup_keys_df), keys, "semi")
                    if is_broadcastable
                    else pruned_df
                )

            table_df = self.read(prune_by_key)
        value_cols = [column for column in table_df.columns if column not in keys]
        return df.join(
            table_df.select(*keys, struct(*value_cols).alias("stored")), keys, "left"
        )

    def newer_than_stored(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Return the ``beside_stored`` rows that are new or greater by ``order_cols`` (nulls lowest)."""
        stored_version = struct(
            *(col("stored")[column].alias(column) for column in order_cols)
        )
        is_newer = col("stored").isNull() | (struct(*order_cols) > stored_version)
        return self.beside_stored(df).filter(is_newer)

    def added_to_stored(self, df: DataFrame, *sum_cols: str) -> DataFrame:
        """Return the ``beside_stored`` rows with the stored values added to ``sum_cols``."""
        sum_exprs = {
            name: col(name) + zeroifnull(col("stored")[name]) for name in sum_cols
        }
        return self.beside_stored(df).withColumns(sum_exprs)

    def compact(self) -> None:
        """Merge the deltas into one, or rewrite the base snapshot if they have grown large."""
        base_df, deltas = self._layers()
        if not deltas:
            return
        if sum(map(estimated_bytes, deltas)) < _REWRITE_SHARE * estimated_bytes(
            base_df
        ):
            self._commit(self._latest(deltas), MERGED, "")
        else:
            self._commit(self.read(), ROWS, "")

    @property
    def _change_schema(self) -> str:
        return f"{self.schema}, {DELETED} boolean"

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        schema = StructType.fromDDL(
            self.schema if kind == ROWS else self._change_schema
        )
        sorted_df = df.to(schema).sortWithinPartitions(*self.keys)
        return sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in self._commits():
            n_retained = {ROWS: 0, MERGED: 1, CHANGES: len(live_commits)}[commit.kind]
            live_commits[n_retained:] = [commit]
        return live_commits

    def _layers(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return the base snapshot and the deltas committed after it, oldest first."""
        live_commits = self._live_commits()
        deltas = [
            self._scan([commit], self._change_schema) for commit in live_commits[1:]
        ]
        return self._scan(live_commits[:1], self.schema), deltas

    def _latest(
        self, layers: list[DataFrame], prefilter: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest row or tombstone for each key. Later ``layers`` take precedence."""
        versioned_dfs = (df.withColumn("_step", lit(n)) for n, df in enumerate(layers))
        columns = layers[0].columns
        agg_exprs = (
            max_by(name, "_step").alias(name)
            for name in columns
            if name not in self.keys
        )
        return (
            prefilter(union_shards(*versioned_dfs))
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .select(*columns)
        )
