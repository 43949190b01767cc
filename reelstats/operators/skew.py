"""Skew-tolerant joins and shuffles for data in which one key has a large share of all rows.

Adaptive query execution splits a skewed partition only when both sides of a join come directly
from a shuffle, which a deduplicated dimension does not. Hot keys are therefore detected from a
sample and salted. The sample affects only partitioning, never which rows are in the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelstats.operators.sets import union_shards
from reelstats.session import get_shuffle_partitions
from reelstats.sources.scratch import materialize

_SALT = "_salt"
_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 2000
_ROWS_PER_TASK = 500_000


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """The values of ``hashed`` that would each fill more than half an average shuffle partition.

    There are fewer than two per partition. Rows are partitioned by ``columns``, which include the
    ``hashed`` columns.
    """

    columns: tuple[str, ...]
    hashed: tuple[str, ...]
    hashes: tuple[int, ...]
    partitions: int

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Detect the hot keys of ``columns`` by sampling ``rows`` in one scan."""
        return _estimate_hot_keys(_sample(rows), [columns])[0]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def salted_columns(self) -> list[str]:
        """The columns on which salted rows are partitioned and joined."""
        return [*self.columns, _SALT] if self else list(self.columns)

    def salt(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that spreads each hot key's rows by input partition id.

        This also spreads exact duplicates, and is deterministic across task retries.
        """
        if not self:
            return facts
        salt = spark_partition_id() % self.partitions
        return facts.withColumn(_SALT, when(self.is_hot(), salt).otherwise(0))

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted facts to a dimension, replicating its hot rows once per salt value."""
        if self:
            max_salt = when(self.is_hot(), self.partitions - 1).otherwise(0)
            dimension = dimension.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return salted_facts.join(dimension, self.salted_columns, how).drop(_SALT)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.hashed).isin(*self.hashes)


class Skew:
    """The hot keys of several columns, shared by all joins in a query.

    They are detected together, lazily, when a join first needs them.
    """

    def __init__(self, find_hot_keys: Callable[[], list[HotKeys]]):
        self._find = cache(find_hot_keys)

    @classmethod
    def sampled(
        cls, rows: DataFrame, *columns: str, derive: dict[str, Column] | None = None
    ) -> "Skew":
        """Detect skew by sampling ``rows`` in one scan, by default on ``user_id`` and ``movie_id``.

        The columns in ``derive`` are computed for the sampled rows only.
        """
        keys = [(column,) for column in columns or ("user_id", "movie_id")]
        return cls(
            lambda: _estimate_hot_keys(_sample(rows).withColumns(derive or {}), keys)
        )

    @classmethod
    def counted(cls, counts: Mapping[str, DataFrame]) -> "Skew":
        """Detect skew from per-column tables of each value's ``count``, without scanning facts."""
        hash_counts = [
            table.select(lit(i).alias("key"), xxhash64(column).alias("hash"), "count")
            for i, (column, table) in enumerate(counts.items())
        ]
        return cls(
            partial(_find_hot_keys, hash_counts, [(column,) for column in counts])
        )

    def hot_keys(self, *columns: str) -> HotKeys:
        """Return the hot keys for ``columns``, which must include a tracked column.

        A composite key can be hot only where that column is.
        """
        for hot_keys in self._find():
            if hot_keys.hashed[0] in columns:
                return replace(hot_keys, columns=columns)
        raise ValueError(f"the skew of {columns} is not known")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew: Skew | None = None,
) -> DataFrame:
    """Join facts to a table with few rows per key: a broadcast join if it is small, else salted.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Hot key detection evaluates the facts
    an extra time unless ``skew`` is provided.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    hot_keys = skew.hot_keys(*join_keys) if skew else HotKeys.of(facts, *join_keys)
    return hot_keys.join(hot_keys.salt(facts), dimension, how)


def repartition_by_key(
    rows: DataFrame, key: str, skew: Skew | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread their rows over many partitions.

    When no key is hot, downstream groupings that include ``key`` reuse this shuffle.
    """
    hot_keys = skew.hot_keys(key) if skew else HotKeys.of(rows, key)
    return hot_keys.salt(rows).repartition(*hot_keys.salted_columns).drop(_SALT)


def aggregate_by_key(
    rows: DataFrame,
    hot_keys: HotKeys,
    aggregate: Callable[[DataFrame], DataFrame],
    n_rows: int,
) -> DataFrame:
    """Apply ``aggregate`` after one shuffle. All its groupings must include ``hot_keys.columns``.

    The partition count scales with ``n_rows`` to bound task memory. Hot keys are read separately
    and aggregated without repartitioning, so no task receives all rows of a hot key.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(cores, math.ceil(n_rows / _ROWS_PER_TASK))
    non_hot_aggs = aggregate(
        rows.filter(~hot_keys.is_hot()).repartition(n_partitions, *hot_keys.columns)
    )
    return (
        non_hot_aggs.union(aggregate(rows.filter(hot_keys.is_hot())))
        if hot_keys
        else non_hot_aggs
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, side: int = 2000
) -> DataFrame:
    """Join two materialized tables of distinct rows, either of which may be skewed on ``key``.

    A skewed key is salted on a 2D grid, with about ``side`` rows from each table per cell.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    grid_rows, grid_columns = (
        greatest(ceil(count_if(predicate) / side), lit(1)).alias(name)
        for name, predicate in (
            ("_rows", col("is_left")),
            ("_columns", ~col("is_left")),
        )
    )
    grid_sizes = tagged_keys.groupBy(key).agg(grid_rows, grid_columns)
    grid_sizes = materialize(grid_sizes.filter(col("_rows") * col("_columns") > 1))
    join_keys = [key, "_rows", "_columns"]
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_replicate(
        table: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_sizes = join_dimension(table, grid_sizes, key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_sizes.withColumn(
            salt_col, pmod(xxhash64(*table.columns), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Pin the partition count: AQE sizes partitions by join input, not by join output.
        return replicated.repartition(n_partitions, *join_keys)

    joined = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), join_keys
    )
    return joined.drop("_rows", "_columns")


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def _estimate_hot_keys(
    sample: DataFrame, keys: Sequence[tuple[str, ...]]
) -> list[HotKeys]:
    hashes = posexplode(array(*(xxhash64(*key) for key in keys))).alias("key", "hash")
    sample_weight = lit(round(1 / _SAMPLE_FRACTION)).alias("count")
    return _find_hot_keys([sample.select(hashes, sample_weight)], keys)


def _find_hot_keys(
    hash_counts: list[DataFrame], keys: Sequence[tuple[str, ...]]
) -> list[HotKeys]:
    """Find hot keys from rows of ``key`` (an index into ``keys``), value ``hash`` and ``count``."""
    n_partitions = get_shuffle_partitions(hash_counts[0].sparkSession)
    grouped = union_shards(*hash_counts).groupingSets(
        [["key", "hash"], ["key"]], "key", "hash"
    )
    counts = grouped.agg(F.sum("count").alias("count")).filter(
        col("count") >= _MIN_HOT_ROWS
    )
    top_counts = counts.orderBy(desc("count")).take(len(keys) * (2 * n_partitions + 1))
    totals = {
        key_index: count
        for key_index, value_hash, count in top_counts
        if value_hash is None
    }
    hot_hashes = [[] for _ in keys]
    for key_index, value_hash, count in top_counts:
        if value_hash is not None and 2 * n_partitions * count > totals[key_index]:
            hot_hashes[key_index].append(value_hash)
    return [
        HotKeys(key, key, tuple(hashes), n_partitions)
        for key, hashes in zip(keys, hot_hashes)
    ]
