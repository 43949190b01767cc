"""A month-partitioned archive of all ingested ratings, with small-file compaction."""

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from reelstats.functions.dates import month_index, utc_month
from reelstats.functions.numbers import is_finite
from reelstats.sources.files import exists, join_path, list_names, resolve_path
from reelstats.sources.stored_table import MERGED, ROWS, StoredTable
from reelstats.sources.tables import SCHEMAS

_UNDATED_PARTITION = "undated"
_PARTITION_PREFIX = "month="


@dataclass(frozen=True)
class RatingArchive(StoredTable):
    """A ratings table in which each commit is a directory of month partitions.

    A compaction commit supersedes the same months in all earlier commits. A month needs compaction
    if it has more files than its total size requires at ``min_file_bytes`` per file.
    """

    schema: str = SCHEMAS["ratings"]
    min_file_bytes: int = 32 << 20
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def add(self, ratings: DataFrame, label: str) -> None:
        """Append ratings partitioned by UTC month, unless ``label`` is already committed."""
        if label not in self.labels():
            self._record(self._write(ratings, ROWS), label)

    def read(self) -> DataFrame:
        """Return all rows as they were ingested."""
        return self._rows(self._months()[0])

    def read_month(self, month: date | None) -> DataFrame:
        """Read only the partition for ``month``, or the null-timestamp partition for ``None``."""
        partition = str(month.year * 12 + month.month) if month else _UNDATED_PARTITION
        return self._rows({partition: self._months()[0].get(partition, [])})

    def compact(self) -> None:
        """Compact months with too many small files, verifying checksums before committing."""
        while target_file_counts := self._loose_months():
            paths_by_month = {
                month: paths
                for month, paths in self._months()[0].items()
                if month in target_file_counts
            }
            source_df = self._rows(paths_by_month)
            commit_dir = self._write(
                self._dealt_into_files(source_df, target_file_counts), MERGED
            )
            compacted_df = self._rows(
                {
                    month: [self._folder(commit_dir, month)]
                    for month in target_file_counts
                }
            )
            if _compute_month_checksums(compacted_df) != _compute_month_checksums(
                source_df
            ):
                raise RuntimeError(
                    f"the merged files in {commit_dir} differ from those they replace"
                )
            self._record(commit_dir, "")

    def expire(self) -> list[str]:
        """Delete superseded directories written by this run and return those from earlier runs.

        New readers never open the returned paths; deleting them is left to the archive's owner.
        """
        superseded_paths = self._months()[1]
        for path in self._written.intersection(superseded_paths):
            fs, hadoop_path = resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)
        return [path for path in superseded_paths if exists(self.spark, path)]

    def inventory(self) -> DataFrame:
        """Return rating and file statistics per month, counting shard 1 and other shards apart."""
        df = self.read().select("*", utc_month(col("ts")).alias("month"), "_metadata")
        is_first_shard = col("shard").eqNullSafe(1)
        rating = col("rating")
        rating_stats = df.groupBy("month").agg(
            count_if(is_first_shard).alias("n_first"),
            count_if(~is_first_shard).alias("n_second"),
            count_distinct("movie_id").alias("n_movies"),
            count_distinct("user_id").alias("n_users"),
            F.sum(when(is_finite(rating), rating)).alias("sum_rating"),
        )
        files = df.select("month", "_metadata.file_path", "_metadata.file_size")
        file_stats = files.distinct().groupBy(col("month").alias("of"))
        file_stats = file_stats.agg(
            count("*").alias("n_files"), F.sum("file_size").alias("n_bytes")
        )
        return rating_stats.join(file_stats, col("month").eqNullSafe(col("of"))).drop(
            "of"
        )

    def _months(self) -> tuple[dict[str, list[str]], list[str]]:
        """Return the active partition paths by month, and all superseded paths."""
        active_paths = defaultdict(list)
        superseded_paths = []
        for commit in self._commits():
            for month in self._months_in(commit.folder):
                if commit.kind == MERGED:
                    superseded_paths += active_paths.pop(month, [])
                active_paths[month].append(self._folder(commit.folder, month))
        return active_paths, superseded_paths

    def _months_in(self, commit_dir: str) -> list[str]:
        names = list_names(self.spark, join_path(self.path, commit_dir))
        return [name.removeprefix(_PARTITION_PREFIX) for name in names]

    def _folder(self, commit_dir: str, month: str) -> str:
        return join_path(self.path, commit_dir, _PARTITION_PREFIX + month)

    def _rows(self, paths_by_month: dict[str, list[str]]) -> DataFrame:
        paths = [
            path for month_paths in paths_by_month.values() for path in month_paths
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, kind: str) -> str:
        commit_dir = self._new_folder(kind)
        output_df = df.to(self._rows({}).schema).withColumn(
            "month", _month_partition_value()
        )
        output_df.write.option("maxRecordsPerFile", 0).parquet(
            join_path(self.path, commit_dir), partitionBy="month"
        )
        self._written.update(
            self._folder(commit_dir, month) for month in self._months_in(commit_dir)
        )
        return commit_dir

    def _loose_months(self) -> dict[str, int]:
        """Return the target file count for each month that needs compaction."""
        target_file_counts = {}
        for month, paths in self._months()[0].items():
            resolved_paths = (resolve_path(self.spark, path) for path in paths)
            summaries = [
                fs.getContentSummary(hadoop_path) for fs, hadoop_path in resolved_paths
            ]
            n_files = sum(summary.getFileCount() for summary in summaries)
            n_bytes = sum(summary.getLength() for summary in summaries)
            if (n_files - 1) * self.min_file_bytes >= n_bytes:
                target_file_counts[month] = max(n_bytes // (4 * self.min_file_bytes), 1)
        return target_file_counts

    def _dealt_into_files(
        self, df: DataFrame, file_counts: dict[str, int]
    ) -> DataFrame:
        """Repartition into one partition per output file.

        Rows are hashed by source file and row index, so duplicate rows are spread out too.
        """

        def lookup_by_month(values: list[int]) -> Column:
            return map_from_arrays(lit(list(file_counts)), lit(values))[
                _month_partition_value()
            ]

        *offsets, n_partitions = accumulate(file_counts.values(), initial=0)
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        partition_id = lookup_by_month(offsets) + pmod(
            position_hash, lookup_by_month(list(file_counts.values()))
        )
        return df.withColumn("file", partition_id.cast("int")).repartitionById(
            n_partitions, "file"
        )


def _month_partition_value() -> Column:
    return coalesce(
        month_index(utc_month(col("ts"))).cast("string"), lit(_UNDATED_PARTITION)
    )


def _compute_month_checksums(df: DataFrame) -> set[tuple]:
    """Return an order-independent checksum per month: the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20, 0)")
    return set(
        df.groupBy(_month_partition_value()).agg(count("*"), F.sum(row_hash)).collect()
    )
