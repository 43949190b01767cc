"""Read and write text reports, with one unquoted, tab-separated key-value line per row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    monotonically_increasing_id,
    regexp_extract,
    size,
)

from reelstats.operators.ordering import sort_by_label, with_rank
from reelstats.session import run_concurrently
from reelstats.sources.delivery import scan_delimited
from reelstats.sources.files import (
    supports_native_concat,
    concatenate,
    join_path,
    published,
    spliced,
)
from reelstats.sources.scratch import new_scratch_path

QUARANTINE_FOLDER = "_quarantine"

_MOVIE_VALUE_PATTERN = r"^Average rating: (\S+) \(Total ratings: ([0-9]+)\)\z"


def write_report(
    report: DataFrame,
    path: str,
    overwrite: bool = False,
    quarantine: DataFrame | None = None,
) -> None:
    """Publish ``key`` and ``value`` as part files that are globally sorted in file name order.

    If a ``section`` column is present, it is the primary sort key. ``quarantine`` rows are
    published in the same commit, in a subdirectory that report readers ignore.
    """
    with published(report.sparkSession, path, overwrite) as staging_path:
        write_tasks = [partial(_write_parts, report, staging_path)]
        if quarantine is not None:
            write_tasks.append(
                partial(
                    quarantine.write.parquet, join_path(staging_path, QUARANTINE_FOLDER)
                )
            )
        run_concurrently(report.sparkSession, *write_tasks)


def export_merged(
    report: DataFrame, path: str, overwrite: bool = False, parts: str | None = None
) -> None:
    """Publish a report as a single sorted file, without sorting or formatting it in one task.

    Sorted part files are written in parallel and concatenated natively by the file system. If
    that is unsupported, their bytes are streamed into the output file instead; in that case,
    ``parts`` can point to a directory of existing part files to reuse.
    """
    spark = report.sparkSession
    with published(spark, path, overwrite) as staging_path:
        if supports_native_concat(spark, staging_path):
            with spliced(spark, staging_path) as parts_dir:
                _write_parts(report, parts_dir)
        else:
            concatenate(
                spark,
                parts or _write_parts(report, new_scratch_path(spark, "parts")),
                staging_path,
            )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``key`` and ``value``, keeping only lines with exactly two fields."""
    records_df = scan_delimited(spark, path, "\t").filter(size("fields") == 2)
    return records_df.select(
        get("fields", 0).alias("key"), get("fields", 1).alias("value")
    )


def read_movie_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a movie report into ``title``, ``avg_rating`` and ``n_ratings``, skipping the footer."""
    movies_df = read_report(spark, path).filter(
        col("value").rlike(_MOVIE_VALUE_PATTERN)
    )
    return movies_df.select(
        col("key").alias("title"),
        regexp_extract("value", _MOVIE_VALUE_PATTERN, 1)
        .try_cast("double")
        .alias("avg_rating"),
        regexp_extract("value", _MOVIE_VALUE_PATTERN, 2)
        .try_cast("bigint")
        .alias("n_ratings"),
    )


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based within each file) and ``line``."""
    lines_df = spark.read.text(paths).select(
        col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    ranked_df = with_rank(
        lines_df, ["file_block_start", "place_in_block"], by=["file_name"]
    )
    return ranked_df.select("file_name", col("rank").alias("line_no"), "line")


def _write_parts(report: DataFrame, output_dir: str) -> str:
    sorted_df = sort_by_label(
        report, "key", after=["section"] if "section" in report.columns else []
    )
    sorted_df.select(concat_ws("\t", "key", "value")).write.mode("append").text(
        output_dir
    )
    return output_dir
