"""Streaming file sources, and helpers that replay a stored table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelstats.sources.archive import write_lines
from reelstats.sources.files import list_names
from reelstats.sources.scratch import new_scratch_path

_MIN_ROWS_PER_FILE = 25_000
_MAX_ROWS_PER_FILE = 5_000_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``path`` as a stream."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files that arrive in ``path`` as a stream of ``line`` and ``file_name``."""
    lines = _build_stream_reader(spark, files_per_batch).text(path)
    return lines.select(col("value").alias("line"), "_metadata.file_name")


def replay_rows(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay ``df`` unchanged as a stream of about ``batches`` micro-batches, to backfill a job."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "backlog")
    df.write.option("maxRecordsPerFile", _rows_per_file(df, batches)).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, _files_per_batch(spark, path, batches)
    )


def replay_lines(lines: DataFrame, batches: int = 3) -> DataFrame:
    """Replay the ``line`` column as a text file stream of about ``batches`` micro-batches."""
    spark = lines.sparkSession
    path = new_scratch_path(lines.sparkSession, "backlog")
    write_lines(lines, path, _rows_per_file(lines, batches))
    return read_text_stream(spark, path, _files_per_batch(spark, path, batches))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Return a row limit that gives each batch a file, or one per core if there are enough rows."""
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    rows_per_core = rows_per_batch // df.sparkSession.sparkContext.defaultParallelism
    return min(
        rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )


def _files_per_batch(spark: SparkSession, path: str, batches: int) -> int:
    """Return the file count per batch. Files are read in write order, but no job depends on that."""
    return math.ceil(len(list_names(spark, path)) / batches)
