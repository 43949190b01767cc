"""Restore deliveries archived as tables with ``line`` and ``file_name`` columns."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from reelstats.operators.ordering import row_index_in_partition
from reelstats.session import run_concurrently
from reelstats.sources.delivery import MOVIE_FILE, RATING_FILES, USER_FILE, Delivery
from reelstats.sources.files import join_path
from reelstats.sources.scratch import new_scratch_path
from reelstats.sources.tables import Tables

ARCHIVED_FILES = {
    "rating_lines": RATING_FILES,
    "movie_lines": (MOVIE_FILE,),
    "user_lines": (USER_FILE,),
}

_BYTE_ORDER_MARK = "\ufeff"


def write_lines(
    lines: DataFrame, directory: str, lines_per_file: int = 50_000_000
) -> None:
    """Write the ``line`` column as text files that round-trip unchanged."""
    # Readers strip a file's leading byte order mark (BOM), so double it if the first line has one.
    line = col("line")
    needs_extra_bom = (
        row_index_in_partition() % lines_per_file == 0
    ) & line.startswith(_BYTE_ORDER_MARK)
    escaped = lines.select(
        when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    )
    escaped.write.option("maxRecordsPerFile", lines_per_file).text(directory)


def restore_delivery(tables: Tables, *line_tables: str) -> Delivery:
    """Write the given line tables, unchanged, back to text files in a scratch directory."""
    scratch_dir = new_scratch_path(tables.spark, "delivery")

    def restore_file(table: str, file_name: str) -> None:
        lines = tables.read(table).filter(col("file_name") == file_name)
        write_lines(lines, join_path(scratch_dir, file_name))

    files = [(table, name) for table in line_tables for name in ARCHIVED_FILES[table]]
    run_concurrently(tables.spark, *(partial(restore_file, *file) for file in files))
    return Delivery(tables.spark, scratch_dir)
