"""Read a delivery: a directory of headerless, comma-separated movie, user and rating files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelstats.functions.text import field_at, split_fields
from reelstats.operators.records import (
    cast_lenient,
    cast_strict,
    drop_short_records,
    project_fields,
    split_lines,
)
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import Skew
from reelstats.sources.files import exists, join_path, refuse_to_replace

# File names within a delivery. Each may also be a directory of part files.
MOVIE_FILE = "movies.txt"
USER_FILE = "users.txt"
RATING_FILES = ("ratings_1.txt", "ratings_2.txt")

# Zero-based index of each field in a line. Extra trailing fields are ignored.
MOVIE_FIELDS = {"movie_id": 0, "title": 1, "genres": 2}
USER_FIELDS = {"user_id": 0, "gender": 1, "age": 2}
RATING_FIELDS = {"user_id": 0, "movie_id": 1, "rating": 2, "ts": 3}
MIN_FIELDS = 3


def scan_delimited(
    spark: SparkSession, paths: str | list[str], sep: str = ","
) -> DataFrame:
    """Read text files as ``line`` and ``fields``, with no header, quoting or escaping."""
    return split_lines(spark.read.text(paths).toDF("line"), sep)


def parse_ratings(
    records: DataFrame, strict: bool = False, spelled: bool = False
) -> DataFrame:
    """Parse split rating lines into typed rows; see ``Delivery`` for invalid number handling.

    ``spelled`` keeps each rating's raw string as ``rating_text``, for exact arithmetic.
    """
    fields = (
        {**RATING_FIELDS, "rating_text": RATING_FIELDS["rating"]}
        if spelled
        else RATING_FIELDS
    )
    return _parse(records, fields, "rating", "double", strict)


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows whose numeric field parsed successfully."""
    return parsed.filter(col("bad_line").isNull()).drop("bad_line")


def filter_rejected_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return ``file_name``, ``line`` and extra ``columns`` for rows with an invalid number."""
    rejected = parsed.filter(col("bad_line").isNotNull())
    return rejected.select("file_name", col("bad_line").alias("line"), *columns)


def _parse(
    records: DataFrame,
    fields: Mapping[str, int],
    numeric_column: str,
    numeric_type: str,
    strict: bool,
) -> DataFrame:
    projected = project_fields(drop_short_records(records, MIN_FIELDS), fields)
    typed = (cast_strict if strict else cast_lenient)(
        projected, {numeric_column: numeric_type}
    )
    bad_line = when(col(numeric_column).isNull(), col("line"))
    return typed.select("file_name", *fields, bad_line.alias("bad_line"))


@dataclass(frozen=True)
class Delivery:
    """Reads a delivery's files as typed rows.

    Lines with too few fields are dropped, and a missing file raises an error.

    A non-numeric rating or age fails a strict read. A lenient read keeps the row, with a null
    value and the raw line in ``bad_line``; use ``filter_valid_rows`` and ``filter_rejected_rows``
    to split the result.
    """

    spark: SparkSession
    folder: str
    rating_files: Sequence[str] = RATING_FILES

    def records(self, *file_names: str) -> DataFrame:
        """Read every line of the given files as ``line``, ``fields`` and ``file_name``."""
        shards = []
        for name in file_names:
            path = join_path(self.folder, name)
            if not exists(self.spark, path):
                raise FileNotFoundError(f"the delivery lacks {path}")
            shards.append(
                scan_delimited(self.spark, path).withColumn("file_name", lit(name))
            )
        return union_shards(*shards)

    def ratings(self, strict: bool = False, spelled: bool = False) -> DataFrame:
        """Read and parse all rating files, leaving ``ts`` as a raw string."""
        return parse_ratings(self.records(*self.rating_files), strict, spelled)

    def rater_skew(self) -> Skew:
        """Detect hot ``user_id`` keys in the rating files. Only the sampled lines are parsed."""
        lines = self.spark.read.text(
            [join_path(self.folder, name) for name in self.rating_files]
        )
        user_id = field_at(split_fields(col("value"), ","), RATING_FIELDS["user_id"])
        return Skew.sampled(lines, "user_id", derive={"user_id": user_id})

    def users(self, strict: bool = False) -> DataFrame:
        """Read the user file, keeping duplicate ids."""
        return _parse(self.records(USER_FILE), USER_FIELDS, "age", "int", strict)

    def movies(self, min_fields: int = MIN_FIELDS) -> DataFrame:
        """Read the movie file, keeping duplicate ids; a two-field line has null genres."""
        records = drop_short_records(self.records(MOVIE_FILE), min_fields)
        return project_fields(records, MOVIE_FIELDS).select(*MOVIE_FIELDS)

    def refuse_to_replace(self, *output_paths: str) -> None:
        """Raise ``ValueError`` if overwriting any of ``output_paths`` would remove the delivery."""
        for output_path in output_paths:
            refuse_to_replace(self.spark, self.folder, output_path)
