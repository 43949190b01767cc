"""Schemas and readers for the Parquet tables in a data directory."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.sources.files import join_path

_LINES_SCHEMA = "line string, file_name string"

SCHEMAS = {
    "ratings": "user_id string, movie_id string, rating double, ts timestamp, shard int",
    "movies": "movie_id string, title string, genres string",
    "users": "user_id string, gender string, age int",
    "movie_changes": (
        "change_id bigint, movie_id string, op string, title string, genres string, "
        "changed_at timestamp"
    ),
    "user_changes": (
        "change_id bigint, user_id string, op string, gender string, age int, changed_at timestamp"
    ),
    "forum_movies": "movie_id bigint, title string, genres string",
    "forum_ratings": "user_id bigint, movie_id bigint, rating double, ts timestamp",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        path = join_path(self.folder, f"{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def deliveries(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield the shard number and ratings of each delivery, oldest first."""
        ratings_df = self.ratings
        for (shard,) in sorted(ratings_df.select("shard").distinct().collect()):
            yield shard, ratings_df.filter(col("shard") == shard)

    @property
    def ratings(self) -> DataFrame:
        """The ratings fact table, one row per rating received. ``shard`` identifies its delivery."""
        return self.read("ratings")

    @property
    def movies(self) -> DataFrame:
        """The movie dimension table. IDs may be null or duplicated."""
        return self.read("movies")

    @property
    def users(self) -> DataFrame:
        """The user dimension table. IDs may be null or duplicated."""
        return self.read("users")

    @property
    def movie_changes(self) -> DataFrame:
        """The change log of upserts and deletes since the ``movies`` snapshot."""
        return self.read("movie_changes")

    @property
    def user_changes(self) -> DataFrame:
        """The change log of upserts and deletes since the ``users`` snapshot."""
        return self.read("user_changes")
