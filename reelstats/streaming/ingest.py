"""Streaming ingestion jobs: load rating files, deduplicate ratings and upsert user changes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.streaming import StreamingQuery

from reelstats.jobs.maintenance import RATING_SCHEMA, Dimension
from reelstats.operators.history import get_latest_changes
from reelstats.operators.records import split_lines
from reelstats.session import cached
from reelstats.sources.delivery import (
    filter_valid_rows,
    parse_ratings,
    filter_rejected_rows,
)
from reelstats.sources.files import join_path
from reelstats.streaming.job import StatefulJob, StreamJob, drop_nearby_duplicates


class LoadRatings(StreamJob):
    """Parses incoming rating lines and routes those with an invalid number to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id string, movie_id string, rating double, ts string"
        self.table = self._append_table("ratings", schema)
        self.quarantine = self._append_table(
            "quarantine", "file_name string, line string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_ratings(split_lines(stream_df))

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.table.append(filter_valid_rows(batch_df), label)
            self.quarantine.append(filter_rejected_rows(batch_df), label)

    def read(self) -> DataFrame:
        return self.table.read()


class DedupeRatings(StatefulJob):
    """Deduplicates ratings, no matter how late a duplicate arrives.

    There is no watermark, so the state store retains every rating that has been emitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._append_table("ratings", RATING_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Normalize zero and NaN: each has multiple encodings, and the state store compares bytes.
        rating = nanvl(col("rating") + 0.0, lit(math.nan)).alias("rating")
        return drop_nearby_duplicates(
            stream_df.select("user_id", "movie_id", rating, "ts")
        ).dropDuplicates()

    def write(self, updates_df: DataFrame, label: str) -> None:
        self.table.append(updates_df, label)

    def read(self) -> DataFrame:
        return self.table.read()


class UserUpserts(StatefulJob):
    """Upserts change events into the user table, tolerating late and duplicate events.

    The state store holds the latest change per user, so a micro-batch never reads the table.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = users
        self.dimension = Dimension.users(spark, join_path(folder, "users"))
        self.table = self.dimension.table

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        self.dimension.start_from(self.users)
        return super().start(stream_df, **trigger)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_changes(stream_df, "user_id")

    def write(self, updates_df: DataFrame, label: str) -> None:
        self.table.upsert(updates_df, label)

    def read(self) -> DataFrame:
        return self.dimension.read()
