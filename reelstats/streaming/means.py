"""Streaming jobs that maintain rating counts and means. Late ratings update their aggregate row."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelstats.functions.dates import utc_day
from reelstats.jobs.maintenance import RATING_KEY, RATING_ORDER
from reelstats.operators.aggregates import (
    mean_of_totals,
    stats_by_key,
    stats_by_segment,
)
from reelstats.operators.joins import join_users
from reelstats.operators.pruning import in_batch_values
from reelstats.operators.skew import join_dimension
from reelstats.plans import core, inputs
from reelstats.session import cached
from reelstats.sources.files import join_path, list_names, touch
from reelstats.sources.scratch import materialize
from reelstats.streaming.job import StatefulJob, StreamJob, drop_nearby_duplicates

_TOTALS_COLUMNS = ("sum_rating", "n_ratings")
_TOTALS_SCHEMA = "sum_rating double, n_ratings bigint"
_VOTE_COUNTS_SCHEMA = "movie_id string, rating double, n_votes bigint"

# Large enough to amortize the per-group overhead of calling Python.
_VOTES_PER_GROUP = 4096


class MovieStats(StatefulJob):
    """Maintain the mean rating and rating count per movie, and flag the top-rated movie."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.movies = movies
        self.table = self._keyed_table(
            "totals", f"movie_id string, {_TOTALS_SCHEMA}", ["movie_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return core.aggregate_movie_totals(stream)

    def write(self, updates: DataFrame, label: str) -> None:
        self.table.upsert(updates, label)

    def read(self) -> DataFrame:
        """Return the movie stats, deriving ``is_top`` from the stored totals so it is never stale."""
        stats = core.movie_stats_from_totals(self.table.read(), self.movies)
        top_movie_id = core.select_top_movie(stats).select("movie_id").scalar()
        return stats.withColumn("is_top", col("movie_id").eqNullSafe(top_movie_id))


class GenreDaily(StreamJob):
    """Maintain the rating count and mean rating per genre and UTC day."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.movies = movies
        schema = f"genre string, day date, {_TOTALS_SCHEMA}"
        self.table = self._keyed_table("days", schema, ["day", "genre"])

    def store(self, batch: DataFrame, label: str) -> None:
        genre_ratings = join_dimension(
            inputs.filter_finite_ratings(batch, "ts"), self._genres, "movie_id"
        )
        daily_totals = stats_by_key(
            genre_ratings, "genre", utc_day(col("ts")).alias("day")
        )
        self.table.upsert(
            self.table.added_to_stored(daily_totals, *_TOTALS_COLUMNS), label
        )

    def read(self) -> DataFrame:
        return self.table.read().select("genre", "day", "n_ratings", mean_of_totals())

    @cached_property
    def _genres(self) -> DataFrame:
        return materialize(inputs.get_movie_genre_entries(self.movies))


class SegmentMeans(StreamJob):
    """Maintain each movie's rating count and mean rating by gender and by age group."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = users
        schema = f"movie_id string, segment string, {_TOTALS_SCHEMA}"
        self.table = self._keyed_table("cells", schema, ["movie_id", "segment"])

    def store(self, batch: DataFrame, label: str) -> None:
        batch_users = self._raters.where(in_batch_values(batch, "user_id"))
        enriched = join_users(inputs.filter_non_null_ratings(batch), batch_users)
        enriched = enriched.withColumn("segment", explode(array("gender", "age_group")))
        segment_totals = stats_by_segment(enriched, "movie_id", "segment")
        self.table.upsert(
            self.table.added_to_stored(segment_totals, *_TOTALS_COLUMNS), label
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "movie_id", "segment", "n_ratings", mean_of_totals()
        )

    @cached_property
    def _raters(self) -> DataFrame:
        return materialize(
            inputs.get_user_attributes(self.users).sortWithinPartitions("user_id")
        )


class OneVoteMeans(StatefulJob):
    """Maintain each movie's mean rating using only the latest rating from each user.

    Votes are hashed into small groups in the state store, so a batch reads only the groups it
    affects. The group count is derived from ``expected_votes`` on the first run and is then fixed.
    Each group is stored as one Arrow table and merged with incoming votes using columnar operations.
    The output table stores vote counts per movie and rating value, so retracting a vote is exact
    and accumulates no floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_votes: int = 10**12):
        super().__init__(spark, folder)
        self.expected_votes = expected_votes
        self.table = self._keyed_table(
            "tallies", _VOTE_COUNTS_SCHEMA, ["movie_id", "rating"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        def update_votes(
            _, chunks: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            current = (
                pa.ipc.open_stream(state.get[0]).read_all()
                if state.exists
                else empty_votes
            )
            for chunk in chunks:
                incoming = pa.table(
                    [chunk[name].to_numpy() for name in columns], schema=schema
                )
                votes = pa.concat_tables([current, incoming])
                # The sort is stable, so a duplicate never replaces the vote already in state.
                sorted_votes = votes.append_column(
                    "row", [np.arange(len(votes))]
                ).sort_by(latest_first)
                by_key = sorted_votes.group_by(key_columns, use_threads=False)
                latest_indices = by_key.aggregate([("row", "first")])[
                    "row_first"
                ].to_numpy()
                deltas = np.bincount(latest_indices, minlength=len(votes))
                deltas[: len(current)] -= 1
                current = votes.take(latest_indices)
                vote_deltas = votes.select(["movie_id", "rating"]).append_column(
                    "n_votes", [deltas]
                )
                yield vote_deltas.filter(deltas != 0).to_pandas(use_threads=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema) as writer:
                writer.write_table(current)
            state.update((sink.getvalue().to_pybytes(),))

        key_columns = list(RATING_KEY)
        columns = [*RATING_KEY, *RATING_ORDER]
        schema = pa.schema(
            zip(columns, [pa.string(), pa.string(), pa.int64(), pa.float64()])
        )
        empty_votes = schema.empty_table()
        latest_first = [(name, "descending") for name in RATING_ORDER]
        ts_micros = coalesce(unix_micros("ts"), lit(-(1 << 63)))
        votes = (
            inputs.filter_finite_ratings(stream, "user_id")
            .withColumn("ts", ts_micros)
            .select(*columns)
        )
        group_id = pmod(xxhash64(*RATING_KEY), self._n_groups())
        grouped = (
            drop_nearby_duplicates(votes).withColumn("group", group_id).groupBy("group")
        )
        return grouped.applyInPandasWithState(
            update_votes,
            _VOTE_COUNTS_SCHEMA,
            "votes binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def write(self, updates: DataFrame, label: str) -> None:
        net_deltas = updates.groupBy("movie_id", "rating").agg(
            F.sum("n_votes").alias("n_votes")
        )
        with cached(net_deltas):
            self.table.upsert(self.table.added_to_stored(net_deltas, "n_votes"), label)

    def read(self) -> DataFrame:
        n_votes = col("n_votes")
        return (
            self.table.read()
            .groupBy("movie_id")
            .agg(
                F.sum(n_votes).alias("n_voters"),
                (F.sum(n_votes * col("rating")) / F.sum(n_votes)).alias("avg_vote"),
            )
        )

    def _n_groups(self) -> int:
        marker_dir = join_path(self.folder, "vote-groups")
        if not list_names(self.spark, marker_dir):
            touch(
                self.spark,
                join_path(marker_dir, str(self.expected_votes // _VOTES_PER_GROUP + 1)),
            )
        return int(list_names(self.spark, marker_dir)[0])
