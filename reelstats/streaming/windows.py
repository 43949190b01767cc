"""Streaming jobs over event-time windows, which accept arbitrarily late ratings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from reelstats.functions.dates import utc_day
from reelstats.functions.numbers import is_finite
from reelstats.operators.aggregates import max_row_per_key, mean_of_totals
from reelstats.operators.filters import filter_not_null
from reelstats.operators.ordering import ranking_order, top_k_per_group
from reelstats.operators.pruning import DaySpans
from reelstats.plans import trends
from reelstats.session import cached
from reelstats.sources.stored_table import DELETED
from reelstats.streaming.job import StreamJob

_MICROS_PER_DAY = 86_400_000_000


class TrendingMovies(StreamJob):
    """Maintain the ``k`` most rated movies per sliding window of ``days`` days from UTC midnight.

    Counts only increase, so a window's new top k can only come from its previous top k and the
    movies with new ratings in that window. Only those candidates are re-ranked, using the stored
    daily totals of nearby days, and only the rows that change are written.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, days: int = 7):
        super().__init__(spark, folder)
        self.k, self.days = k, days
        daily_schema = "movie_id string, day date, sum_rating double, n_ratings bigint"
        self.daily = self._keyed_table("daily", daily_schema, ["day", "movie_id"])
        top_k_schema = "window_start date, rank int, movie_id string, n_ratings bigint, avg_rating double"
        self.leaders = self._keyed_table(
            "leaders", top_k_schema, ["window_start", "rank"]
        )

    def store(self, batch: DataFrame, label: str) -> None:
        batch_totals = trends.daily_movie_totals(batch).drop("avg_rating")
        day = col("day")
        window_start = col("window_start")
        max_offset = self.days - 1
        spans = DaySpans.of(batch_totals, day)
        in_range = spans.any(
            lambda first, last: day.between(first - max_offset, last + max_offset)
        )
        is_affected = spans.any(
            lambda first, last: window_start.between(first - max_offset, last)
        )
        stored_top_k = self.leaders.read(lambda df: df.filter(is_affected))
        stored_totals = self._stored_days_near(batch_totals, in_range).withColumn(
            "changed", lit(False)
        )
        combined = stored_totals.unionByName(
            batch_totals.withColumn("changed", lit(True))
        )
        daily_totals = _sum_totals(
            combined.repartition("movie_id").groupBy("movie_id", "day")
        )
        with cached(daily_totals):
            # Write the top k first, so a retry after a failure in between does not double-count.
            self.leaders.upsert(
                self._new_leaders(daily_totals, stored_top_k).subtract(stored_top_k),
                label,
            )
            self.daily.upsert(daily_totals.filter("changed"), label)

    def read(self) -> DataFrame:
        return self.leaders.read()

    def _stored_days_near(self, batch_totals: DataFrame, in_range: Column) -> DataFrame:
        """Return a superset of the stored totals that share a movie and window with a batch row."""
        day_bucket = floor(unix_date("day") / self.days)
        affected_keys = batch_totals.select(
            "movie_id", day_bucket.alias("own")
        ).distinct()
        nearby_buckets = explode(sequence(col("own") - 1, col("own") + 1))
        affected_keys = affected_keys.select(
            "movie_id", nearby_buckets.alias("stretch")
        )

        def prune_totals(daily_totals: DataFrame) -> DataFrame:
            bucketed = daily_totals.filter(in_range).withColumn("stretch", day_bucket)
            return bucketed.join(affected_keys, affected_keys.columns, "semi").drop(
                "stretch"
            )

        return self.daily.read(prune_totals)

    def _new_leaders(
        self, daily_totals: DataFrame, stored_top_k: DataFrame
    ) -> DataFrame:
        window_starts = array(*(date_sub("day", offset) for offset in range(self.days)))
        windowed = daily_totals.withColumn("window_start", explode(window_starts))
        changed_totals = _sum_totals(
            windowed.groupBy("window_start", "movie_id")
        ).filter("changed")
        updated_stats = changed_totals.select(
            "window_start", "movie_id", "n_ratings", mean_of_totals()
        )
        candidates = self._best(updated_stats).unionByName(stored_top_k).drop("rank")
        deduped = max_row_per_key(
            candidates, ["window_start", "movie_id"], ["n_ratings"]
        )
        return self._best(deduped).select(*stored_top_k.columns)

    def _best(self, stats: DataFrame) -> DataFrame:
        return top_k_per_group(
            stats, ["window_start"], ranking_order("n_ratings", "movie_id"), self.k
        )


def _sum_totals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("sum_rating").alias("sum_rating"),
        F.sum("n_ratings").alias("n_ratings"),
        bool_or("changed").alias("changed"),
    )


class RatingSessions(StreamJob):
    """Sessionize each user's ratings, splitting on inactivity longer than ``gap``.

    Ratings in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated. A user's task then processes at most one row per bucket and per stored session,
    regardless of rating volume. Timestamps are stored as epoch microseconds, for which Parquet
    keeps the statistics that let a batch skip sessions from other days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap_micros = gap // timedelta(microseconds=1)
        schema = (
            "user_id string, session_start bigint, session_end bigint, "
            "n_ratings bigint, sum_rating double"
        )
        self.table = self._keyed_table("sessions", schema, ["session_start", "user_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        ratings = filter_not_null(stream, "user_id", "ts").select(
            "user_id", "ts", "rating"
        )
        return ratings.filter(is_finite(col("rating")))

    def store(self, batch: DataFrame, label: str) -> None:
        ts_micros = unix_micros("ts")
        time_bucket = (ts_micros - pmod(ts_micros, lit(self.gap_micros))).alias("slot")
        batch_sessions = batch.groupBy("user_id", time_bucket).agg(
            F.min(ts_micros).alias("session_start"),
            F.max(ts_micros).alias("session_end"),
            count("*").alias("n_ratings"),
            F.sum("rating").alias("sum_rating"),
            lit(True).alias("is_new"),
        )
        user_bounds = batch.groupBy("user_id").agg(
            (F.min(ts_micros) - self.gap_micros).alias("since"),
            (F.max(ts_micros) + self.gap_micros).alias("until"),
        )

        def overlaps_span(first_day: Column, last_day: Column) -> Column:
            since, until = (
                unix_date(day) * _MICROS_PER_DAY for day in (first_day, last_day + 1)
            )
            meets_lower_bound = col("session_end") >= since - self.gap_micros
            return meets_lower_bound & (col("session_start") <= until + self.gap_micros)

        in_range = DaySpans.of(batch, utc_day(col("ts"))).any(overlaps_span)

        def prune_sessions(sessions: DataFrame) -> DataFrame:
            """Keep sessions the batch may merge with. Ends only grow, so later versions match too."""
            meets_lower_bound = col("session_end") >= col("since")
            meets_upper_bound = col("session_start") <= col("until")
            candidates = (
                sessions.filter(in_range)
                .join(user_bounds, "user_id")
                .filter(meets_lower_bound & meets_upper_bound)
            )
            return candidates.drop("since", "until")

        stored_sessions = self.table.read(prune_sessions)
        intervals = batch_sessions.drop("slot").unionByName(
            stored_sessions.withColumn("is_new", lit(False))
        )
        self.table.upsert(self._joined_up(intervals), label)

    def read(self) -> DataFrame:
        timestamps = {
            name: timestamp_micros(name) for name in ("session_start", "session_end")
        }
        return (
            self.table.read()
            .withColumns(timestamps)
            .select("*", mean_of_totals())
            .drop("sum_rating")
        )

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals, returning changed sessions and tombstones for stored ones they absorb."""
        is_new = col("is_new")
        starts_session = col("opens")
        user_window = Window.partitionBy("user_id").orderBy("session_start", is_new)
        previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = col("session_start") - previous_end
        intervals = intervals.withColumn(
            "opens", coalesce(idle_micros > self.gap_micros, lit(True))
        )
        running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
        intervals = intervals.withColumn(
            "session", count_if(starts_session).over(running_window)
        )

        session_window = Window.partitionBy("user_id", "session")
        merged = intervals.withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "n_ratings": F.sum("n_ratings").over(session_window),
                "sum_rating": F.sum("sum_rating").over(session_window),
                "changed": bool_or(is_new).over(session_window),
            }
        )
        return merged.filter(col("changed") & (starts_session | ~is_new)).withColumn(
            DELETED, ~starts_session
        )
