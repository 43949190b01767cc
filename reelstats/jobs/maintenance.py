"""Jobs that update stored tables from deliveries and change feeds.

Every job can be safely interrupted and rerun. Merges take a ``label`` that identifies their input
and acts as an idempotency key: an input is skipped if the table has already recorded its label.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hll_union,
    lit,
    when,
)

from reelstats.functions.numbers import is_finite
from reelstats.operators.aggregates import max_row_per_key, mean_of_totals
from reelstats.operators.history import (
    CHANGE_ORDER,
    DELETE,
    get_latest_changes,
    build_validity_periods,
)
from reelstats.operators.joins import dedupe_dimension
from reelstats.operators.skew import Skew, join_dimension
from reelstats.plans import core, estimates, inputs
from reelstats.sources.files import (
    recover_interrupted_publish,
    join_path,
    list_replaced_versions,
)
from reelstats.sources.outputs import publish_tables
from reelstats.sources.scratch import materialize
from reelstats.sources.stored_table import AppendTable, KeyedTable
from reelstats.sources.tables import SCHEMAS

# The current rating for each RATING_KEY is the maximum by RATING_ORDER, with nulls sorting lowest.
RATING_KEY = ("user_id", "movie_id")
RATING_ORDER = ("ts", "rating")
RATING_SCHEMA = "user_id string, movie_id string, rating double, ts timestamp"

_log = logging.getLogger(__name__)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating per user and movie, breaking ties by the higher rating."""
    valid_ratings = inputs.filter_finite_ratings(ratings, "user_id").select(
        *RATING_KEY, *RATING_ORDER
    )
    return max_row_per_key(valid_ratings, RATING_KEY, RATING_ORDER)


class LatestRatings:
    """The latest rating per user and movie, with a quarantine table for invalid rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, join_path(path, "ratings"), RATING_SCHEMA, RATING_KEY
        )
        self.quarantine = AppendTable(
            spark, join_path(path, "quarantine"), RATING_SCHEMA
        )

    def merge(self, ratings: DataFrame, label: str) -> None:
        """Upsert ratings by user and movie. An older rating never overwrites a newer one."""
        has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
        is_valid = has_ids & coalesce(is_finite(col("rating")), lit(False))
        self.quarantine.append(ratings.filter(~is_valid), label)
        self.table.upsert(
            self.table.newer_than_stored(get_latest_ratings(ratings), RATING_ORDER),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per user and movie."""
        return self.table.read()


class MovieTotals:
    """Per-movie totals, updated incrementally without rereading earlier deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "movie_id string, sum_rating double, n_ratings bigint, last_shard int"
        self.table = KeyedTable(spark, path, schema, ("movie_id",))

    def add(self, ratings: DataFrame, shard: int) -> None:
        """Add the ratings of delivery number ``shard``, unless it has already been applied."""
        totals = self.table.added_to_stored(
            core.aggregate_movie_totals(ratings), "sum_rating", "n_ratings"
        )
        last_shard = greatest(lit(shard), "stored.last_shard")
        self.table.upsert(totals.withColumn("last_shard", last_shard), f"shard-{shard}")

    def read(self) -> DataFrame:
        """Return one row per rated movie id."""
        return self.table.read().select(
            "movie_id", "sum_rating", "n_ratings", mean_of_totals(), "last_shard"
        )


class GenreAudienceSketches:
    """Bounded-size HyperLogLog sketches per genre and month, updated with each delivery."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "genre string, month date, sketch binary"
        self.table = KeyedTable(spark, path, schema, ("genre", "month"))

    def add(self, ratings: DataFrame, movies: DataFrame, label: str) -> None:
        """Merge the users in ``ratings`` into the stored sketches."""
        sketches = self.table.beside_stored(
            estimates.monthly_audience_sketches(ratings, movies)
        )
        merged = coalesce(hll_union("sketch", "stored.sketch"), "sketch")
        self.table.upsert(sketches.withColumn("sketch", merged), label)

    def read(self) -> DataFrame:
        """Return approximate distinct user counts per genre, monthly and all-time."""
        return estimates.estimate_genre_audience(self.table.read())


@dataclass(frozen=True)
class Dimension:
    """A movie or user dimension table maintained from a change data capture (CDC) feed.

    The table stores the latest change per key. Deletes are kept as tombstones, so a late-arriving
    older upsert cannot restore a deleted record.
    """

    table: KeyedTable
    attributes: tuple[str, ...]

    @classmethod
    def movies(cls, spark: SparkSession, path: str) -> "Dimension":
        """Return the movie dimension stored at ``path``."""
        table = KeyedTable(spark, path, SCHEMAS["movie_changes"], ("movie_id",))
        return cls(table, ("title", "genres"))

    @classmethod
    def users(cls, spark: SparkSession, path: str) -> "Dimension":
        """Return the user dimension stored at ``path``."""
        table = KeyedTable(spark, path, SCHEMAS["user_changes"], ("user_id",))
        return cls(table, ("gender", "age"))

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.table.keys[0]

    def start_from(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot as upserts that sort before every real change."""
        if "start" in self.table.labels():
            return
        initial_upserts = dedupe_dimension(
            snapshot, self.key, *self.attributes
        ).withColumns(
            {
                "op": lit("upsert"),
                "changed_at": lit(None).cast("timestamp"),
                "change_id": lit(None).cast("bigint"),
            }
        )
        self.table.upsert(
            self.table.newer_than_stored(initial_upserts, CHANGE_ORDER), "start"
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply inserts, updates and deletes, tolerating duplicate and out-of-order changes."""
        newer_changes = self.table.newer_than_stored(
            get_latest_changes(changes, self.key), CHANGE_ORDER
        )
        self.table.upsert(newer_changes, label)

    def read(self) -> DataFrame:
        """Return the non-deleted records, each with the id of its latest change, if any."""
        active_records = self.table.read().filter(col("op") != DELETE)
        return active_records.select(self.key, *self.attributes, "change_id")


def publish_enriched_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with ``ratings`` joined to the user and movie dimensions."""
    enriched = core.enrich_ratings(ratings, users, movies)
    return publish_tables(output_dir, ratings=enriched)["ratings"]


def publish_profile_history(
    users: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with ``history``, an SCD Type 2 table of user gender and age."""
    snapshot = dedupe_dimension(users, "user_id", "gender", "age")
    history = build_validity_periods(snapshot, changes, "user_id")
    return publish_tables(output_dir, history=history)["history"]


class ErasureResult(NamedTuple):
    """The per-movie impact of an erasure, and the replaced versions that still hold erased rows."""

    effect: DataFrame
    to_expire: list[str]


def erase_in_place(changes: DataFrame, path: str) -> ErasureResult:
    """Erase closed accounts from ``path/ratings``, first recovering any interrupted publish."""
    spark = changes.sparkSession
    recover_interrupted_publish(spark, path)
    return erase_closed_accounts(
        spark.read.parquet(join_path(path, "ratings")), changes, path
    )


def erase_closed_accounts(
    ratings: DataFrame, changes: DataFrame, output_dir: str
) -> ErasureResult:
    """Overwrite ``output_dir`` with ``ratings`` minus closed accounts and a per-movie ``effect``.

    An account is closed if its latest change is a delete. The output is validated before it is
    published. The input and any replaced output still contain the erased rows until their owner
    removes them, so the replaced directories are returned and logged.
    """
    latest_changes = get_latest_changes(
        changes.select("user_id", "op", *CHANGE_ORDER), "user_id"
    )
    closed_users = latest_changes.filter(col("op") == DELETE).select(
        "user_id", lit(True).alias("closed")
    )
    closed_users, skew = materialize(closed_users), Skew.sampled(ratings, "user_id")

    def verify_erasure(staged_tables: dict[str, DataFrame]) -> None:
        if n_unerased := join_dimension(
            staged_tables["ratings"], closed_users, "user_id", "semi", skew
        ).count():
            raise RuntimeError(
                f"{n_unerased} ratings of closed accounts were not erased"
            )

    retained = join_dimension(ratings, closed_users, "user_id", "anti", skew).select(
        *ratings.columns
    )
    flagged = join_dimension(
        inputs.filter_finite_ratings(ratings), closed_users, "user_id", "left", skew
    )
    retained_rating = when(col("closed").isNull(), col("rating"))
    effect = flagged.groupBy("movie_id").agg(
        count("closed").alias("n_erased"),
        count(retained_rating).alias("n_left"),
        avg("rating").alias("avg_before"),
        avg(retained_rating).alias("avg_after"),
    )
    effect = effect.filter(col("n_erased") > 0)
    effect = publish_tables(
        output_dir, verify_erasure, ratings=retained, effect=effect
    )["effect"]
    if to_expire := list_replaced_versions(ratings.sparkSession, output_dir):
        _log.warning(
            "erased rows remain until these are removed: %s", ", ".join(to_expire)
        )
    return ErasureResult(effect, to_expire)
