"""Data quality checks for records that the reports drop, double-count or hide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    size,
    when,
    zeroifnull,
)

from reelstats.functions.audience import GENDERS
from reelstats.functions.catalogue import genre_entries
from reelstats.operators.aggregates import dedupe_by_label
from reelstats.operators.filters import filter_not_null
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import HotKeys, join_dimension, aggregate_by_key
from reelstats.plans import core
from reelstats.sources.scratch import materialize


def unmatched_ids(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Return orphaned movie and user ids in the ratings, and dimension ids that have no ratings."""

    def find_unmatched(
        dimension: DataFrame, key: str, orphan_kind: str, unused_kind: str
    ) -> DataFrame:
        occurrences = union_shards(
            ratings.select(col(key).alias("id"), lit(False).alias("listed")),
            dimension.select(col(key).alias("id"), lit(True).alias("listed")),
        )
        is_listed = col("listed")
        ids = filter_not_null(occurrences, "id").groupBy("id")
        ids = ids.agg(
            count_if(~is_listed).alias("n_ratings"), bool_or(is_listed).alias("listed")
        )
        return ids.filter(~is_listed | (col("n_ratings") == 0)).select(
            when(is_listed, unused_kind).otherwise(orphan_kind).alias("kind"),
            "id",
            "n_ratings",
        )

    return union_shards(
        find_unmatched(movies, "movie_id", "unknown_movie", "unrated_movie"),
        find_unmatched(users, "user_id", "unknown_user", "idle_user"),
    )


def dimension_conflicts(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys with their counts of distinct versions and affected ratings."""

    def find_duplicate_keys(
        dimension: DataFrame, kind: str, *attributes: str
    ) -> DataFrame:
        key = f"{kind}_id"
        versions = filter_not_null(dimension, key).groupBy(key, *attributes).count()
        ids = versions.groupBy(key).agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_versions")
        )
        ids = ids.filter(col("n_rows") > 1).join(
            ratings.groupBy(key).count(), key, "left"
        )
        return ids.select(
            lit(kind).alias("kind"),
            col(key).alias("id"),
            "n_rows",
            "n_versions",
            zeroifnull("count").alias("n_ratings"),
        )

    return union_shards(
        find_duplicate_keys(movies, "movie", "title", "genres"),
        find_duplicate_keys(users, "user", "gender", "age"),
    )


def movies_hidden_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies dropped when the movie report deduplicates by title, keeping the highest id."""
    stats = materialize(core.movie_rating_stats(ratings, movies))
    shown = dedupe_by_label(stats, "title", "movie_id").select(
        "title",
        col("movie_id").alias("shown_movie_id"),
        col("avg_rating").alias("shown_avg_rating"),
    )
    hidden = join_dimension(stats, shown, "title").filter(
        col("movie_id") != col("shown_movie_id")
    )
    return hidden.select(*stats.columns, "shown_movie_id", "shown_avg_rating")


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return duplicate ratings with their counts in the first shard and in later shards."""
    is_first_shard = col("shard") == 1

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "movie_id", "rating", "ts").agg(
            count_if(is_first_shard).alias("n_first"),
            count_if(~is_first_shard).alias("n_second"),
        )

    # Nearly all rows are unique, so partial aggregation before the shuffle would only waste memory.
    hot_keys = HotKeys.of(ratings, "user_id", "movie_id", "ts")
    counts = aggregate_by_key(ratings, hot_keys, count_copies, ratings.count())
    duplicates = counts.filter(col("n_first") + col("n_second") > 1)
    return duplicates.withColumn("across_shards", least("n_first", "n_second") > 0)


def report_coverage(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the ratings that each of the four analyses includes, and those it drops by reason."""
    has_title = F.max("title") != ""
    has_genre = size(genre_entries(F.max("genres"))) > 0
    by_movie = movies.groupBy("movie_id").agg(
        _coverage_outcome(has_title, "no_title").alias("movie"),
        _coverage_outcome(has_genre, "no_genre").alias("genre"),
    )
    by_user = users.groupBy("user_id").agg(
        _coverage_outcome(F.max("gender").isin(*GENDERS), "other_gender").alias(
            "gender"
        ),
        _coverage_outcome(count("age") > 0, "no_age").alias("age"),
    )
    outcomes = union_shards(
        _count_outcomes(ratings, by_movie, "unknown_movie"),
        _count_outcomes(ratings, by_user, "unknown_user"),
    )
    counts = outcomes.groupBy("analysis", "outcome").agg(
        F.sum("count").alias("n_ratings")
    )
    total = F.sum("n_ratings").over(Window.partitionBy("analysis"))
    return counts.withColumn("share", col("n_ratings") / total)


def _coverage_outcome(condition: Column, reason: str) -> Column:
    return when(condition, "counted").otherwise(reason)


def _count_outcomes(
    ratings: DataFrame, outcomes_by_id: DataFrame, unmatched_outcome: str
) -> DataFrame:
    """Count ratings per id and label each count with that id's outcome in every analysis."""
    key, *analyses = outcomes_by_id.columns
    is_incomplete = col("movie_id").isNull() | col("rating").isNull()
    counts = ratings.groupBy(key, is_incomplete.alias("incomplete")).count()
    labeled = counts.join(outcomes_by_id, key, "left")
    labeled = labeled.unpivot(["incomplete", "count"], analyses, "analysis", "verdict")
    outcome = coalesce(
        when(col("incomplete"), "incomplete"), "verdict", lit(unmatched_outcome)
    )
    return labeled.select("analysis", outcome.alias("outcome"), "count")
