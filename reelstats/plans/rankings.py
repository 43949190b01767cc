"""Top-k lists and full-catalogue movie rankings. Ties are broken by ascending movie id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from reelstats.operators.aggregates import stats_by_key, stats_by_tag
from reelstats.operators.filters import MIN_RATINGS, filter_min_support
from reelstats.operators.joins import join_users, label_with_fallback
from reelstats.operators.ordering import ranking_order, top_k_per_group, with_rank
from reelstats.plans import core, inputs
from reelstats.sources.scratch import materialize

_LIST_COLUMNS = ("rank", "movie_id", "title", "avg_rating", "n_ratings")


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the ``k`` highest-rated movies per genre, excluding movies without a title."""
    stats = core.filter_eligible_movies(
        stats_by_key(inputs.filter_finite_ratings(ratings), "movie_id"), min_count
    )
    candidates = core.join_titles(stats, movies).join(
        inputs.get_distinct_movie_genres(movies), "movie_id"
    )
    top_movies = top_k_per_group(
        candidates, ["genre"], ranking_order("avg_rating", "movie_id"), k
    )
    return top_movies.select("genre", *_LIST_COLUMNS)


def top_movies_per_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Return the ``k`` highest-rated movies per (gender, age group) segment."""
    segment_columns = ["gender", "age_group"]
    segment_ratings = join_users(
        inputs.filter_finite_ratings(ratings), inputs.get_user_segments(users)
    )
    stats = core.filter_eligible_movies(
        stats_by_key(segment_ratings, *segment_columns, "movie_id"), min_count
    )
    top_movies = top_k_per_group(
        stats, segment_columns, ranking_order("avg_rating", "movie_id"), k
    )
    with_titles = label_with_fallback(
        top_movies, inputs.get_movie_titles(movies), aggregated=True
    )
    return with_titles.select(*segment_columns, *_LIST_COLUMNS)


def weighted_movie_ranking(
    ratings: DataFrame, movies: DataFrame, damping: int = 5
) -> DataFrame:
    """Rank titled movies by Bayesian average, adding ``damping`` ratings at the global mean."""
    movie_stats = materialize(
        stats_by_key(inputs.filter_finite_ratings(ratings), "movie_id")
    )
    global_mean = stats_by_tag(movie_stats).select("avg_rating").scalar()
    score = (col("sum_rating") + damping * global_mean) / (col("n_ratings") + damping)
    scored = core.join_titles(movie_stats, movies).select(
        "movie_id", "title", "n_ratings", "avg_rating", score.alias("score")
    )
    return with_rank(scored, ranking_order("score", "movie_id"))


def rank_shift_after_delivery(
    ratings: DataFrame, shard: int = 2, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Compare each movie's rank over deliveries before ``shard`` with its rank over all of them."""
    is_earlier = (col("shard") < shard).alias("earlier")
    partial_stats = stats_by_key(
        inputs.filter_finite_ratings(ratings), "movie_id", is_earlier
    )
    phases = when(col("earlier"), lit(["before", "after"])).otherwise(lit(["after"]))
    stats = stats_by_tag(
        partial_stats.withColumn("phase", explode(phases)), "phase", "movie_id"
    )
    ranked = with_rank(
        filter_min_support(stats, min_count),
        ranking_order("avg_rating", "movie_id"),
        by=["phase"],
    )
    pivot_exprs = (
        F.max(when(col("phase") == phase, col(column))).alias(f"{prefix}_{phase}")
        for prefix, column in (("avg", "avg_rating"), ("rank", "rank"))
        for phase in ("before", "after")
    )
    pivoted = ranked.groupBy("movie_id").agg(*pivot_exprs)
    return pivoted.withColumn("places_gained", col("rank_before") - col("rank_after"))
