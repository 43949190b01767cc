"""Recommend movies that are popular among users with similar taste.

User embeddings are learned from the user-movie graph alone, without genres: random movie vectors
are repeatedly averaged across the rating edges, leaving the directions that separate audiences
(power iteration clustering, Lin and Cohen, ICML 2010). Every step is linear in the number of ratings.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from reelstats.models.clustering import cluster_users
from reelstats.models.holdout import (
    HOLDOUT_START,
    evaluation_columns,
    publish_with_evaluation,
    split_by_time,
)
from reelstats.operators.graph import RatingGraph, rating_graph
from reelstats.operators.skew import Skew
from reelstats.operators.unseen import top_k_unseen
from reelstats.plans import inputs
from reelstats.session import run_concurrently
from reelstats.sources.scratch import materialize

_EMBEDDING_COLUMNS = tuple(f"axis_{n}" for n in range(8))
_SMOOTHING_PASSES = 2

# Pseudo-counts added to each degree to down-weight users and movies with few ratings.
_USER_DAMPING, _MOVIE_DAMPING = 3, 10

# Prior strength, in users, that shrinks the scores of small segments towards global popularity.
_PRIOR_USERS = 50


def recommend_movies(
    ratings: DataFrame,
    output_dir: str,
    k: int = 10,
    min_movies: int = 5,
    n_segments: int = 16,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Recommend ``k`` unseen movies per user with at least ``min_movies`` before ``holdout_start``.

    ``score`` estimates the share of the user's taste segment that rated the movie. Writes the
    ``recommendations``, and an ``evaluation`` comparing their hits on the held-out ratings with
    a most-popular baseline.
    """
    training, held_out = map(inputs.rating_links, split_by_time(ratings, holdout_start))
    with rating_graph(training, distinct=True) as graph:
        embeddings = materialize(
            graph.users.join(_build_user_embeddings(graph, min_movies), "user")
        )
        user_features = embeddings.withColumn(
            "features", array_to_vector(_normalized_embedding())
        )
        clustered = cluster_users(user_features, n_segments, iterations=10)
        segment = col("cluster").alias("segment")
        user_segments = materialize(clustered.select("user", "user_id", segment))
        rater_counts = materialize(
            graph.edges.groupBy("movie").agg(count("*").alias("n_users"))
        )
        scores = materialize(
            graph.name_movies(
                _score_movies_by_segment(graph, user_segments, rater_counts)
            )
        )
        seen = materialize(
            graph.with_values(user_segments, graph.movies).drop("user", "movie")
        )
    user_segments = user_segments.drop("user")
    recs, baseline = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            top_k_unseen(user_segments, scores, seen, k, skew=graph.skew)
        ),
        lambda: _recommend_most_popular(
            user_segments, graph.name_movies(rater_counts), seen, k, graph.skew
        ),
    )
    return publish_with_evaluation(
        output_dir, "recommendations", recs, _evaluate_hits(recs, baseline, held_out)
    )


def _recommend_most_popular(
    user_segments: DataFrame,
    rater_counts: DataFrame,
    seen: DataFrame,
    k: int,
    skew: Skew,
) -> DataFrame:
    global_segment = lit(0).alias("segment")
    popularity = rater_counts.select(
        global_segment, "movie_id", col("n_users").alias("score")
    )
    user_segments, seen = (
        df.withColumn("segment", global_segment) for df in (user_segments, seen)
    )
    return top_k_unseen(user_segments, popularity, seen, k, skew=skew)


def _evaluate_hits(
    recs: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    is_model, is_hit = col("own"), col("hit")
    combined = recs.withColumn("own", lit(True)).union(
        baseline.withColumn("own", lit(False))
    )
    rated = held_out.distinct().withColumn("hit", lit(True))
    counts = (
        count_if(is_model & is_hit),
        count_if(~is_model & is_hit),
        count_if(is_model),
    )
    return combined.join(rated, ["user_id", "movie_id"], "left").agg(
        *evaluation_columns("hits", *counts)
    )


def _build_user_embeddings(graph: RatingGraph, min_movies: int) -> DataFrame:
    """Embed users with at least ``min_movies`` movies; similar users have high cosine similarity."""

    def damped_means(damping: int) -> list[Column]:
        means = (
            (F.sum(axis) / (count("*") + damping)).alias(axis)
            for axis in _EMBEDDING_COLUMNS
        )
        return [count("*").alias("degree"), *means]

    random_init = (
        (xxhash64(lit(axis), "movie_id") / 2.0**63).alias(axis)
        for axis in _EMBEDDING_COLUMNS
    )
    movies = graph.movies.select("movie", *random_init)
    for _ in range(_SMOOTHING_PASSES):
        user_aggs = damped_means(_USER_DAMPING)
        movie_aggs = damped_means(_MOVIE_DAMPING)
        movies = materialize(graph.via_users(movies, user_aggs, movie_aggs))
        # Mean-centre the vectors, or their common component would dominate the differences.
        centroid = movies.agg(
            *(_degree_weighted_mean(axis) for axis in _EMBEDDING_COLUMNS)
        ).first()
        movies = movies.select(
            "movie", *((col(a) - centroid[a]).alias(a) for a in _EMBEDDING_COLUMNS)
        )
    users = graph.to_users(movies, *damped_means(_USER_DAMPING))
    return users.filter(col("degree") >= min_movies)


def _degree_weighted_mean(axis: str) -> Column:
    return zeroifnull(F.sum(col(axis) * col("degree")) / F.sum("degree")).alias(axis)


def _normalized_embedding() -> Column:
    norm = sqrt(sum(F.pow(axis, 2) for axis in _EMBEDDING_COLUMNS))
    return array(*(zeroifnull(try_divide(axis, norm)) for axis in _EMBEDDING_COLUMNS))


def _score_movies_by_segment(
    graph: RatingGraph, user_segments: DataFrame, rater_counts: DataFrame
) -> DataFrame:
    """Score every movie for every segment by the smoothed share of its users who rated it."""
    # Safe to collect: one row per segment.
    segment_sizes = dict(user_segments.groupBy("segment").count().collect()) or {0: 0}
    counts = graph.to_movies(
        user_segments.select("user", "segment"),
        *(
            count_if(col("segment") == segment).alias(f"in_{segment}")
            for segment in segment_sizes
        ),
    )
    prior = _PRIOR_USERS * col("n_users") / max(graph.users.count(), 1)
    segment_scores = (
        struct(
            lit(segment).alias("segment"),
            ((zeroifnull(f"in_{segment}") + prior) / (size + _PRIOR_USERS)).alias(
                "score"
            ),
        )
        for segment, size in segment_sizes.items()
    )
    return rater_counts.join(counts, "movie", "left").select(
        "movie", inline(array(*segment_scores))
    )
