"""Cluster users into taste segments by the genre distribution of the movies they rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    transform,
)

from reelstats.models.clustering import cluster_users
from reelstats.models.profiles import genre_profiles, index_genres, with_sparse_features
from reelstats.operators.skew import Skew, join_dimension, aggregate_by_key
from reelstats.plans import inputs
from reelstats.sources.outputs import publish_tables
from reelstats.sources.scratch import materialize


def taste_clusters(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    k: int = 8,
    min_movies: int = 5,
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each user with at least ``min_movies``.

    Users are clustered on their genre profile: each genre's share of the movies they rated. Writes
    the cluster sizes to ``clusters`` and the centroids (mean profiles) to ``profiles``.
    """
    links = inputs.rating_links(ratings)
    skew = Skew.sampled(links)
    genre_index, movie_genres, n_genres = index_genres(
        inputs.get_movie_genre_sets(movies)
    )
    rated = join_dimension(links, movie_genres, "movie_id", skew=skew)
    hot_users = skew.hot_keys("user_id")
    genre_counts = aggregate_by_key(
        rated, hot_users, lambda df: genre_profiles(df.distinct()), ratings.count()
    )
    n_movies = col("overall.n")
    profiles = genre_counts.filter(n_movies >= min_movies).select(
        "user_id",
        n_movies.alias("n_movies"),
        col("genres.number").alias("number"),
        transform("genres.n", lambda n: n / n_movies).alias("share"),
    )
    user_features = with_sparse_features(
        profiles, n_genres + 1, col("number"), col("share")
    )
    clustered = materialize(cluster_users(user_features, k, iterations=12))
    user_cols = ["user_id", "n_movies", "cluster"]
    shares = clustered.select(*user_cols, inline(arrays_zip("number", "share")))

    cluster_sizes = clustered.groupBy("cluster").agg(count("*").alias("n_users"))
    share_sums = shares.groupBy("cluster", "number").agg(F.sum("share").alias("total"))
    mean_share = (col("total") / col("n_users")).alias("mean_share")
    centroids = materialize(
        share_sums.join(cluster_sizes, "cluster").select(
            "cluster", "number", mean_share
        )
    )
    cluster_profiles = centroids.join(genre_index, "number").select(
        "cluster", "genre", "mean_share"
    )
    publish_tables(output_dir, clusters=cluster_sizes, profiles=cluster_profiles)

    # |p - c|² = |c|² + Σ p(p - 2c), so the sum only needs the user's non-zero genres.
    share = col("share")
    centroid = col("mean_share")
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(centroid * centroid).alias("centre_part")
    )
    user_terms = join_dimension(shares, centroids, ["cluster", "number"]).groupBy(
        *user_cols
    )
    user_terms = user_terms.agg(F.sum(share * (share - 2 * centroid)).alias("own_part"))
    distance = sqrt(greatest(col("centre_part") + col("own_part"), lit(0.0)))
    # Safe to broadcast: one row per cluster, so at most k rows.
    return user_terms.join(broadcast(squared_norms), "cluster").select(
        *user_cols, distance.alias("distance")
    )
