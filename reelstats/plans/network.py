"""Iterative algorithms on the bipartite user-movie rating graph."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from reelstats.operators.components import connected_components
from reelstats.operators.filters import MIN_RATINGS
from reelstats.operators.graph import RatingGraph, iterate, rating_graph
from reelstats.operators.ordering import ranking_order, number_rows
from reelstats.operators.peeling import peel
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import Skew, join_dimension
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize


@dataclass(frozen=True)
class BiasModel:
    """Models a rating as the global ``mean`` plus a movie bias and a user bias (``offset``)."""

    mean: float
    movies: DataFrame
    users: DataFrame


def fit_biases(graph: RatingGraph, iterations: int, damping: float) -> BiasModel:
    """Fit movie and user biases alternately, regularized by ``damping`` neutral pseudo-ratings."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    global_mean = graph.edges.agg(zeroifnull(avg("rating"))).first()[0]
    bias = F.sum(col("rating") - global_mean - col("offset")) / (count("*") + damping)
    bias = bias.alias("offset")

    def update_biases(movies: DataFrame, *extra_aggs: Column) -> DataFrame:
        return graph.via_users(
            movies.select("movie", "offset"), [bias], [bias, *extra_aggs]
        )

    zero_bias_edges = graph.edges.withColumn("offset", lit(0.0))
    movies = zero_bias_edges.groupBy("movie").agg(bias, *_count_and_mean_exprs())
    if iterations > 1:
        movies = iterate(
            movies.select("movie", "offset"), update_biases, iterations - 2
        )
        movies = update_biases(movies, *_count_and_mean_exprs())
    movies = materialize(movies)
    return BiasModel(
        global_mean, movies, graph.to_users(movies.select("movie", "offset"), bias)
    )


def bias_adjusted_scores(
    ratings: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return each movie's score adjusted for the biases of its raters."""
    with rating_graph(_get_rating_edges(ratings)) as graph:
        model = fit_biases(graph, iterations, damping)
        scores = model.movies.withColumn("score", model.mean + col("offset"))
        return graph.name_movies(scores.drop("offset"))


def reputation_weighted_means(
    ratings: DataFrame, iterations: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Compute movie means, weighting each rater by ``1 / (tolerance + MSE against those means)``."""
    rating, weight = col("rating"), col("weight")
    reputation = 1 / (tolerance + avg(F.pow(rating - col("score"), 2)))
    weighted_mean = F.sum(weight * rating) / F.sum(weight)
    with rating_graph(_get_rating_edges(ratings)) as graph:

        def update_scores(movies: DataFrame) -> DataFrame:
            user_agg = reputation.alias("weight")
            movie_agg = weighted_mean.alias("score")
            return graph.via_users(movies, [user_agg], [movie_agg])

        raw_stats = materialize(
            graph.edges.groupBy("movie").agg(*_count_and_mean_exprs())
        )
        initial_scores = raw_stats.select("movie", col("avg_rating").alias("score"))
        return graph.name_movies(
            raw_stats.join(iterate(initial_scores, update_scores, iterations), "movie")
        )


def movie_centrality(
    ratings: DataFrame, iterations: int = 10, reset_prob: float = 0.15
) -> DataFrame:
    """Compute movie PageRank using a movie-user-movie random walk over likes."""
    degree = count("*").alias("n_fans")
    with rating_graph(inputs.get_like_edges(ratings), distinct=True) as graph:
        uniform_score = 1 / max(graph.movies.count(), 1)
        score = reset_prob * uniform_score + (1 - reset_prob) * F.sum("share")

        def update_scores(movies: DataFrame) -> DataFrame:
            contribs = movies.select(
                "movie", (col("score") / col("n_fans")).alias("share")
            )
            user_contrib = avg("share").alias("share")
            return graph.via_users(
                contribs, [user_contrib], [degree, score.alias("score")]
            )

        initial_scores = graph.edges.groupBy("movie").agg(
            degree, lit(uniform_score).alias("score")
        )
        return graph.name_movies(iterate(initial_scores, update_scores, iterations))


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Label each movie with its connected component, identified by the smallest movie id in it.

    Movies are connected through shared raters. Each user's movies are linked to one hub movie
    rather than pairwise. Using the most rated as the hub lets most of these edges be deduplicated.
    """
    links = inputs.rating_links(ratings)
    by_popularity = (
        links.groupBy("movie_id").count().orderBy(*ranking_order("count", "movie_id"))
    )
    movies, _ = number_rows(by_popularity.drop("count"), "movie")
    skew = Skew.sampled(links)
    edges = join_dimension(links, movies, "movie_id", skew=skew)
    hubs = materialize(edges.groupBy("user_id").agg(F.min("movie").alias("hub")))
    hub_edges = (
        join_dimension(edges, hubs, "user_id", skew=skew)
        .select("movie", "hub")
        .distinct()
    )
    labels = connected_components(hub_edges.toDF("a", "b")).withColumnRenamed(
        "node", "movie"
    )

    users_per_hub = hubs.groupBy(col("hub").alias("movie")).count()
    members = materialize(
        movies.join(labels, "movie").join(users_per_hub, "movie", "left")
    )
    components = members.groupBy("label").agg(
        F.min("movie_id").alias("component"),
        count("*").alias("n_movies"),
        F.sum("count").alias("n_users"),
    )
    return join_dimension(
        members.select("movie_id", "label"), components, "label"
    ).drop("label")


def dense_rating_core(ratings: DataFrame, min_degree: int = MIN_RATINGS) -> DataFrame:
    """Return the k-core: the largest subgraph whose nodes have at least ``min_degree`` neighbours."""
    with rating_graph(inputs.rating_links(ratings), distinct=True) as graph:
        users, movies = peel(graph, min_degree)
        nodes_by_kind = {
            "user": graph.name_users(users),
            "movie": graph.name_movies(movies),
        }
    return union_shards(
        *(
            nodes.select(
                lit(kind).alias("kind"), col(f"{kind}_id").alias("id"), "degree"
            )
            for kind, nodes in nodes_by_kind.items()
        )
    )


def _get_rating_edges(ratings: DataFrame) -> DataFrame:
    return inputs.filter_finite_ratings(ratings, "user_id").select(
        "user_id", "movie_id", "rating"
    )


def _count_and_mean_exprs() -> tuple[Column, Column]:
    return count("*").alias("n_ratings"), avg("rating").alias("avg_rating")
