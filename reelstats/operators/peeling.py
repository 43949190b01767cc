"""The k-core of the rating graph, computed by iteratively removing low-degree nodes."""

import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull

from reelstats.operators.components import partition_graph
from reelstats.operators.graph import RatingGraph
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize, materialize_all

_PLAIN_PASSES = 4
_FRAGILE_FACTOR = 3


def peel(
    graph: RatingGraph, min_degree: int, slice_nodes: int = 100_000
) -> tuple[DataFrame, DataFrame]:
    """Return the users and movies in the k-core, each with its ``degree`` within the core.

    Each iteration removes all movies below ``min_degree``, then all such users, and decrements
    their neighbors' degrees. Most graphs converge in a few iterations. A long chain would lose only
    one edge per iteration, so later iterations also propagate removals locally, within connected
    subgraphs (slices) of about ``slice_nodes`` nodes. Iteration stops when no node can be removed.
    """
    degree = F.count("*").alias("degree")
    lost_edges = F.count("*").alias("lost")
    below_min = col("degree") < min_degree
    degrees = (
        graph.edges.groupBy(node_col).agg(degree) for node_col in ("user", "movie")
    )
    users, movies = materialize_all(*degrees)
    slices = None
    for iteration in count():
        # Removals create more low-degree nodes, so rebuild the slices at doubling intervals.
        if iteration >= _PLAIN_PASSES and iteration.bit_count() == 1:
            slices = _partition_low_degree_edges(
                graph, users, movies, min_degree, slice_nodes
            )
        if slices is not None:
            removed_movies = _follow_cascades(slices, users, movies, min_degree)
            movies = _decrement_degrees(movies, removed_movies, "movie")
        if movies.filter(below_min).isEmpty() and users.filter(below_min).isEmpty():
            return users, movies
        users = _decrement_degrees(
            users, graph.to_users(movies.filter(below_min), lost_edges), "user"
        )
        decrements = graph.to_movies(users.filter(below_min), lost_edges)
        users = users.filter(~below_min)
        movies = _decrement_degrees(movies.filter(~below_min), decrements, "movie")


def _decrement_degrees(
    nodes: DataFrame, decrements: DataFrame, node_col: str
) -> DataFrame:
    degree = (col("degree") - zeroifnull("lost")).alias("degree")
    return materialize(
        nodes.join(decrements, node_col, "left").select(node_col, degree)
    )


def _partition_low_degree_edges(
    graph: RatingGraph,
    users: DataFrame,
    movies: DataFrame,
    min_degree: int,
    slice_nodes: int,
) -> DataFrame:
    """Return the edges between low-degree nodes, grouped by connectivity into ``slice`` ids."""
    max_degree = _FRAGILE_FACTOR * min_degree
    edges = graph.edges.select("user", "movie")
    for node_col, nodes in (("movie", movies), ("user", users)):
        edges = join_dimension(
            edges,
            nodes.filter(col("degree") < max_degree),
            node_col,
            "semi",
            graph.skew,
        )
    edges = materialize(edges)
    node_labels = partition_graph(
        edges.select(-col("user"), "movie").toDF("a", "b"), slice_nodes
    )
    n_slices = max(math.ceil(node_labels.count() / slice_nodes), 1)
    slice_ids = node_labels.select("node", pmod(xxhash64("label"), n_slices)).toDF(
        "movie", "slice"
    )
    return materialize(edges.join(slice_ids, "movie"))


def _follow_cascades(
    slices: DataFrame, users: DataFrame, movies: DataFrame, min_degree: int
) -> DataFrame:
    """Return the movies removed by peeling each slice locally, with their full degree as ``lost``.

    Each task assumes that all edges outside its slice remain. The degrees count the edges between
    the given users and movies, so any node it removes is guaranteed to be outside the core.
    """

    def peel_slice(table: pa.Table) -> pa.Table:
        degrees, neighbors = {}, defaultdict(list)
        for edge in table.to_pylist():
            user, movie = -edge["user"], edge["movie"]
            degrees[user], degrees[movie] = edge["user_degree"], edge["movie_degree"]
            neighbors[user].append(movie)
            neighbors[movie].append(user)
        remaining_degrees = dict(degrees)
        removed = [
            node for node, degree in remaining_degrees.items() if degree < min_degree
        ]
        for node in removed:
            for neighbor in neighbors[node]:
                remaining_degrees[neighbor] -= 1
                if remaining_degrees[neighbor] == min_degree - 1:
                    removed.append(neighbor)
        removed_movies = [
            {"movie": node, "lost": degrees[node]} for node in removed if node > 0
        ]
        return pa.Table.from_pylist(
            removed_movies, pa.schema({"movie": pa.int64(), "lost": pa.int64()})
        )

    edges = slices.join(users.toDF("user", "user_degree"), "user")
    edges = edges.join(movies.toDF("movie", "movie_degree"), "movie")
    return edges.groupBy("slice").applyInArrow(peel_slice, "movie bigint, lost bigint")
