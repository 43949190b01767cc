"""The bipartite user-movie graph, partitioned for iterative message passing."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from reelstats.operators.ordering import number_rows
from reelstats.operators.skew import HotKeys, Skew, join_dimension
from reelstats.session import cached, run_concurrently
from reelstats.sources.scratch import materialize

# An edge's block id, which also salts the joins on its user and movie keys.
_BLOCK_COL = "_salt"
_MIN_BLOCK_EDGES = 100_000
_MAX_BLOCK_EDGES = 16_000_000


@dataclass(frozen=True)
class _EdgeBlocks:
    """``edges`` partitioned by user into ``count`` blocks. Only ``hot`` users span several blocks.

    ``routes`` is the routing table from each movie to the blocks that contain it.
    """

    edges: DataFrame
    routes: DataFrame
    hot: HotKeys
    count: int

    def join_movies(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        routed = self.routes.join(values.hint("shuffle_hash"), "movie")
        return self._join(edges, routed, "movie")

    def join_users(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        all_block_ids = sequence(lit(0), lit(self.count - 1))
        block_ids = when(self.hot.is_hot(), all_block_ids).otherwise(
            array(_user_block_id(self.count))
        )
        return self._join(edges, values.withColumn(_BLOCK_COL, block_ids), "user")

    def _join(self, edges: DataFrame, routed: DataFrame, node_col: str) -> DataFrame:
        replicated = routed.withColumn(_BLOCK_COL, explode(_BLOCK_COL)).repartitionById(
            self.count, _BLOCK_COL
        )
        return edges.join(replicated.hint("shuffle_hash"), [_BLOCK_COL, node_col])


@dataclass(frozen=True)
class RatingGraph:
    """Edges between integer ``user`` and ``movie`` indices, with lookups to the original ids."""

    users: DataFrame
    movies: DataFrame
    edges: DataFrame
    skew: Skew
    _blocks: _EdgeBlocks

    def to_users(self, movie_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join movie values to the edges and aggregate per user."""
        blocks = self._blocks
        return (
            blocks.join_movies(blocks.edges, movie_values)
            .groupBy("user")
            .agg(*aggregates)
        )

    def to_movies(self, user_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join user values to the edges and aggregate per movie."""
        blocks = self._blocks
        return (
            blocks.join_users(blocks.edges, user_values)
            .groupBy("movie")
            .agg(*aggregates)
        )

    def via_users(
        self,
        movie_values: DataFrame,
        user_aggs: Sequence[Column],
        movie_aggs: Sequence[Column],
    ) -> DataFrame:
        """Apply ``to_users`` and then ``to_movies``, keeping user values local to their blocks.

        ``movie_values`` may be read twice, so it should be materialized.
        """
        edges = self._blocks.edges
        hot_keys = self._blocks.hot
        movie_messages = self._blocks.join_movies(edges, movie_values)
        user_values = (
            movie_messages.filter(~hot_keys.is_hot())
            .groupBy(_BLOCK_COL, "user")
            .agg(*user_aggs)
        )
        user_messages = edges.join(
            user_values.hint("shuffle_hash"), [_BLOCK_COL, "user"]
        )
        if hot_keys:
            # Safe to broadcast: there are fewer than two hot users per shuffle partition.
            hot_values = broadcast(
                movie_messages.filter(hot_keys.is_hot()).groupBy("user").agg(*user_aggs)
            )
            user_messages = user_messages.unionByName(edges.join(hot_values, "user"))
        return user_messages.groupBy("movie").agg(*movie_aggs)

    def with_values(self, user_values: DataFrame, movie_values: DataFrame) -> DataFrame:
        """Inner-join the edges to both user values and movie values."""
        blocks = self._blocks
        joined = blocks.join_movies(
            blocks.join_users(blocks.edges, user_values), movie_values
        )
        return joined.drop(_BLOCK_COL)

    def name_users(self, values: DataFrame) -> DataFrame:
        """Replace the ``user`` index with the original ``user_id``."""
        return self.users.join(values, "user").drop("user")

    def name_movies(self, values: DataFrame) -> DataFrame:
        """Replace the ``movie`` index with the original ``movie_id``."""
        return self.movies.join(values, "movie").drop("movie")


@contextmanager
def rating_graph(
    interactions: DataFrame, distinct: bool = False
) -> Iterator[RatingGraph]:
    """Build a graph in two scans from rows of ``user_id``, ``movie_id`` and any edge attributes.

    The edges are cached in a few large blocks, partitioned by user, and never reshuffled. Each
    iteration shuffles a movie's values once per block that contains it, regardless of how many of
    the block's users rated it. Materialize results before leaving the ``with`` statement.
    """
    spark = interactions.sparkSession
    endpoints = interactions.select(
        posexplode(array("user_id", "movie_id")).alias("end", "id")
    )
    counts = materialize(endpoints.groupBy("end", "id").count())

    def index_nodes(endpoint: int, node_col: str) -> DataFrame:
        ids = counts.filter(col("end") == endpoint).select(
            col("id").alias(f"{node_col}_id"), "count"
        )
        return number_rows(ids.sortWithinPartitions(f"{node_col}_id"), node_col)[0]

    users, movies = run_concurrently(
        spark, partial(index_nodes, 0, "user"), partial(index_nodes, 1, "movie")
    )
    skew = Skew.counted(
        {"user_id": users, "user": users, "movie_id": movies, "movie": movies}
    )
    users = users.drop("count")
    movies = movies.drop("count")
    edges = join_dimension(interactions, movies, "movie_id", skew=skew).drop("movie_id")
    if distinct:
        edges = _distinct_edges(edges, users, skew)
    else:
        edges = materialize(
            join_dimension(edges, users, "user_id", skew=skew).drop("user_id")
        )
    with _partition_edges(edges, skew.hot_keys("user")) as blocks:
        yield RatingGraph(users, movies, edges, skew, blocks)


def iterate(
    values: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the input and the result of every iteration."""
    for _ in range(iterations):
        values = step(materialize(values))
    return materialize(values)


def _distinct_edges(interactions: DataFrame, users: DataFrame, skew: Skew) -> DataFrame:
    """Deduplicate edges and join user indices in one shuffle. Only hot users need a second."""
    hot_keys = skew.hot_keys("user_id")
    deduped_per_salt = (
        hot_keys.salt(interactions).repartition(*hot_keys.salted_columns).distinct()
    )
    edges = (
        hot_keys.join(deduped_per_salt, users)
        .withColumn("_hot", hot_keys.is_hot())
        .drop("user_id")
    )
    edges = materialize(edges)
    if hot_keys:
        edges = edges.filter(~col("_hot")).union(
            materialize(edges.filter("_hot").distinct())
        )
    return edges.drop("_hot")


@contextmanager
def _partition_edges(edges: DataFrame, hot_keys: HotKeys) -> Iterator[_EdgeBlocks]:
    """Partition and cache edges in the fewest blocks that use all cores and bound task memory."""
    n_edges = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(n_edges / (cores * _MAX_BLOCK_EDGES))
    n_blocks = max(min(task_waves * cores, n_edges // _MIN_BLOCK_EDGES), 2)
    salted_id = pmod(F.hash("movie", spark_partition_id()), n_blocks)
    block_edges = edges.withColumn(
        _BLOCK_COL,
        when(hot_keys.is_hot(), salted_id).otherwise(_user_block_id(n_blocks)),
    )
    with cached(block_edges.repartitionById(n_blocks, _BLOCK_COL)) as block_edges:
        # Spark only knows a cached table's partitioning once the cache is populated.
        block_edges.count()
        movie_blocks = (
            block_edges.select("movie", _BLOCK_COL)
            .distinct()
            .repartition(n_blocks, "movie")
        )
        with cached(
            movie_blocks.groupBy("movie").agg(
                collect_list(_BLOCK_COL).alias(_BLOCK_COL)
            )
        ) as routes:
            routes.count()
            yield _EdgeBlocks(block_edges, routes, hot_keys, n_blocks)


def _user_block_id(n_blocks: int) -> Column:
    return pmod(F.hash("user"), n_blocks)
