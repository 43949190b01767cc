"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelstats.operators.reshape import explode_symmetric_pair
from reelstats.operators.skew import Skew, can_broadcast, join_dimension
from reelstats.sources.scratch import materialize


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with the ``label`` of its connected component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    merges nodes with the same label. The graph shrinks by a constant factor, so even a long chain
    needs only a logarithmic number of iterations. Once contraction leaves at most
    ``max_local_edges`` edges, a single task finishes with union-find. Each label is an arbitrary
    node of its component.
    """
    edges = materialize(edges.select("a", "b"))
    labels = mapping = materialize(_label_by_min_neighbour(edges, seed=0))
    for seed in count(1):
        edges = materialize(_contract_edges(edges, mapping))
        n_edges = edges.count()
        if n_edges == 0:
            return labels
        if n_edges <= max_local_edges:
            return _relabel_nodes(labels, materialize(_union_find_roots(edges)))
        mapping = materialize(_label_by_min_neighbour(edges, seed))
        labels = _relabel_nodes(labels, mapping)


def partition_graph(
    edges: DataFrame, max_nodes: int, max_local_edges: int = 100_000
) -> DataFrame:
    """Like ``connected_components``, but split into partitions of at most about ``max_nodes`` nodes.

    Contraction rejects merges that would exceed the limit and skips partitions over half full.
    """
    edges = materialize(edges.select("a", "b"))
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    labels = materialize(nodes.withColumn("label", col("node")))
    for seed in range(2 * max_nodes.bit_length()):
        sizes = materialize(
            labels.groupBy("label").count().filter(2 * col("count") <= max_nodes)
        )
        edges = join_dimension(edges.select("a", "b"), sizes.toDF("a", "size_a"), "a")
        edges = materialize(join_dimension(edges, sizes.toDF("b", "size_b"), "b"))
        if edges.count() <= max_local_edges:
            return materialize(
                _relabel_nodes(labels, materialize(_partition_by_bfs(edges, max_nodes)))
            )
        candidates = _label_by_min_neighbour(edges, seed).join(
            sizes.toDF("node", "size"), "node"
        )
        candidates = materialize(candidates)
        merges = candidates.groupBy("label").agg(
            (F.sum("size") <= max_nodes).alias("fits")
        )
        new_label = when(col("fits"), col("label")).otherwise(col("node"))
        mapping = materialize(
            join_dimension(candidates, merges, "label").select(
                "node", new_label.alias("label")
            )
        )
        labels = materialize(_relabel_nodes(labels, mapping))
        edges = _contract_edges(edges, mapping)
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    node = col("node")
    neighbour = col("neighbour")
    neighbour_hash = xxhash64(lit(seed), neighbour)
    neighbours = edges.select(
        explode_symmetric_pair("a", "b").alias("node", "neighbour")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        min_by(neighbour, neighbour_hash).alias("neighbour")
    )
    label = when(neighbour_hash < xxhash64(lit(seed), node), neighbour).otherwise(node)
    return min_neighbours.select("node", label.alias("label"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    skew = Skew.sampled(edges, "a", "b")
    relabelled = join_dimension(edges, mapping.toDF("a", "x"), "a", skew=skew)
    relabelled = join_dimension(relabelled, mapping.toDF("b", "y"), "b", skew=skew)
    cross_edges = relabelled.filter(col("x") != col("y"))
    return cross_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _relabel_nodes(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = join_dimension(
        labels, mapping.toDF("label", "merged"), "label", "left"
    )
    relabelled = relabelled.select("node", coalesce("merged", "label").alias("label"))
    return relabelled if can_broadcast(mapping) else materialize(relabelled)


def _union_find_roots(edges: DataFrame) -> DataFrame:
    """Map each node of a small graph to the root of its component using union-find."""

    def find_roots(table: pa.Table) -> pa.Table:
        parents = {}

        def find(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            parents[find(a)] = find(b)
        nodes = list(parents)
        return pa.table([nodes, [find(node) for node in nodes]], schema=table.schema)

    return edges.groupBy().applyInArrow(find_roots, edges.schema)


def _partition_by_bfs(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Split a small graph into size-limited partitions in BFS order, each labelled by its first node."""

    def assign_partitions(table: pa.Table) -> pa.Table:
        sizes = {}
        neighbours = defaultdict(list)
        labels = {}
        for edge in table.to_pylist():
            for src, dst in ("ab", "ba"):
                sizes[edge[src]] = edge[f"size_{src}"]
                neighbours[edge[src]].append(edge[dst])
        for start in sorted(neighbours, key=lambda node: len(neighbours[node])):
            queue, label, capacity = [start], start, max_nodes
            for node in queue:
                if node not in labels:
                    if sizes[node] > capacity:
                        label, capacity = node, max_nodes
                    labels[node], capacity = label, capacity - sizes[node]
                    queue += neighbours[node]
        columns = [list(labels), list(labels.values())]
        return pa.table(columns, schema=table.select(["a", "b"]).schema)

    return edges.groupBy().applyInArrow(
        assign_partitions, edges.select("a", "b").schema
    )
