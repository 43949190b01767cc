"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

For any set of up to ``radius`` bits, a covering family contains a bit mask that clears them all.
Two fingerprints within that Hamming distance therefore share a bucket in at least one hash table,
so there are no false negatives.

Fingerprints are deduplicated before the search. A hot bucket is split with a covering family over
the bits its mask clears, and each bucket emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from reelstats.llm.columns import map_slices, null_to_empty
from reelstats.operators.components import connected_components
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_HOT_BUCKET_MIN_SAMPLES = 32
_MAX_RADIUS = 7


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of the shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is one shingle, and a null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return map_slices(fingerprint_batch, null_to_empty(text).cast("binary"), "long")


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that all keep ``fixed_bits``.

    Each free bit is assigned a non-zero vector over GF(2) of length ``radius + 1``. Each mask is
    defined by another such vector and clears the bits orthogonal to it. Any ``radius`` vectors
    have a common orthogonal vector, so any ``radius`` free bits are all cleared by some mask.
    """
    # Assign sparse vectors first, so every mask keeps some free bits even when there are few.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    bit_codes = list(zip(free_bits, cycle(vectors)))
    masks = (
        sum(((code & v).bit_count() & 1) << bit for bit, code in bit_codes)
        for v in vectors
    )
    return sorted({fixed_bits | (mask - (mask >> 63 << 64)) for mask in masks})


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 4, bucket_size: int = 4096
) -> DataFrame:
    """Return edges ``a``-``b`` between distinct ``fingerprint`` values that are near duplicates.

    The edges give the same connected components as linking every pair within ``radius``.
    ``bucket_size`` is the approximate maximum number of fingerprints compared in one bucket. It
    affects only how the work is partitioned.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {_MAX_RADIUS}")

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (members.values.to_numpy() for members in batch["members"])
            edges = (
                edge
                for members in buckets
                for edge in _spanning_forest(members, radius)
            )
            endpoints = np.array(list(_drop_cycle_edges(edges)), np.int64).reshape(
                -1, 2
            )
            yield pa.record_batch([endpoints[:, 0], endpoints[:, 1]], names=["a", "b"])

    bucketed = _assign_buckets(fingerprints.select("fingerprint"), radius, bucket_size)
    buckets = bucketed.repartition("bucket").groupBy("bucket")
    members = buckets.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return (
        members.filter(size("members") > 1)
        .mapInArrow(build_forests, "a long, b long")
        .distinct()
    )


def group_fingerprints(
    df: DataFrame, radius: int = 4, bucket_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id."""
    df = materialize(df.select("doc_id", "fingerprint"))
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    labels = connected_components(link_fingerprints(distinct, radius, bucket_size))
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(col("label").isNotNull() | (col("n") > 1))
    duplicates = materialize(
        duplicates.withColumn("label", coalesce("label", "fingerprint"))
    )
    min_ids = duplicates.groupBy("label").agg(F.min("first").alias("leader"))
    component_ids = join_dimension(duplicates, min_ids, "label").select(
        "fingerprint", "leader"
    )
    return join_dimension(df, component_ids, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``radius`` are linked, including the zero fingerprint of
    null and empty texts. ``component_id`` is the smallest id in the connected component, and is
    null only if all its ids are null. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Rows that share an id are
    distinguished by a hash of their text, and identical rows are deduplicated.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("digest"),
    ).alias("doc_id")
    fingerprints = docs.select(
        row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    canonical = group_fingerprints(fingerprints, radius).filter(
        col("doc_id") == col("component_id")
    )
    # The key must be top-level columns for dropDuplicates and the join to share one text shuffle.
    keyed = docs.select(row_key, struct("*").alias("row")).select("doc_id.*", "row")
    key_cols = keyed.columns[:-1]
    return (
        keyed.dropDuplicates(key_cols)
        .join(canonical.select("doc_id.*"), key_cols, "semi")
        .select("row.*")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` a ``bucket`` per LSH table, recursively splitting hot buckets.

    Hot buckets are detected by sampling. Bucket ids are hashes; a collision causes extra
    comparisons but does not change which fingerprints are connected.
    """

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        families = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)

    def explode_buckets(df: DataFrame, masks: Column) -> DataFrame:
        bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        exploded = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded.withColumn("bucket", bucket)

    sample_interval = max(bucket_size // _HOT_BUCKET_MIN_SAMPLES, 1)
    is_sampled = pmod(xxhash64("fingerprint"), sample_interval) == 0
    is_splittable = 64 - bit_count("mask") > max(radius, bucket_size.bit_length() - 1)

    def split_hot_buckets(bucketed: DataFrame) -> DataFrame:
        sizes = bucketed.filter(is_sampled & is_splittable).groupBy("bucket").count()
        hot_buckets = materialize(
            sizes.filter(col("count") * sample_interval > bucket_size).select("bucket")
        )
        if hot_buckets.isEmpty():
            return bucketed
        refined = explode_buckets(
            join_dimension(bucketed, hot_buckets, "bucket", "semi"),
            refine_masks("mask"),
        )
        return join_dimension(bucketed, hot_buckets, "bucket", "anti").unionByName(
            split_hot_buckets(refined)
        )

    initial_masks = lit(covering_masks(radius)).cast("array<long>")
    return split_hot_buckets(explode_buckets(fingerprints, initial_masks)).drop("mask")


def _spanning_forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield an edge from each component's minimum to its other members, visiting each once."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            in_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = unvisited[in_radius].tolist()
            unvisited = unvisited[~in_radius]
            frontier += neighbours
            yield from zip(repeat(root), neighbours)


def _drop_cycle_edges(edges: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Drop redundant edges using union-find, since near duplicates collide in many LSH tables."""
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        if find_root(a) != find_root(b):
            parents[find_root(b)] = find_root(a)
            yield a, b
