"""Count item co-occurrences: the number of baskets that each pair of items shares.

For integer items with ``min_count > 1``, baskets are shuffled instead of pairs: items are
hash-partitioned into blocks, and each block's task counts its pairs in full and keeps the frequent
ones. Otherwise pairs are generated in each basket's partition, pre-aggregated and shuffled once.
Large baskets are split into chunks that are cross-joined. No basket is truncated or dropped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from reelstats.operators.skew import Skew, join_dimension
from reelstats.session import get_shuffle_partitions
from reelstats.sources.scratch import materialize

# Each probe-only basket uses one bit of a 64-bit mask.
_MAX_PROBED = 63

# Approximate per-task limits: items held in memory, and pairs generated per batch.
_ITEMS_PER_BLOCK = 32_000_000
_PAIRS_AT_ONCE = 2_000_000


def count_cooccurrences(
    memberships: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_count: int,
    carry: Sequence[str] = (),
    piece_size: int = 1000,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose exact count ``n_common`` is at least ``min_count``.

    The ``carry`` columns are item attributes, returned for both items with suffixes ``_a`` and ``_b``.
    ``memberships`` must have no nulls. It is scanned more than once, so it should be materialized.
    """
    df = memberships.select(*basket_keys, col(item_col).alias("item"), *carry)
    basket_sizes = materialize(df.groupBy(*basket_keys).count())
    large_baskets = basket_sizes.select(
        *basket_keys, ceil(col("count") / piece_size).alias("n_pieces")
    )
    large_baskets = materialize(large_baskets.filter(col("n_pieces") > 1))
    use_blocks = min_count > 1 and isinstance(df.schema["item"].dataType, IntegralType)
    fields = ["item"] if use_blocks else ["item", *carry]
    if large_baskets.isEmpty():
        df = df.withColumn("probes", lit(0))
        baskets = _collect_basket_chunks(df, basket_keys, [*fields, "probes"])
        chunk_pairs = baskets.select(
            col("items").alias("left"), col("items").alias("right")
        )
    else:
        df = _with_probe_bitmasks(
            df, basket_keys, large_baskets, min(min_count - 1, _MAX_PROBED)
        )
        chunk_pairs = _pair_basket_chunks(df, basket_keys, [*fields, "probes"])

    if use_blocks:
        items = materialize(df.groupBy("item", *carry, "probes").count())
        counts = _count_pairs_by_block(
            chunk_pairs, items, _choose_block_count(basket_sizes), min_count
        )
    else:
        counts = _count_pairs_directly(chunk_pairs, [*fields, "probes"])
    n_common = col("count") + bit_count(col("probes_a").bitwiseAND(col("probes_b")))
    carry_cols = (f"{name}_{side}" for name in carry for side in "ab")
    return counts.filter(n_common >= min_count).select(
        "item_a", "item_b", n_common.alias("n_common"), *carry_cols
    )


def _count_pairs_directly(chunk_pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``count`` of every pair, with the ``fields`` of both items."""
    cols_a, cols_b = ([f"{name}_{side}" for name in fields] for side in "ab")
    pairs = (
        chunk_pairs.select("right", inline("left").alias(*cols_a))
        .select(*cols_a, inline("right").alias(*cols_b))
        .filter(col("item_a") < col("item_b"))
    )
    return pairs.groupBy(*cols_a, *cols_b).count()


def _choose_block_count(basket_sizes: DataFrame) -> int:
    """Choose an odd block count: about one per core, doubled until a block's items fit in a task."""
    cores = basket_sizes.sparkSession.sparkContext.defaultParallelism
    size = col("count")
    candidates = [((cores << doublings) - 1) | 1 for doublings in range(16)]
    # A block receives about half of each basket that contains one of its items.
    loads = (F.sum(size / 2 * (1 - F.pow(1 - 1 / n, size))) for n in candidates)
    loads = basket_sizes.agg(*map(zeroifnull, loads)).first()
    return next(
        (n for n, load in zip(candidates, loads) if load <= _ITEMS_PER_BLOCK),
        candidates[-1],
    )


def _count_pairs_by_block(
    chunk_pairs: DataFrame, items: DataFrame, n_blocks: int, min_count: int
) -> DataFrame:
    """Return the ``count`` of each candidate frequent pair, with the ``items`` columns of both sides.

    Blocks form a ring, and each counts its pairs with the next half of the ring. A hot item would
    send most baskets to a single task, so it is not assigned a block: its pairs are counted in the
    other item's block, and pairs of two hot items are summed from partial counts across all tasks.
    """
    avg_block_load = items.agg(F.sum("count") / n_blocks).scalar()
    # Safe to collect: there are fewer than 2 * n_blocks hot items.
    hot_items = [
        row.item for row in items.filter(2 * col("count") > avg_block_load).collect()
    ]
    block, no_block = col("block"), -1

    def get_block(item: Column) -> Column:
        return when(item.isin(hot_items), no_block).otherwise(
            pmod(F.hash(item), n_blocks)
        )

    def with_block(entry: Column) -> Column:
        return entry.withField("block", get_block(entry["item"]))

    def is_counted_in_block(partner: Column) -> Column:
        in_next_half = pmod(partner["block"] - block, n_blocks) <= n_blocks // 2
        return (partner["block"] == no_block) | ((block != no_block) & in_next_half)

    def required_count(entry: Column) -> Column:
        return when(block == no_block, 1).otherwise(
            min_count - bit_count(entry["probes"])
        )

    with_blocks = chunk_pairs.select(
        *(transform(side, with_block).alias(side) for side in ("left", "right"))
    )
    with_blocks = with_blocks.withColumn(
        "block", explode_outer(array_distinct("left.block"))
    )
    block_items = F.filter("left", lambda entry: entry["block"] == block)
    task_inputs = with_blocks.withColumn("own", block_items).select(
        when(block == no_block, spark_partition_id()).otherwise(block).alias("task"),
        col("own.item").alias("anchors"),
        transform("own", required_count).alias("needs"),
        F.filter("right", is_counted_in_block)["item"].alias("partners"),
    )
    anchor_counts = _count_anchor_pairs(
        task_inputs.repartitionById(n_blocks, "task").drop("task")
    )

    a, b = col("anchor"), col("partner")
    deduplicated = anchor_counts.filter((get_block(a) != get_block(b)) | (a < b))
    pairs = deduplicated.groupBy(
        least(a, b).alias("item_a"), greatest(a, b).alias("item_b")
    )
    counts = pairs.agg(F.sum("count").alias("count"))
    skew = Skew.counted(
        {key: items.withColumnRenamed("item", key) for key in ("item_a", "item_b")}
    )
    item_attrs = items.drop("count")
    if item_attrs.columns == ["item", "probes"]:
        item_attrs = materialize(item_attrs.filter(col("probes") != 0))
    for side in "ab":
        side_attrs = item_attrs.toDF(*(f"{name}_{side}" for name in item_attrs.columns))
        counts = join_dimension(
            counts, side_attrs, f"item_{side}", "left", skew
        ).fillna(0, f"probes_{side}")
    return counts


def _count_anchor_pairs(task_inputs: DataFrame) -> DataFrame:
    """Count anchor-partner pairs per partition, keeping those that meet the anchor's ``needs`` threshold."""
    batch_size = _PAIRS_AT_ONCE

    def count_partners(
        partners: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        ends = np.cumsum(lengths)
        if ends[-1] <= batch_size or len(starts) == 1:
            indices = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
            return np.unique(partners[indices], return_counts=True)
        partial_counts = (
            count_partners(partners, starts[half::2], lengths[half::2])
            for half in (0, 1)
        )
        values, counts = map(np.concatenate, zip(*partial_counts))
        values, indices = np.unique(values, return_inverse=True)
        return values, np.bincount(indices, counts).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_arrays = [
            [
                batch[name].flatten().to_numpy()
                for name in ("anchors", "needs", "partners")
            ]
            + [
                batch[name].value_lengths().to_numpy()
                for name in ("anchors", "partners")
            ]
            for batch in batches
        ]
        if not batch_arrays:
            return
        anchors, thresholds, partners, n_anchors, lengths = map(
            np.concatenate, zip(*batch_arrays)
        )
        batch_arrays.clear()
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(anchors)
        baskets = np.repeat(np.arange(len(lengths)), n_anchors)[order]
        unique_anchors, group_starts = np.unique(anchors[order], return_index=True)
        buffer, n_buffered = [], 0
        for anchor, start, end in zip(
            unique_anchors, group_starts, [*group_starts[1:], len(order)]
        ):
            anchor_baskets = baskets[start:end]
            values, counts = count_partners(
                partners, starts[anchor_baskets], lengths[anchor_baskets]
            )
            frequent_idx = np.flatnonzero(counts >= thresholds[order[start]])
            buffer.append(
                (
                    np.full(len(frequent_idx), anchor),
                    values[frequent_idx],
                    counts[frequent_idx],
                )
            )
            n_buffered += len(frequent_idx)
            if n_buffered >= batch_size or end == len(order):
                columns = [np.concatenate(column) for column in zip(*buffer)]
                yield pa.record_batch(columns, names=["anchor", "partner", "count"])
                buffer, n_buffered = [], 0

    item_type = task_inputs.schema["anchors"].dataType.elementType.simpleString()
    return task_inputs.mapInArrow(
        count_partition, f"anchor {item_type}, partner {item_type}, count bigint"
    )


def _collect_basket_chunks(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    # Fix the partition count, because AQE sizes partitions by their items, not the pairs they generate.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.groupBy(*keys).agg(collect_set(struct(*fields)).alias("items"))


def _with_probe_bitmasks(
    df: DataFrame, basket_keys: Sequence[str], large_baskets: DataFrame, n_probed: int
) -> DataFrame:
    """Add ``n_pieces``, and replace the largest baskets with a per-item membership bitmask, ``probes``.

    Fewer than ``min_count`` baskets cannot make a pair frequent on their own, so they can skip
    pair generation.
    """
    largest_first = [desc("n_pieces"), *basket_keys]
    rank = row_number().over(Window.partitionBy(lit(0)).orderBy(*largest_first))
    bit = call_function("shiftleft", lit(1).cast("long"), rank - 1)
    largest = large_baskets.orderBy(*largest_first).limit(n_probed)
    probed_baskets = materialize(largest.select(*basket_keys, bit.alias("bit")))
    probed_rows = df.join(broadcast(probed_baskets), list(basket_keys))
    bitmasks = materialize(
        probed_rows.groupBy("item").agg(bit_or("bit").alias("probes"))
    )
    unprobed_rows = df.join(broadcast(probed_baskets), list(basket_keys), "anti")
    enriched = join_dimension(
        join_dimension(unprobed_rows, bitmasks, "item", "left"),
        large_baskets,
        basket_keys,
        "left",
    )
    return enriched.fillna({"probes": 0, "n_pieces": 1})


def _pair_basket_chunks(
    df: DataFrame, basket_keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``left`` and ``right`` item arrays for every ordered pair of chunks within a basket."""
    with_chunk_id = df.withColumn("piece", pmod(xxhash64("item"), "n_pieces"))
    chunks = _collect_basket_chunks(
        with_chunk_id, [*basket_keys, "n_pieces", "piece"], fields
    )
    single_chunk = chunks.filter(col("n_pieces") == 1)
    multi_chunk = chunks.filter(col("n_pieces") > 1)
    join_keys = [*basket_keys, "row", "column"]
    n_partitions = get_shuffle_partitions(df.sparkSession)

    def replicate_chunks(items_col: str, index_col: str, replica_col: str) -> DataFrame:
        replica_index = explode(sequence(lit(0), col("n_pieces") - 1)).alias(
            replica_col
        )
        chunk_cols = col("items").alias(items_col), col("piece").alias(index_col)
        return multi_chunk.select(*basket_keys, *chunk_cols, replica_index).repartition(
            n_partitions, *join_keys
        )

    joined = replicate_chunks("left", "row", "column").join(
        replicate_chunks("right", "column", "row"), join_keys
    )
    return joined.select("left", "right").union(single_chunk.select("items", "items"))
