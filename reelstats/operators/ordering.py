"""Sorting, ranking and top-k that avoid processing a whole table or group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from reelstats.functions.text import utf16_sort_key
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def sort_by_label(
    df: DataFrame, label_col: str, after: Sequence[str] = ()
) -> DataFrame:
    """Sort by the ``after`` columns, then case-sensitively by the label's UTF-16 code units."""
    return df.orderBy(*after, utf16_sort_key(col(label_col)))


def ranking_order(score_col: str, id_col: str) -> list[Column]:
    """Return the sort order shared by all rankings: score descending, then id ascending."""
    return [desc(score_col), asc(id_col)]


def top_k(df: DataFrame, score_col: str, id_col: str, k: int = 1) -> DataFrame:
    """Return the ``k`` highest-scoring rows, breaking ties by ascending id."""
    return df.orderBy(*ranking_order(score_col, id_col)).limit(k)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows with their ``rank``. ``order_by`` must break all ties.

    Spark applies the limit to every input partition before the shuffle (``WindowGroupLimit``),
    so a group's task receives at most ``k`` rows from each, however large the group is. This
    optimization only applies to a small ``k``; for a larger one, all rows are ranked in parallel.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_rank(df, order_by, by).filter(col("rank") <= k)
        return top_rows.withColumn("rank", col("rank").cast("int"))
    window = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).filter(col("rank") <= k)


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def number_rows(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Materialize ``df``, numbered from 1 in its current order, and return it with its row count.

    Rows are numbered within each partition, then offset by the total size of earlier partitions.
    Only the partition sizes are collected to the driver.
    """
    materialized = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    row_number = offset + col(output_col).bitwiseAND(_ROW_MASK)
    return materialized.withColumn(output_col, row_number), sum(sizes.values())


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` per ``by`` group. ``order_by`` must break all ties.

    Uses a range-partitioned global sort, because a window would sort each group in a single task.
    """
    ranked, _ = number_rows(df.orderBy(*by, *order_by), "rank")
    if not by:
        return ranked
    offsets = ranked.groupBy(*by).agg((F.min("rank") - 1).alias("_offset"))
    group_ranked = join_dimension(ranked, offsets, by).withColumn(
        "rank", col("rank") - col("_offset")
    )
    return group_ranked.select(*ranked.columns)
