"""Sort-based exact deduplication, using only DataFrame functions.

Rows are range-partitioned on their normalised bytes using sampled boundaries. Spark's external
sort makes equal texts adjacent, and each text is compared in full with the previous one. Hashes
are used only for partitioning, never to decide that two texts are equal.

The partition key ends with the document id, so a large duplicate group is spread over several
partitions. The few runs that touch a boundary are merged afterwards, again by full text.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    first,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from reelstats.llm.columns import null_to_empty
from reelstats.llm.ranges import Ranges
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ID_ORDER = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_SPLITTER_BYTES = 16


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts are duplicates."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim it, so that duplicates may vary in these."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = unchanged,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    ``keep`` selects which ``doc_id`` is retained in each duplicate group. Null text is treated as
    empty. Repeated rows each count towards ``group_size``, and exactly one row per group is
    ``kept``. A null id is retained only if its group has no non-null id. Other columns are
    ignored, and empty input yields empty output.
    """
    groups = _assign_duplicate_groups(
        docs, struct("doc_id", *carry), keep, normalise, with_kept_texts=False
    )
    payload_cols = [
        col("row")[name].alias(name) for name in groups.schema["row"].dataType.names
    ]
    return groups.select(
        payload_cols[0], "keep_id", "group_size", "kept", *payload_cols[1:]
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps, with all columns. Text is shuffled once."""
    payload = struct("*").withField("text", lit(None).cast("string"))
    deduped_df = _assign_duplicate_groups(
        docs, payload, keep, normalise, with_kept_texts=True
    ).filter("kept")
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    payload: Column,
    keep: KeepPolicy,
    normalise: Normaliser,
    with_kept_texts: bool,
) -> DataFrame:
    id_order = _ID_ORDER[keep]
    content = normalise(null_to_empty("text")).cast("binary")
    df = docs.select("doc_id", "text", payload.alias("row"))
    runs = materialize(
        _assign_duplicate_runs(
            _range_partition_by_content(df, content), content, id_order, with_kept_texts
        )
    )

    content_window = Window.partitionBy(content)
    rank_window = content_window.orderBy(id_order("keep_id"), "range")
    boundary_runs = runs.filter(col("opens_run") & col("at_splitter")).select(
        "range",
        "run",
        first("keep_id").over(rank_window).alias("whole_keep_id"),
        F.sum("group_size").over(content_window).alias("whole_size"),
        (row_number().over(rank_window) == 1).alias("is_best_run"),
    )
    return join_dimension(
        runs, materialize(boundary_runs), ["range", "run"], "left"
    ).select(
        "row",
        "text",
        coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("opens_run") & coalesce("is_best_run", lit(True))).alias("kept"),
    )


def _range_partition_by_content(df: DataFrame, content: Column) -> DataFrame:
    """Range-partition by content prefix, hash and id, so a common prefix does not cause skew."""
    prefix = F.hex(substring(content, 1, _SPLITTER_BYTES))
    keyed_df = df.withColumn("head", concat_ws(" ", prefix, F.hex(xxhash64(content))))
    partition_key = struct("head", "doc_id")
    ranges = Ranges.sampled(keyed_df, partition_key)
    partitioned_df = keyed_df.withColumn(
        "range", ranges.number(partition_key)
    ).repartitionById(ranges.count, "range")
    lower_bound, upper_bound = (
        ranges.upper_bound(col("range") + offset)["head"] for offset in (-1, 0)
    )
    content_key = col("head")
    return partitioned_df.withColumn(
        "at_splitter",
        content_key.eqNullSafe(lower_bound) | content_key.eqNullSafe(upper_bound),
    )


def _assign_duplicate_runs(
    partitioned_df: DataFrame,
    content: Column,
    id_order: Callable[[str], Column],
    with_kept_texts: bool,
) -> DataFrame:
    """Assign each row to a run of adjacent duplicates. Only a run's first row may keep its text."""
    range_window = Window.partitionBy("range")
    sorted_window = range_window.orderBy("content", id_order("doc_id"))
    flagged_df = partitioned_df.withColumn("content", content).withColumns(
        {
            "opens_run": ~col("content").eqNullSafe(lag("content").over(sorted_window)),
            "place": row_number().over(sorted_window),
        }
    )
    needs_text = col("opens_run") & (col("at_splitter") | lit(with_kept_texts))
    pruned_df = flagged_df.withColumn("text", when(needs_text, col("text"))).drop(
        "content", "head"
    )
    runs = pruned_df.withColumn(
        "run", count_if("opens_run").over(range_window.orderBy("place"))
    )
    run_window = Window.partitionBy("range", "run")
    return runs.withColumns(
        {
            "keep_id": F.max(when(col("opens_run"), col("doc_id"))).over(run_window),
            "group_size": count("*").over(run_window),
        }
    ).drop("doc_id", "place")
