"""Bucketing, exploding and null-filling of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit, struct

from reelstats.functions.audience import AGE_GROUPS, AGE_UPPER_BOUNDS, bucket_label
from reelstats.functions.catalogue import genre_entries


def bucketize(
    df: DataFrame,
    column: str,
    upper_bounds: Sequence[float] = AGE_UPPER_BOUNDS,
    labels: Sequence[str] = AGE_GROUPS,
) -> DataFrame:
    """Add ``<column>_group``, the label of the value's bucket. Upper bounds are inclusive."""
    return df.withColumn(
        f"{column}_group", bucket_label(col(column), upper_bounds, labels)
    )


def explode_tags(
    df: DataFrame, column: str = "genres", output_col: str = "genre"
) -> DataFrame:
    """Explode a pipe-separated list into one row per entry, keeping duplicates."""
    return df.withColumn(output_col, explode(genre_entries(col(column)))).drop(column)


def explode_symmetric_pair(a: str, b: str) -> Column:
    """Return a two-column generator expression that emits both ``(a, b)`` and ``(b, a)``."""
    pairs = (struct(col(x).alias(a), col(y).alias(b)) for x, y in ((a, b), (b, a)))
    return inline(array(*pairs))


def fill_nulls(df: DataFrame, columns: Sequence[str], value: float | str) -> DataFrame:
    """Replace nulls with ``value``. Unlike ``fillna``, this leaves NaN unchanged."""
    return df.withColumns({column: coalesce(column, lit(value)) for column in columns})
