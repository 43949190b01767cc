"""Grouped aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when


def mean_of_totals() -> Column:
    """Compute ``avg_rating`` from the ``sum_rating`` and ``n_ratings`` columns."""
    return try_divide("sum_rating", "n_ratings").alias("avg_rating")


def stats_by_key(
    ratings: DataFrame, *keys: str | Column, value: str = "rating"
) -> DataFrame:
    """Compute ``sum_rating``, ``n_ratings`` and ``avg_rating`` grouped by ``keys``."""
    totals = ratings.groupBy(*keys).agg(
        F.sum(value).alias("sum_rating"), count(value).alias("n_ratings")
    )
    return totals.select("*", mean_of_totals())


def stats_by_tag(stats: DataFrame, *tags: str | Column) -> DataFrame:
    """Roll up ``stats_by_key`` output by ``tags``. The mean is over ratings, not a mean of means."""
    totals = stats.groupBy(*tags).agg(
        F.sum("sum_rating").alias("sum_rating"), F.sum("n_ratings").alias("n_ratings")
    )
    return totals.select("*", mean_of_totals())


def stats_by_segment(ratings: DataFrame, key: str, segment: str) -> DataFrame:
    """Build a long-format crosstab with one row per key and non-null segment that has ratings."""
    return stats_by_key(ratings.filter(col(segment).isNotNull()), key, segment)


def conditional_means(
    ratings: DataFrame, key: str, segment: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot mean ratings in one shuffle. ``columns`` maps segment values to output column names."""
    means = (
        avg(when(col(segment) == value, col("rating"))).alias(name)
        for value, name in columns.items()
    )
    return ratings.groupBy(key).agg(*means)


def pivot_means(
    stats: DataFrame, key: str, segment: str, columns: Mapping[str, str]
) -> DataFrame:
    """Like ``conditional_means``, but from pre-aggregated ``sum_rating`` and ``n_ratings``.

    Segments not in ``columns`` are dropped, and empty segments still get a column. Avoids
    ``GroupedData.pivot``, which would shuffle twice.
    """

    def segment_sum(value: str, column: str) -> Column:
        return F.sum(when(col(segment) == value, col(column)))

    means = (
        try_divide(
            segment_sum(value, "sum_rating"), segment_sum(value, "n_ratings")
        ).alias(name)
        for value, name in columns.items()
    )
    return stats.filter(col(segment).isin(*columns)).groupBy(key).agg(*means)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, nulls lowest. The other columns break ties."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("best")
    )
    return max_rows.select(*keys, "best.*").select(*df.columns)


def dedupe_by_label(df: DataFrame, label: str, id_column: str) -> DataFrame:
    """Deduplicate by ``label``, keeping the row with the highest id. Metrics are not merged."""
    return max_row_per_key(df, [label], [id_column])
