"""Row filters shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Minimum number of ratings for a mean to be eligible for ranking.
MIN_RATINGS = 5


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_titled(movies: DataFrame) -> DataFrame:
    """Keep rows whose title is neither null nor empty."""
    return movies.filter(col("title") != "")


def filter_categories(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(col(column).isin(*values))


def filter_min_support(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Keep rows with at least ``min_count`` ratings."""
    return stats.filter(col("n_ratings") >= min_count)
