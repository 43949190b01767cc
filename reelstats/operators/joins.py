"""Joins from facts to the movie and user dimensions without row fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelstats.operators.aggregates import max_row_per_key
from reelstats.operators.filters import filter_not_null
from reelstats.operators.skew import Skew, join_dimension


def dedupe_dimension(dimension: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Keep the row with the greatest ``attributes`` tuple per non-null key; nulls sort lowest.

    ``attributes`` defaults to all non-key columns. The result does not depend on row order.
    """
    attributes = attributes or tuple(
        column for column in dimension.columns if column != key
    )
    df = filter_not_null(dimension, key).select(key, *attributes)
    if len(attributes) == 1:
        return df.groupBy(key).agg(F.max(attributes[0]).alias(attributes[0]))
    return max_row_per_key(df, [key], attributes)


def join_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join ratings to deduplicated ``users``, dropping ratings by unknown users."""
    return join_dimension(ratings, users, "user_id")


def join_movies(
    facts: DataFrame, movies: DataFrame, aggregated: bool = False
) -> DataFrame:
    """Inner-join facts to deduplicated ``movies``, dropping facts for unknown movies.

    Set ``aggregated`` when there are few facts per movie to skip hot key detection.
    """
    return _join_movies(facts, movies, "inner", aggregated)


def label_with_fallback(
    facts: DataFrame,
    movies: DataFrame,
    aggregated: bool = False,
    skew: Skew | None = None,
) -> DataFrame:
    """Left-join variant of ``join_movies`` that fills a missing or null title with the movie id."""
    joined = _join_movies(facts, movies, "left", aggregated, skew)
    return joined.withColumn("title", coalesce("title", "movie_id"))


def _join_movies(
    facts: DataFrame,
    movies: DataFrame,
    how: str,
    aggregated: bool,
    skew: Skew | None = None,
) -> DataFrame:
    if aggregated:
        return facts.join(movies, "movie_id", how)
    return join_dimension(facts, movies, "movie_id", how, skew)
