"""Shared input preparation: rating filters and deduplicated movie and user dimensions.

Duplicate ratings are always kept. Ids are strings and are matched exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from reelstats.functions.audience import GENDERS, age_group
from reelstats.functions.catalogue import genre_entries, genre_set
from reelstats.functions.numbers import is_finite
from reelstats.operators.filters import filter_categories, filter_not_null
from reelstats.operators.joins import dedupe_dimension
from reelstats.operators.reshape import bucketize, explode_tags

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0


def filter_non_null_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null movie id and rating. Off-scale values are kept; NaN propagates."""
    return filter_not_null(ratings, "movie_id", "rating")


def filter_finite_ratings(ratings: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a finite rating and no nulls in ``movie_id`` or ``required_columns``."""
    return filter_not_null(ratings, "movie_id", *required_columns).filter(
        is_finite(col("rating"))
    )


def rating_links(ratings: DataFrame) -> DataFrame:
    """Return user-movie edges regardless of the rating value, keeping duplicates."""
    return filter_not_null(ratings, "user_id", "movie_id").select("user_id", "movie_id")


def get_like_edges(ratings: DataFrame) -> DataFrame:
    """Return user-movie edges rated at least ``LIKE_THRESHOLD``, keeping duplicates."""
    return rating_links(
        filter_finite_ratings(ratings).filter(col("rating") >= LIKE_THRESHOLD)
    )


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return one row per movie id with its maximum non-null title."""
    return dedupe_dimension(movies, "movie_id", "title")


def get_movie_genre_entries(movies: DataFrame) -> DataFrame:
    """Return one ``genre`` row per entry in a movie's genre list, as used by the genre report."""
    return explode_tags(dedupe_dimension(movies, "movie_id", "genres"))


def get_movie_genre_lists(movies: DataFrame) -> DataFrame:
    """Return one row per movie id with its genre entries as a ``genres`` array."""
    movie_dim = dedupe_dimension(movies, "movie_id", "genres")
    return movie_dim.withColumn("genres", genre_entries(col("genres")))


def get_movie_genre_sets(movies: DataFrame) -> DataFrame:
    """Return each movie id with a ``genres`` array of its distinct non-empty genres, if any."""
    movie_dim = dedupe_dimension(movies, "movie_id", "genres")
    return movie_dim.withColumn("genres", genre_set(coalesce("genres", lit(""))))


def get_distinct_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one ``genre`` row per distinct non-empty genre of each movie."""
    return get_movie_genre_sets(movies).select(
        "movie_id", explode("genres").alias("genre")
    )


def get_user_genders(users: DataFrame) -> DataFrame:
    """Return the users whose maximum non-null gender value is exactly ``M`` or ``F``."""
    return filter_categories(
        dedupe_dimension(users, "user_id", "gender"), "gender", GENDERS
    )


def get_user_age_groups(users: DataFrame) -> DataFrame:
    """Return the users with a non-null age, with the ``age_group`` of their maximum age."""
    ages = dedupe_dimension(filter_not_null(users, "age"), "user_id", "age")
    return bucketize(ages, "age").drop("age")


def get_user_attributes(users: DataFrame) -> DataFrame:
    """Return the results of ``get_user_genders`` and ``get_user_age_groups`` in one DataFrame.

    An attribute is null where the corresponding function would drop the user.
    """
    gender = when(F.max("gender").isin(*GENDERS), F.max("gender"))
    by_user = filter_not_null(users, "user_id").groupBy("user_id")
    return by_user.agg(
        gender.alias("gender"), age_group(F.max("age")).alias("age_group")
    )


def get_user_profiles(users: DataFrame) -> DataFrame:
    """Return each user's ``gender`` and ``age_group`` from their maximum (gender, age) pair."""
    return bucketize(dedupe_dimension(users, "user_id", "gender", "age"), "age").drop(
        "age"
    )


def get_user_segments(users: DataFrame) -> DataFrame:
    """Return the ``get_user_profiles`` rows with an age group and a gender of ``M`` or ``F``."""
    return filter_categories(
        filter_not_null(get_user_profiles(users), "age_group"), "gender", GENDERS
    )
