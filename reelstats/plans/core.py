"""Core analyses for the four reports, returned as typed DataFrames with unrounded means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from reelstats.functions.audience import AGE_GROUPS, GENDERS
from reelstats.operators.aggregates import (
    conditional_means,
    mean_of_totals,
    stats_by_key,
    stats_by_segment,
    stats_by_tag,
)
from reelstats.operators.filters import MIN_RATINGS, filter_min_support, filter_titled
from reelstats.operators.joins import (
    dedupe_dimension,
    join_movies,
    join_users,
    label_with_fallback,
)
from reelstats.operators.ordering import top_k
from reelstats.operators.skew import Skew, join_dimension
from reelstats.plans import inputs

GENDER_COLUMNS = dict(zip(GENDERS, ("male_avg", "female_avg")))
AGE_COLUMNS = dict(
    zip(AGE_GROUPS, ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"))
)


def aggregate_movie_totals(ratings: DataFrame) -> DataFrame:
    """Return the sum, count and mean per rated movie id, including ids not in the movies table."""
    return stats_by_key(inputs.filter_non_null_ratings(ratings), "movie_id")


def join_titles(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` to per-movie rows, dropping unknown and untitled movies."""
    return join_movies(
        totals, filter_titled(inputs.get_movie_titles(movies)), aggregated=True
    )


def join_titles_with_fallback(means: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` after ``movie_id`` in per-movie rows, using the id for unknown movies."""
    with_titles = label_with_fallback(
        means, inputs.get_movie_titles(movies), aggregated=True
    )
    return with_titles.select("movie_id", "title", *means.drop("movie_id").columns)


def movie_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``movie_rating_stats`` from each movie's ``sum_rating`` and ``n_ratings``."""
    return join_titles(totals, movies).select(
        "movie_id", "title", mean_of_totals(), "n_ratings"
    )


def genre_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``genre_rating_stats`` from each movie's ``sum_rating`` and ``n_ratings``."""
    movie_genre_totals = totals.join(inputs.get_movie_genre_entries(movies), "movie_id")
    return stats_by_tag(movie_genre_totals, "genre").select(
        "genre", "avg_rating", "n_ratings"
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the mean and count per rated, titled movie. Movies sharing a title are not merged."""
    return movie_stats_from_totals(aggregate_movie_totals(ratings), movies)


def filter_eligible_movies(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Keep movies with at least ``min_count`` ratings and a positive, non-NaN mean."""
    mean = col("avg_rating")
    return filter_min_support(stats, min_count).filter((mean > 0) & ~isnan(mean))


def select_top_movie(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Return the eligible movie with the highest mean, if any; ties go to the smaller id."""
    return top_k(filter_eligible_movies(stats, min_count), "avg_rating", "movie_id")


def top_rated_movie(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the highest-rated movie that has a title and at least ``min_count`` ratings."""
    return select_top_movie(movie_rating_stats(ratings, movies), min_count)


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the mean and count per genre; a rating counts once per genre entry of its movie.

    Ratings are pre-aggregated per movie, so only the totals are joined and repeated per genre.
    """
    return genre_stats_from_totals(aggregate_movie_totals(ratings), movies)


def ratings_by_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each movie's mean rating by gender. Unknown movies use their id as the title."""
    joined = join_users(
        inputs.filter_non_null_ratings(ratings), inputs.get_user_genders(users)
    )
    return join_titles_with_fallback(
        conditional_means(joined, "movie_id", "gender", GENDER_COLUMNS), movies
    )


def ratings_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each movie's mean rating by age group. Unknown movies use their id as the title."""
    joined = join_users(
        inputs.filter_non_null_ratings(ratings), inputs.get_user_age_groups(users)
    )
    return join_titles_with_fallback(
        conditional_means(joined, "movie_id", "age_group", AGE_COLUMNS), movies
    )


def movie_age_group_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the sum, count and mean per movie and age group underlying the age group report."""
    joined = join_users(
        inputs.filter_non_null_ratings(ratings), inputs.get_user_age_groups(users)
    )
    return stats_by_segment(joined, "movie_id", "age_group")


def enrich_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Enrich each rating by a known user with the user profile and the movie label and genres."""
    skew = Skew.sampled(ratings)
    movie_dim = dedupe_dimension(movies, "movie_id", "title", "genres")
    # Join movies last to avoid shuffling their long string columns with every rating.
    with_profiles = join_dimension(
        ratings, inputs.get_user_profiles(users), "user_id", skew=skew
    )
    enriched = label_with_fallback(with_profiles, movie_dim, skew=skew)
    return enriched.withColumnRenamed("title", "label").select(
        "user_id", "movie_id", "rating", "ts", "gender", "age_group", "label", "genres"
    )
