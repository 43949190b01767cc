"""Format typed results as the ``key`` and ``value`` rows of a text report.

All lossy steps happen here: means are formatted to two decimals, nulls are filled, and movies
are deduplicated by title, keeping the highest movie id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from reelstats.functions.numbers import two_decimals
from reelstats.operators.aggregates import dedupe_by_label
from reelstats.operators.filters import MIN_RATINGS
from reelstats.operators.reshape import fill_nulls
from reelstats.operators.sets import append_footer
from reelstats.plans.core import AGE_COLUMNS, GENDER_COLUMNS, select_top_movie

# Report format strings. Downstream consumers parse this exact wording.
MOVIE_FORMAT = "Average rating: %.2f (Total ratings: %d)"
FOOTER_KEY = "RESULT"
FOOTER_FORMAT = (
    "%s is the highest rated movie with an average rating of %s "
    "among movies with at least %d ratings."
)
GENRE_FORMAT = "Avg: %.2f, Count: %d"
GENDER_FORMAT = "Male: %.2f, Female: %.2f"
AGE_CELL_FORMAT = "%s: %s, "
EMPTY_AGE_CELL = "NA"


def format_movie_report(stats: DataFrame) -> DataFrame:
    """Format ``movie_rating_stats`` as one line per title."""
    return _key_by_title(stats, format_string(MOVIE_FORMAT, "avg_rating", "n_ratings"))


def format_top_movie_report(
    top_movie: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Format ``top_rated_movie`` as a footer line with its title and unrounded mean."""
    mean_text = col("avg_rating").cast("string")
    footer_text = format_string(FOOTER_FORMAT, "title", mean_text, lit(min_count))
    return top_movie.select(lit(FOOTER_KEY).alias("key"), footer_text.alias("value"))


def format_movie_report_with_footer(
    stats: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the movie lines as section 0 and the top-rated movie, if any, as section 1."""
    footer = format_top_movie_report(select_top_movie(stats, min_count), min_count)
    return append_footer(format_movie_report(stats), footer)


def format_genre_report(stats: DataFrame) -> DataFrame:
    """Format ``genre_rating_stats`` as one line per genre."""
    value = format_string(GENRE_FORMAT, "avg_rating", "n_ratings")
    return stats.select(col("genre").alias("key"), value.alias("value"))


def format_gender_report(means: DataFrame) -> DataFrame:
    """Format ``ratings_by_gender`` as one line per title; a gender without ratings shows 0.00."""
    columns = list(GENDER_COLUMNS.values())
    return _key_by_title(
        fill_nulls(means, columns, 0.0), format_string(GENDER_FORMAT, *columns)
    )


def age_report(means: DataFrame) -> DataFrame:
    """Format ``ratings_by_age_group`` as one line per title; a group without ratings shows NA."""
    columns = list(AGE_COLUMNS.values())
    formatted = means.withColumns({name: two_decimals(col(name)) for name in columns})
    cells = (
        format_string(AGE_CELL_FORMAT, lit(group), name)
        for group, name in AGE_COLUMNS.items()
    )
    return _key_by_title(fill_nulls(formatted, columns, EMPTY_AGE_CELL), concat(*cells))


def _key_by_title(df: DataFrame, value: Column) -> DataFrame:
    deduplicated = dedupe_by_label(df, "title", "movie_id")
    return deduplicated.select(col("title").alias("key"), value.alias("value"))
