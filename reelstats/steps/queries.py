"""Queries that expose each step of the four reports as a DataFrame, given a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.functions.audience import GENDERS
from reelstats.functions.numbers import parse_decimal
from reelstats.operators import (
    aggregates,
    filters,
    joins,
    ordering,
    records,
    reshape,
    sets,
)
from reelstats.plans import core, inputs, reports
from reelstats.plans import queries as analyses
from reelstats.sources import delivery, report_files
from reelstats.sources.archive import ARCHIVED_FILES, restore_delivery
from reelstats.sources.scratch import new_scratch_path
from reelstats.sources.tables import Tables


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untrimmed fields of every line in the four input files."""
    files = restore_delivery(Tables(spark, data_dir), *ARCHIVED_FILES)
    lines_df = files.records(
        delivery.MOVIE_FILE, delivery.USER_FILE, *delivery.RATING_FILES
    )
    return lines_df.select("file_name", "fields")


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating records that have at least the required number of fields."""
    lines_df = records.split_lines(Tables(spark, data_dir).read("rating_lines"))
    return records.drop_short_records(lines_df, delivery.MIN_FIELDS).select(
        "file_name", "fields"
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the rating fields into named, trimmed string columns."""
    return records.project_fields(
        drop_short_records(spark, data_dir), delivery.RATING_FIELDS
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating records that are valid in strict mode, with ``rating`` cast to double."""
    fields_df = project_fields(spark, data_dir)
    valid_df = fields_df.filter(parse_decimal(col("rating")).isNotNull())
    return records.cast_strict(valid_df, {"rating": "double"})


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines of all rating files, keeping duplicates."""
    files = restore_delivery(Tables(spark, data_dir), "rating_lines")
    return sets.union_shards(*map(files.records, files.rating_files)).select(
        "file_name", "line"
    )


def dedupe_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the movie dimension to the one row per movie ID used in joins."""
    return joins.dedupe_dimension(Tables(spark, data_dir).movies, "movie_id")


def filter_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with a non-empty title, which the movie report requires."""
    return filters.filter_titled(
        inputs.get_movie_titles(Tables(spark, data_dir).movies)
    )


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows whose gender is included in the gender report."""
    return filters.filter_categories(Tables(spark, data_dir).users, "gender", GENDERS)


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the age group to every user row."""
    return reshape.bucketize(Tables(spark, data_dir).users, "age")


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre list of each movie row into one row per entry."""
    return reshape.explode_tags(
        Tables(spark, data_dir).movies.select("movie_id", "genres")
    )


def join_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to movies to add the title and genres."""
    joined_df = joins.join_movies(
        Tables(spark, data_dir).ratings, dedupe_dimension(spark, data_dir)
    )
    return joined_df.select("user_id", "movie_id", "rating", "title", "genres")


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to users to add the gender and age."""
    tables = Tables(spark, data_dir)
    joined_df = joins.join_users(
        tables.ratings, joins.dedupe_dimension(tables.users, "user_id")
    )
    return joined_df.select("user_id", "movie_id", "rating", "gender", "age")


def stats_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating sum, count and mean per movie ID, including IDs missing from ``movies``."""
    return core.aggregate_movie_totals(Tables(spark, data_dir).ratings)


def label_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add titles to the movie totals, falling back to the movie ID if there is no title."""
    titles_df = inputs.get_movie_titles(Tables(spark, data_dir).movies)
    return joins.label_with_fallback(
        stats_by_key(spark, data_dir), titles_df, aggregated=True
    )


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for movie IDs with enough ratings to be ranked."""
    return filters.filter_min_support(stats_by_key(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 eligible movies by average rating."""
    eligible_df = core.filter_eligible_movies(
        analyses.movie_rating_stats(spark, data_dir)
    )
    return ordering.top_k(eligible_df, "avg_rating", "movie_id", k=10)


def stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the movie totals into a rating sum, count and mean per genre."""
    genres_df = inputs.get_movie_genre_entries(Tables(spark, data_dir).movies)
    return aggregates.stats_by_tag(
        stats_by_key(spark, data_dir).join(genres_df, "movie_id"), "genre"
    )


def conditional_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the male and female mean rating per movie ID, before titles are joined."""
    ratings_df = _get_ratings_with_gender(Tables(spark, data_dir))
    return aggregates.conditional_means(
        ratings_df, "movie_id", "gender", core.GENDER_COLUMNS
    )


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie IDs rated by men or women, which are the keys of the gender analysis."""
    ratings_df = _get_ratings_with_gender(Tables(spark, data_dir))
    male_df, female_df = (
        filters.filter_categories(ratings_df, "gender", [code]) for code in GENDERS
    )
    return sets.union_keys(male_df, female_df, "movie_id")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender means with nulls replaced by zero, as in the gender report."""
    columns = list(core.GENDER_COLUMNS.values())
    return reshape.fill_nulls(conditional_means(spark, data_dir), columns, 0.0)


def stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating sum, count and mean per movie ID and gender."""
    ratings_df = _get_ratings_with_gender(Tables(spark, data_dir))
    return aggregates.stats_by_segment(ratings_df, "movie_id", "gender")


def pivot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each movie ID's mean ratings into one column per age group, before titles are joined."""
    stats_df = analyses.movie_age_group_stats(spark, data_dir)
    return aggregates.pivot_means(stats_df, "movie_id", "age_group", core.AGE_COLUMNS)


def collapse_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the movie stats to one row per title, as in the movie report."""
    stats_df = analyses.movie_rating_stats(spark, data_dir)
    return aggregates.dedupe_by_label(stats_df, "title", "movie_id")


def movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the movie report, without the footer."""
    return reports.format_movie_report(analyses.movie_rating_stats(spark, data_dir))


def top_movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footer of the movie report."""
    return reports.format_top_movie_report(analyses.top_rated_movie(spark, data_dir))


def append_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full movie report in output order, with the footer last."""
    report_df = reports.format_movie_report_with_footer(
        analyses.movie_rating_stats(spark, data_dir)
    )
    return ordering.sort_by_label(report_df, "key", after=["section"])


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the genre report."""
    return reports.format_genre_report(analyses.genre_rating_stats(spark, data_dir))


def gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the gender report."""
    return reports.format_gender_report(analyses.ratings_by_gender(spark, data_dir))


def age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the age report."""
    return reports.age_report(analyses.ratings_by_age_group(spark, data_dir))


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the gender report in output order."""
    return ordering.sort_by_label(gender_report(spark, data_dir), "key")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the age report as part files and read their lines back."""
    output_dir = new_scratch_path(spark, "report")
    report_files.write_report(age_report(spark, data_dir), output_dir)
    return spark.read.text(output_dir).toDF("line")


def export_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie report as a single file and return its numbered lines."""
    output_path = new_scratch_path(spark, "report")
    report_df = reports.format_movie_report_with_footer(
        analyses.movie_rating_stats(spark, data_dir)
    )
    report_files.export_merged(report_df, output_path)
    return report_files.read_numbered_lines(spark, [output_path]).drop("file_name")


def _get_ratings_with_gender(tables: Tables) -> DataFrame:
    return joins.join_users(
        inputs.filter_non_null_ratings(tables.ratings),
        inputs.get_user_genders(tables.users),
    )
