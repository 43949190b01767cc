"""Named queries that run the batch jobs on the tables in a data directory.

Each query runs its job end to end in a new scratch directory and returns the main result. Jobs that
read text files restore them from the archived line tables, and quarantine invalid lines instead of
failing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from reelstats.jobs import ingest, maintenance
from reelstats.jobs.rating_archive import RatingArchive
from reelstats.jobs.reports import REPORTS, run_report, run_reports
from reelstats.sources.archive import ARCHIVED_FILES, restore_delivery
from reelstats.sources.report_files import read_numbered_lines
from reelstats.sources.scratch import new_scratch_path
from reelstats.sources.tables import Tables


def movie_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's mean rating and count from text files, ending with the top movie."""
    return _run_report_job(
        Tables(spark, data_dir), "movie", "rating_lines", "movie_lines"
    )


def genre_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's mean rating and count from text files."""
    return _run_report_job(
        Tables(spark, data_dir), "genre", "rating_lines", "movie_lines"
    )


def gender_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's mean rating by gender from text files."""
    return _run_report_job(Tables(spark, data_dir), "gender", *ARCHIVED_FILES)


def age_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's mean rating by age group from text files."""
    return _run_report_job(Tables(spark, data_dir), "age", *ARCHIVED_FILES)


def all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports as one file each and return their numbered lines."""
    delivery = restore_delivery(Tables(spark, data_dir), *ARCHIVED_FILES)
    files = run_reports(
        spark, list(REPORTS), delivery.folder, new_scratch_path(spark, "reports")
    )
    lines = read_numbered_lines(spark, list(files.values()))
    return lines.select(
        substring_index("file_name", ".", 1).alias("report"), "line_no", "line"
    )


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both rating files into one typed table."""
    delivery = restore_delivery(Tables(spark, data_dir), "rating_lines")
    return ingest.load_ratings(delivery, new_scratch_path(spark, "ratings"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into a table with one row per movie."""
    delivery = restore_delivery(Tables(spark, data_dir), "movie_lines")
    return ingest.load_movies(delivery, new_scratch_path(spark, "movies"))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user file into a table with one row per user."""
    delivery = restore_delivery(Tables(spark, data_dir), "user_lines")
    return ingest.load_users(delivery, new_scratch_path(spark, "users"))


def load_quoted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file as quoted CSV."""
    delivery = restore_delivery(Tables(spark, data_dir), "movie_lines")
    return ingest.load_quoted_movies(delivery, new_scratch_path(spark, "movies"))


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's usable, skipped and fatal lines."""
    delivery = restore_delivery(Tables(spark, data_dir), *ARCHIVED_FILES)
    return ingest.validate_input_files(delivery, new_scratch_path(spark, "validation"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings of known users, enriched with user and movie attributes."""
    tables = Tables(spark, data_dir)
    return maintenance.publish_enriched_ratings(
        tables.ratings, tables.users, tables.movies, new_scratch_path(spark, "enriched")
    )


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in turn into a table of the latest rating per user and movie."""
    latest = maintenance.LatestRatings(spark, new_scratch_path(spark, "latest"))
    for shard, ratings in Tables(spark, data_dir).deliveries():
        latest.merge(ratings, f"shard-{shard}")
    return latest.read()


def refresh_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored per-movie totals with each delivery."""
    totals = maintenance.MovieTotals(spark, new_scratch_path(spark, "totals"))
    for shard, ratings in Tables(spark, data_dir).deliveries():
        totals.add(ratings, shard)
    return totals.read()


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into stored sketches and estimate distinct users per genre and month."""
    tables = Tables(spark, data_dir)
    sketches = maintenance.GenreAudienceSketches(
        spark, new_scratch_path(spark, "audience")
    )
    for shard, ratings in tables.deliveries():
        sketches.add(ratings, tables.movies, f"shard-{shard}")
    return sketches.read()


def merge_movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial movie snapshot and apply the movie change feed to it."""
    tables = Tables(spark, data_dir)
    movies = maintenance.Dimension.movies(spark, new_scratch_path(spark, "movies"))
    movies.start_from(tables.movies)
    movies.merge(tables.movie_changes, "changes")
    return movies.read()


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each user's gender and age."""
    tables = Tables(spark, data_dir)
    return maintenance.publish_profile_history(
        tables.users, tables.user_changes, new_scratch_path(spark, "history")
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings without closed accounts and return the impact on per-movie statistics."""
    tables = Tables(spark, data_dir)
    return maintenance.erase_closed_accounts(
        tables.ratings, tables.user_changes, new_scratch_path(spark, "erased")
    ).effect


def compact_rating_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deliveries partitioned by month, compact small files, and return the inventory."""
    archive = RatingArchive(spark, new_scratch_path(spark, "archive"))
    for shard, ratings in Tables(spark, data_dir).deliveries():
        archive.add(ratings, f"shard-{shard}")
    archive.compact()
    archive.expire()
    return archive.inventory()


def _run_report_job(tables: Tables, name: str, *line_tables: str) -> DataFrame:
    spark = tables.spark
    delivery = restore_delivery(tables, *line_tables)
    return run_report(
        spark, name, delivery.folder, new_scratch_path(spark, name), strict=False
    )
