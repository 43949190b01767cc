"""Entry points that backfill the streaming jobs from the tables in a data directory.

Each replays a full table in micro-batches into a new scratch directory and returns the final state.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.scratch import new_scratch_path
from reelstats.sources.tables import Tables
from reelstats.streaming.ingest import DedupeRatings, LoadRatings, UserUpserts
from reelstats.streaming.means import GenreDaily, MovieStats, OneVoteMeans, SegmentMeans
from reelstats.streaming.sources import replay_lines, replay_rows
from reelstats.streaming.windows import RatingSessions, TrendingMovies


def stream_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming rating files into a typed table, processing each line exactly once."""
    job = LoadRatings(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(replay_lines(Tables(spark, data_dir).read("rating_lines")))


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings stream, dropping redelivered records."""
    job = DedupeRatings(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(replay_rows(Tables(spark, data_dir).ratings.drop("shard")))


def stream_user_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply profile changes to the user table, handling late and duplicate events."""
    tables = Tables(spark, data_dir)
    job = UserUpserts(spark, new_scratch_path(spark, "stream"), tables.users)
    return job.catch_up(replay_rows(tables.user_changes))


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean rating and rating count per movie, and flag the top-rated movie."""
    tables = Tables(spark, data_dir)
    job = MovieStats(spark, new_scratch_path(spark, "stream"), tables.movies)
    return job.catch_up(replay_rows(tables.ratings.select("movie_id", "rating")))


def stream_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily mean rating and count per genre, updating past days for late data."""
    tables = Tables(spark, data_dir)
    job = GenreDaily(spark, new_scratch_path(spark, "stream"), tables.movies)
    return job.catch_up(replay_rows(tables.ratings.select("movie_id", "rating", "ts")))


def stream_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's mean rating by gender and by age group."""
    tables = Tables(spark, data_dir)
    job = SegmentMeans(spark, new_scratch_path(spark, "stream"), tables.users)
    return job.catch_up(
        replay_rows(tables.ratings.select("user_id", "movie_id", "rating"))
    )


def stream_one_vote_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's mean rating using only the latest rating from each user."""
    ratings = Tables(spark, data_dir).ratings.drop("shard")
    job = OneVoteMeans(
        spark, new_scratch_path(spark, "stream"), expected_votes=ratings.count()
    )
    return job.catch_up(replay_rows(ratings))


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten movies by rating count for each seven-day sliding window."""
    ratings = Tables(spark, data_dir).ratings
    job = TrendingMovies(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(replay_rows(ratings.select("movie_id", "rating", "ts")))


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than 30 minutes."""
    ratings = Tables(spark, data_dir).ratings
    job = RatingSessions(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(replay_rows(ratings.select("user_id", "rating", "ts")))
