"""Entry points that run the models on a data directory. Each writes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.models import (
    age_classifier,
    genre_classifier,
    rating_predictor,
    recommender,
    taste,
)
from reelstats.sources.scratch import new_scratch_path
from reelstats.sources.tables import Tables


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out ratings from the earlier ones."""
    ratings = Tables(spark, data_dir).ratings
    return rating_predictor.predict_ratings(ratings, new_scratch_path(spark, "model"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies to each user with enough rating history."""
    ratings = Tables(spark, data_dir).ratings
    return recommender.recommend_movies(ratings, new_scratch_path(spark, "model"))


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genres they rate."""
    tables = Tables(spark, data_dir)
    return taste.taste_clusters(
        tables.ratings, tables.movies, new_scratch_path(spark, "model")
    )


def predict_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for unlabelled movies from their raters' histories."""
    tables = Tables(spark, data_dir)
    return genre_classifier.predict_movie_genres(
        tables.ratings, tables.movies, new_scratch_path(spark, "model")
    )


def predict_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the age group of users with a missing age from their rating histories."""
    tables = Tables(spark, data_dir)
    return age_classifier.predict_age_group(
        tables.ratings, tables.users, tables.movies, new_scratch_path(spark, "model")
    )
