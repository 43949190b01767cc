"""Predict ratings as the global mean plus a movie bias and a user bias."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, zeroifnull

from reelstats.functions.numbers import clip_to_rating_range, is_in_rating_range
from reelstats.models.holdout import (
    HOLDOUT_START,
    evaluation_columns,
    publish_with_evaluation,
    split_by_time,
)
from reelstats.operators.filters import filter_not_null
from reelstats.operators.graph import rating_graph
from reelstats.operators.skew import Skew, join_dimension
from reelstats.plans.network import fit_biases
from reelstats.sources.files import join_path
from reelstats.sources.outputs import publish_tables
from reelstats.sources.scratch import materialize


@dataclass(frozen=True)
class RatingModel:
    """A trained bias model. Biases are stored as DataFrames, so scoring uses joins and scales out."""

    mean: float
    movies: DataFrame
    users: DataFrame

    @classmethod
    def train(
        cls, ratings: DataFrame, model_dir: str, iterations: int = 2, damping: float = 3
    ) -> "RatingModel":
        """Fit the model to ``ratings`` and save it to ``model_dir``, overwriting any existing model."""
        with rating_graph(ratings.select("user_id", "movie_id", "rating")) as graph:
            biases = fit_biases(graph, iterations, damping)
            movies = graph.name_movies(
                biases.movies.select("movie", "offset", "avg_rating")
            )
            published = publish_tables(
                model_dir,
                overall=ratings.sparkSession.range(1).select(
                    lit(biases.mean).alias("mean")
                ),
                movies=movies.toDF("movie_id", "movie_offset", "movie_mean"),
                users=graph.name_users(biases.users).toDF("user_id", "user_offset"),
            )
        return cls(biases.mean, published["movies"], published["users"])

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RatingModel":
        """Load a saved model from ``model_dir``."""
        overall, movies, users = (
            spark.read.parquet(join_path(model_dir, name))
            for name in ("overall", "movies", "users")
        )
        return cls(overall.first()["mean"], movies, users)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, and the movie's mean rating as ``baseline``. Unseen ids get zero bias."""
        skew = Skew.sampled(pairs)
        with_biases = join_dimension(pairs, self.movies, "movie_id", "left", skew)
        with_biases = join_dimension(with_biases, self.users, "user_id", "left", skew)
        estimate = self.mean + zeroifnull("movie_offset") + zeroifnull("user_offset")
        return with_biases.select(
            *pairs.columns,
            clip_to_rating_range(estimate).alias("predicted"),
            coalesce("movie_mean", lit(self.mean)).alias("baseline"),
        )


def predict_ratings(
    ratings: DataFrame, output_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on the ratings before ``holdout_start`` and predict each held-out user-movie pair.

    Writes the model to ``model``, and the ``predictions`` and ``evaluation`` tables to ``holdout``.
    """
    rating = col("rating")
    valid_ratings = filter_not_null(ratings, "user_id", "movie_id").filter(
        is_in_rating_range(rating)
    )
    training, held_out = split_by_time(valid_ratings, holdout_start)
    model = RatingModel.train(training, join_path(output_dir, "model"))
    scored = materialize(model.score(held_out.select("user_id", "movie_id", "rating")))

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(rating - col(prediction_col), 2)))

    evaluation = scored.agg(
        *evaluation_columns("rmse", rmse("predicted"), rmse("baseline"), count("*"))
    )
    predictions = scored.select("user_id", "movie_id", "predicted").distinct()
    return publish_with_evaluation(
        join_path(output_dir, "holdout"), "predictions", predictions, evaluation
    )
