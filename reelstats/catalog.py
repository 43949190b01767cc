"""Registry of the queries, models and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs import queries as job_queries
from reelstats.models import (
    age_classifier,
    genre_classifier,
    rating_predictor,
    recommender,
    taste,
)
from reelstats.models import queries as model_queries
from reelstats.plans import queries as plan_queries
from reelstats.steps import queries as step_queries
from reelstats.streaming import ingest, means, windows
from reelstats.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        job_queries,
        plan_queries,
        stream_queries,
        model_queries,
        step_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Model name -> (training function, input tables passed before the output directory).
MODELS = {
    "ratings": (rating_predictor.predict_ratings, ["ratings"]),
    "recommendations": (recommender.recommend_movies, ["ratings"]),
    "tastes": (taste.taste_clusters, ["ratings", "movies"]),
    "genres": (genre_classifier.predict_movie_genres, ["ratings", "movies"]),
    "ages": (age_classifier.predict_age_group, ["ratings", "users", "movies"]),
}

# Streaming job name -> (job class, input schema name, required static tables).
STREAMS = {
    "load-ratings": (ingest.LoadRatings, "rating_lines", []),
    "dedupe-ratings": (ingest.DedupeRatings, "ratings", []),
    "user-upserts": (ingest.UserUpserts, "user_changes", ["users"]),
    "movie-stats": (means.MovieStats, "ratings", ["movies"]),
    "genre-daily": (means.GenreDaily, "ratings", ["movies"]),
    "segment-means": (means.SegmentMeans, "ratings", ["users"]),
    "one-vote-means": (means.OneVoteMeans, "ratings", []),
    "trending-movies": (windows.TrendingMovies, "ratings", []),
    "rating-sessions": (windows.RatingSessions, "ratings", []),
}
