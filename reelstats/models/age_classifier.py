"""Age group prediction from the genres a user rates and the ratings they give."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    transform,
    when,
)

from reelstats.functions.audience import AGE_GROUPS, age_group_index
from reelstats.functions.numbers import is_in_rating_range
from reelstats.models.holdout import (
    HOLDOUT_SUFFIX,
    evaluation_columns,
    publish_with_evaluation,
)
from reelstats.models.profiles import genre_profiles, index_genres, with_sparse_features
from reelstats.operators.filters import filter_not_null
from reelstats.operators.joins import dedupe_dimension
from reelstats.operators.reshape import bucketize
from reelstats.operators.skew import Skew, join_dimension, aggregate_by_key
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize

# Value imputed for missing or out-of-range ratings.
_NEUTRAL_RATING = 3.5


def predict_age_group(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    output_dir: str,
    min_movies: int = 5,
    holdout_suffix: str = HOLDOUT_SUFFIX,
) -> DataFrame:
    """Predict the age group of unlabelled and held-out users with at least ``min_movies`` movies.

    Fits a multinomial logistic regression. Writes the ``predictions``, and an ``evaluation`` that
    compares accuracy on the held-out users with their majority-class baseline.
    """
    user_labels = bucketize(dedupe_dimension(users, "user_id", "age"), "age").select(
        "user_id",
        "age_group",
        col("user_id").endswith(holdout_suffix).alias("held_out"),
    )
    features_df = _with_features(user_labels, ratings, movies, min_movies)

    is_train = ~col("held_out") & col("age_group").isNotNull()
    label = age_group_index(col("age_group")).alias("label")
    train_df = features_df.filter(is_train).select("features", label)
    inference_df = features_df.filter(~is_train)
    if train_df.isEmpty():
        classified = inference_df.withColumn("prediction", lit(0))
    else:
        classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=15)
        classified = classifier.fit(train_df).transform(inference_df)
    group_name = get(lit(list(AGE_GROUPS)), col("prediction").cast("int"))
    predicted = materialize(
        classified.select(*user_labels.columns, group_name.alias("predicted_group"))
    )

    n_correct = count_if(col("age_group") == col("predicted_group"))
    by_group = filter_not_null(predicted, "age_group").groupBy("age_group")
    by_group = by_group.agg(count("*").alias("n"), n_correct.alias("n_right"))
    n_cases = F.sum("n")
    metrics = by_group.agg(
        *evaluation_columns(
            "accuracy", F.sum("n_right") / n_cases, F.max("n") / n_cases, n_cases
        )
    )
    predictions = predicted.drop("age_group")
    return publish_with_evaluation(output_dir, "predictions", predictions, metrics)


def _with_features(
    user_labels: DataFrame, ratings: DataFrame, movies: DataFrame, min_movies: int
) -> DataFrame:
    """Add per-user features: mean rating, and each genre's share of movies and rating lift."""
    _, movie_genres, n_genres = index_genres(inputs.get_movie_genre_sets(movies))
    interactions = filter_not_null(ratings, "user_id", "movie_id").select(
        "user_id", "movie_id", "rating"
    )
    rating = col("rating")
    skew = Skew.sampled(interactions)
    avg_rating = avg(
        when(is_in_rating_range(rating), rating).otherwise(_NEUTRAL_RATING)
    ).alias("rating")

    def build_profiles(df: DataFrame) -> DataFrame:
        user_movie_ratings = df.groupBy("user_id", "movie_id", "numbers").agg(
            avg_rating
        )
        return genre_profiles(user_movie_ratings, F.sum(rating).alias("total")).join(
            user_labels, "user_id"
        )

    with_genres = join_dimension(interactions, movie_genres, "movie_id", "left", skew)
    profiles = aggregate_by_key(
        with_genres, skew.hot_keys("user_id"), build_profiles, ratings.count()
    )

    n_movies = col("overall.n")
    genre_indices = col("genres.number")
    user_mean = col("overall.total") / n_movies
    shares = transform("genres", lambda genre: genre.n / n_movies)
    lifts = transform(
        "genres", lambda genre: (genre.total - genre.n * user_mean) / n_movies
    )
    indices = concat(
        lit([0]),
        genre_indices,
        transform(genre_indices, lambda index: index + n_genres),
    )
    eligible_users = profiles.filter(n_movies >= min_movies)
    values = concat(array(user_mean), shares, lifts)
    return with_sparse_features(eligible_users, 2 * n_genres + 1, indices, values)
