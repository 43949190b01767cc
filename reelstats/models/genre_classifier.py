"""Predict a movie's genre from the rating histories of the users who rated it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from reelstats.models.holdout import (
    HOLDOUT_SUFFIX,
    evaluation_columns,
    publish_with_evaluation,
)
from reelstats.models.profiles import ANY_GENRE, genre_profiles, index_genres
from reelstats.operators.skew import Skew, join_dimension, aggregate_by_key
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize, materialize_all

# Pseudo-count added to each user's rating count to down-weight short histories.
_USER_DAMPING = 2


def predict_movie_genres(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    min_users: int = 5,
    holdout_suffix: str = HOLDOUT_SUFFIX,
) -> DataFrame:
    """Predict a genre for each unlabelled or held-out movie with at least ``min_users`` raters.

    The prediction is the genre most over-represented among the movie's raters relative to all
    raters, falling back to the most common genre if they rated no labelled movie. It is null only
    if there are no labelled training movies. Writes the ``predictions``, and an ``evaluation``
    comparing their hit rate on the held-out movies with the best constant baseline.
    """
    genre_sets = inputs.get_movie_genre_sets(movies)
    genre_sets = materialize(
        genre_sets.withColumn("held_out", col("movie_id").endswith(holdout_suffix))
    )
    is_training = ~col("held_out") & (size("genres") > 0)
    labelled = genre_sets.filter(is_training)
    targets = genre_sets.filter(~is_training)
    links = inputs.rating_links(ratings)
    skew = Skew.sampled(links)
    genre_index, movie_genres, _ = index_genres(labelled)
    rated = join_dimension(links, movie_genres, "movie_id", skew=skew)
    profiles = aggregate_by_key(
        rated, skew.hot_keys("user_id"), genre_profiles, ratings.count()
    )
    user_profiles, raters = materialize_all(
        profiles, join_dimension(links, targets, "movie_id", "semi", skew).distinct()
    )

    top_genres = join_dimension(
        materialize(_top_genre_by_lift(raters, user_profiles)), genre_index, "number"
    )
    genre_counts = (
        labelled.select(explode("genres").alias("genre")).groupBy("genre").count()
    )
    (most_common_genre,) = genre_counts.agg(
        max_by("genre", struct("count", "genre"))
    ).first()
    predicted_genre = coalesce("genre", lit(most_common_genre)).alias("predicted_genre")
    eligible_movies = (
        raters.groupBy("movie_id").count().filter(col("count") >= min_users)
    )
    assigned_genres = eligible_movies.join(top_genres, "movie_id", "left").select(
        "movie_id", predicted_genre
    )
    predicted = materialize(targets.join(assigned_genres, "movie_id"))
    predictions = predicted.drop("genres")
    return publish_with_evaluation(
        output_dir, "predictions", predictions, _evaluate_hit_rate(predicted)
    )


def _top_genre_by_lift(raters: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Return each movie's genre ``number`` whose share among its raters most exceeds the global share."""
    genre_counts = inline(array_append("genres", col("overall")))
    totals = (
        user_profiles.select(genre_counts)
        .groupBy("number")
        .agg(F.sum("n").alias("n_overall"))
    )
    weight = col("n") / (col("overall.n") + _USER_DAMPING)
    rater_genres = join_dimension(raters, user_profiles, "user_id").select(
        "movie_id", "overall", genre_counts
    )
    by_genre = rater_genres.groupBy("movie_id", "number")
    weights = materialize(by_genre.agg(F.sum(weight).alias("weight")))

    def all_genres_value(column: str) -> Column:
        overall_value = when(col("number") == ANY_GENRE, col(column))
        return F.max(overall_value).over(Window.partitionBy("movie_id"))

    expected = (
        all_genres_value("weight") * col("n_overall") / all_genres_value("n_overall")
    )
    # Round so that floating-point summation order cannot break ties.
    lift = F.round(col("weight") - expected, 9)
    lifts = join_dimension(weights, materialize(totals), "number").withColumn(
        "leaning", lift
    )
    by_movie = lifts.filter(col("number") != ANY_GENRE).groupBy("movie_id")
    return by_movie.agg(max_by("number", struct("leaning", "number")).alias("number"))


def _evaluate_hit_rate(predicted: DataFrame) -> DataFrame:
    exploded = predicted.select(
        "predicted_genre", posexplode("genres").alias("place", "genre")
    )
    per_genre = exploded.groupBy("genre").agg(
        count("*").alias("n_movies"),
        count_if(col("genre") == col("predicted_genre")).alias("n_hits"),
        count_if(col("place") == 0).alias("n_first"),
    )
    n_cases = F.sum("n_first")
    hit_rates = F.sum("n_hits") / n_cases, F.max("n_movies") / n_cases
    return per_genre.agg(*evaluation_columns("hit_rate", *hit_rates, n_cases))
