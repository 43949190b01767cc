"""Rating statistics by genre pair and by genre and release decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    posexplode,
    size,
    zeroifnull,
)

from reelstats.functions.catalogue import release_year
from reelstats.operators.aggregates import mean_of_totals, stats_by_key
from reelstats.operators.reshape import explode_tags
from reelstats.plans import inputs


def genre_pair_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean for each pair of co-occurring genres.

    Movies are pre-aggregated by genre combination, so each combination is exploded only once.
    """
    totals = stats_by_key(inputs.filter_finite_ratings(ratings), "movie_id")
    combinations = (
        inputs.get_movie_genre_sets(movies)
        .join(totals, "movie_id", "left")
        .groupBy("genres")
        .agg(
            count("*").alias("n_movies"),
            zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            F.sum("sum_rating").alias("sum_rating"),
        )
    )
    remaining_genres = F.slice("genres", col("place") + 2, size("genres"))
    pairs = combinations.select("*", posexplode("genres").alias("place", "genre_a"))
    pairs = pairs.withColumn("genre_b", explode(remaining_genres))
    pair_totals = pairs.groupBy("genre_a", "genre_b").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_movies", "n_ratings", "sum_rating")
        )
    )
    return pair_totals.select(
        "genre_a", "genre_b", "n_movies", "n_ratings", mean_of_totals()
    )


def genre_by_release_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean per genre and release decade.

    The decade is null for titles without a year.
    """
    movie_dim = movies.groupBy("movie_id").agg(
        release_year(F.max("title")).alias("year"), F.max("genres").alias("genres")
    )
    totals = stats_by_key(inputs.filter_finite_ratings(ratings), "movie_id")
    decade = col("year") - col("year") % 10
    movie_genre_totals = explode_tags(totals.join(movie_dim, "movie_id"))
    return movie_genre_totals.groupBy("genre", decade.alias("decade")).agg(
        count_distinct("movie_id").alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )
