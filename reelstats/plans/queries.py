"""Entry points that run each analysis on the tables in a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import (
    affinity,
    audience,
    core,
    estimates,
    genres,
    integrity,
    matching,
    network,
    quality,
    rankings,
    trends,
)
from reelstats.sources.tables import Tables


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each movie with a title."""
    tables = Tables(spark, data_dir)
    return core.movie_rating_stats(tables.ratings, tables.movies)


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated movie among those with at least five ratings."""
    tables = Tables(spark, data_dir)
    return core.top_rated_movie(tables.ratings, tables.movies)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count per genre."""
    tables = Tables(spark, data_dir)
    return core.genre_rating_stats(tables.ratings, tables.movies)


def ratings_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating among men and among women."""
    tables = Tables(spark, data_dir)
    return core.ratings_by_gender(tables.ratings, tables.users, tables.movies)


def ratings_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating in each of the four age groups."""
    tables = Tables(spark, data_dir)
    return core.ratings_by_age_group(tables.ratings, tables.users, tables.movies)


def movie_age_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, count and mean of ratings per movie and age group."""
    tables = Tables(spark, data_dir)
    return core.movie_age_group_stats(tables.ratings, tables.users)


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that appear only in the ratings or only in the movie or user table."""
    tables = Tables(spark, data_dir)
    return quality.unmatched_ids(tables.ratings, tables.movies, tables.users)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the movie and user tables."""
    tables = Tables(spark, data_dir)
    return quality.dimension_conflicts(tables.ratings, tables.movies, tables.users)


def movies_hidden_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies dropped when the movie report deduplicates by title."""
    tables = Tables(spark, data_dir)
    return quality.movies_hidden_by_title(tables.ratings, tables.movies)


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings that were delivered more than once."""
    return quality.duplicate_ratings(Tables(spark, data_dir).ratings)


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that each report includes, and those it drops by reason."""
    tables = Tables(spark, data_dir)
    return quality.report_coverage(tables.ratings, tables.movies, tables.users)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies in each genre."""
    tables = Tables(spark, data_dir)
    return rankings.top_movies_per_genre(tables.ratings, tables.movies)


def top_movies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each gender and age group segment."""
    tables = Tables(spark, data_dir)
    return rankings.top_movies_per_segment(tables.ratings, tables.users, tables.movies)


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by mean rating, shrunk towards the global mean."""
    tables = Tables(spark, data_dir)
    return rankings.weighted_movie_ranking(tables.ratings, tables.movies)


def rank_shift_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank changes caused by the second batch of ratings."""
    return rankings.rank_shift_after_delivery(Tables(spark, data_dir).ratings)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating activity, mean, spread and bias."""
    return audience.user_rating_stats(Tables(spark, data_dir).ratings)


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating histogram, median and spread."""
    return audience.movie_rating_distribution(Tables(spark, data_dir).ratings)


def genre_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and raters by genre, gender and age group, with subtotals."""
    tables = Tables(spark, data_dir)
    return audience.genre_audience_cube(tables.ratings, tables.users, tables.movies)


def user_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-rated genre."""
    tables = Tables(spark, data_dir)
    return audience.user_favorite_genre(tables.ratings, tables.movies)


def gender_gap_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating gap between men and women, relative to sampling error."""
    tables = Tables(spark, data_dir)
    return audience.gender_gap_by_movie(tables.ratings, tables.users)


def age_divide_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age groups that rate each movie highest and lowest."""
    tables = Tables(spark, data_dir)
    return audience.age_divide_by_movie(tables.ratings, tables.users)


def audience_balanced_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie means reweighted to the overall gender and age distribution."""
    tables = Tables(spark, data_dir)
    return audience.audience_balanced_means(tables.ratings, tables.users)


def age_group_at_rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie means by the rater's age group as of the rating time."""
    tables = Tables(spark, data_dir)
    return audience.age_group_at_rating_time(
        tables.ratings, tables.users, tables.user_changes
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring genre pairs and their rating statistics."""
    tables = Tables(spark, data_dir)
    return genres.genre_pair_stats(tables.ratings, tables.movies)


def genre_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per genre and release decade."""
    tables = Tables(spark, data_dir)
    return genres.genre_by_release_decade(tables.ratings, tables.movies)


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre and month."""
    tables = Tables(spark, data_dir)
    return trends.monthly_genre_trend(tables.ratings, tables.movies)


def movie_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's cumulative mean rating and rating count by day."""
    return trends.movie_running_mean(Tables(spark, data_dir).ratings)


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly user retention, with cohorts defined by first rating."""
    tables = Tables(spark, data_dir)
    return trends.rater_cohort_retention(tables.ratings, tables.users)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a movie had a spike of ratings far from its previous mean."""
    return trends.rating_bursts(Tables(spark, data_dir).ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by audience overlap."""
    return affinity.similar_movies(Tables(spark, data_dir).ratings)


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between movies liked by the same users."""
    return affinity.mine_association_rules(Tables(spark, data_dir).ratings)


def unseen_segment_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user the top five unseen movies in their gender and age group segment."""
    tables = Tables(spark, data_dir)
    return affinity.unseen_segment_picks(tables.ratings, tables.users)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    tables = Tables(spark, data_dir)
    return estimates.approx_audience_overlap(tables.ratings, tables.movies)


def approx_busiest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: movies and accounts with a large share of all ratings."""
    return estimates.approx_busiest_ids(Tables(spark, data_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings per movie, ratings per user and movie means."""
    return estimates.approx_activity_quantiles(Tables(spark, data_dir).ratings)


def sampled_genre_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate genre counts and means from a 10% sample of the ratings."""
    tables = Tables(spark, data_dir)
    return estimates.sampled_genre_preview(tables.ratings, tables.movies)


def bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie scores adjusted for rater bias."""
    return network.bias_adjusted_scores(Tables(spark, data_dir).ratings)


def reputation_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie means that down-weight raters who deviate from the consensus."""
    return network.reputation_weighted_means(Tables(spark, data_dir).ratings)


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's PageRank in the user-movie graph of likes."""
    return network.movie_centrality(Tables(spark, data_dir).ratings)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of movies linked by shared raters."""
    return network.rating_graph_components(Tables(spark, data_dir).ratings)


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the rating graph's k-core, with k = 5."""
    return network.dense_rating_core(Tables(spark, data_dir).ratings)


def approx_copycat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly the same movies."""
    return integrity.approx_copycat_accounts(Tables(spark, data_dir).ratings)


def detect_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings that inflated or deflated a movie's rating, and compute its mean without them."""
    tables = Tables(spark, data_dir)
    return integrity.detect_rating_rings(tables.ratings, tables.users)


def ring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in each rating ring."""
    return integrity.ring_accounts(Tables(spark, data_dir).ratings)


def match_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate catalogue entries and pool their ratings."""
    tables = Tables(spark, data_dir)
    return matching.match_duplicate_movies(tables.movies, tables.ratings)


def forum_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forum accounts that coordinate their ratings across multiple movies."""
    return integrity.find_persistent_rings(
        Tables(spark, data_dir).read("forum_ratings")
    )


def forum_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate forum entries and pool their ratings, separating same-title movies by genre."""
    movies, ratings = map(
        Tables(spark, data_dir).read, ("forum_movies", "forum_ratings")
    )
    return matching.match_duplicate_movies(movies, ratings, part_namesakes=True)
