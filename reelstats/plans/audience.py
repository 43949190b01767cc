"""Rating statistics by user, gender and age group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    least,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelstats.functions.audience import GENDERS, age_group_index
from reelstats.functions.numbers import STAR_VALUES, sample_variance
from reelstats.operators.aggregates import stats_by_key, stats_by_segment
from reelstats.operators.filters import MIN_RATINGS, filter_min_support, filter_not_null
from reelstats.operators.history import join_as_of, build_validity_periods
from reelstats.operators.joins import dedupe_dimension, join_users
from reelstats.operators.reshape import bucketize
from reelstats.operators.skew import Skew, join_dimension, repartition_by_key
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize

SUBTOTAL_LABEL = "ALL"


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return each user's activity, mean and standard deviation, and their movies' overall mean."""
    valid_ratings = inputs.filter_finite_ratings(ratings)
    movie_means = materialize(
        valid_ratings.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    )
    user_ratings = filter_not_null(valid_ratings, "user_id")
    skew = Skew.sampled(user_ratings)
    joined = repartition_by_key(
        join_dimension(user_ratings, movie_means, "movie_id", skew=skew),
        "user_id",
        skew,
    )
    return joined.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("avg_rating"),
        sqrt(sample_variance(col("rating"))).alias("stddev_rating"),
        avg("movie_mean").alias("avg_movie_mean"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return each movie's star histogram, exact median and sample standard deviation.

    All three are computed from the count of each distinct rating value. The counts are
    range-partitioned, so a movie with many distinct values spans several tasks, each of which
    offsets its cumulative count by the total of the preceding partitions.
    """
    rating, count = col("rating"), col("count")
    value_counts = (
        inputs.filter_finite_ratings(ratings).groupBy("movie_id", "rating").count()
    )
    sorted_counts = value_counts.orderBy("movie_id", "rating")
    value_counts = materialize(sorted_counts.withColumn("range", spark_partition_id()))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    movie_window = Window.partitionBy("movie_id")
    n_ratings = col("n_ratings")
    range_stats = value_counts.groupBy("movie_id", "range").agg(
        F.sum(count).alias("n"), F.sum(count * rating).alias("total")
    )
    range_stats = range_stats.select(
        "movie_id",
        "range",
        (F.sum("n").over(movie_window.orderBy("range")) - col("n")).alias("n_before"),
        F.sum("n").over(movie_window).alias("n_ratings"),
        (F.sum("total").over(movie_window) / F.sum("n").over(movie_window)).alias(
            "mean"
        ),
    )
    range_window = Window.partitionBy("movie_id", "range").orderBy(rating)
    doubled_cumulative_count = 2 * (col("n_before") + F.sum(count).over(range_window))
    cumulative = value_counts.join(range_stats, ["movie_id", "range"]).withColumn(
        "place", doubled_cumulative_count
    )
    lower_median = F.min(when(col("place") >= n_ratings, rating))
    upper_median = F.min(when(col("place") > n_ratings, rating))
    sum_squared_deviations = F.sum(count * F.pow(rating - col("mean"), 2))
    return cumulative.groupBy("movie_id", "n_ratings").agg(
        array(*(count_where(rating == stars) for stars in STAR_VALUES)).alias(
            "histogram"
        ),
        count_where(~rating.isin(*STAR_VALUES)).alias("n_off_scale"),
        (lower_median / 2 + upper_median / 2).alias("median_rating"),
        sqrt(try_divide(sum_squared_deviations, n_ratings - 1)).alias("stddev_rating"),
    )


def genre_audience_cube(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate ratings and distinct users per genre, gender and age group, with ``ALL`` subtotals.

    Each user belongs to one segment, so exact distinct user counts can be summed into subtotals.
    """
    user_stats = user_genre_stats(ratings, inputs.get_movie_genre_lists(movies))
    gender = when(col("gender").isin(*GENDERS), col("gender")).otherwise("other")
    age_group = coalesce("age_group", lit("unknown"))
    segment_stats = (
        user_stats.join(inputs.get_user_profiles(users), "user_id")
        .groupBy("genre", gender.alias("gender"), age_group.alias("age_group"))
        .agg(
            F.sum("sum_rating").alias("sum_rating"),
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_users"),
        )
    )
    levels = [["gender", "age_group"], ["gender"], ["age_group"], []]
    cube = segment_stats.groupingSets(
        [["genre", *level] for level in levels], "genre", *levels[0]
    ).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_users").alias("n_users"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )
    return cube.fillna(SUBTOTAL_LABEL, levels[0])


def user_favorite_genre(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return each user's top-rated genre with at least ``min_count`` ratings; ties break by name."""
    stats = user_genre_stats(ratings, inputs.get_movie_genre_sets(movies))
    favorite = F.min(struct(-col("avg_rating"), "genre", "avg_rating", "n_ratings"))
    user_favorites = (
        filter_min_support(stats, min_count)
        .groupBy("user_id")
        .agg(favorite.alias("top"), F.count("*").cast("int").alias("n_genres"))
    )
    return user_favorites.select(
        "user_id", "top.genre", "top.avg_rating", "top.n_ratings", "n_genres"
    )


def user_genre_stats(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Return the sum, count and mean per user and genre, given each movie's ``genres`` array."""
    valid_ratings = inputs.filter_finite_ratings(ratings, "user_id")
    skew = Skew.sampled(valid_ratings)
    joined = join_dimension(valid_ratings, movie_genres, "movie_id", skew=skew)
    joined = repartition_by_key(
        joined.select("user_id", "rating", "genres"), "user_id", skew
    )
    return stats_by_key(
        joined.withColumn("genre", explode("genres")), "user_id", "genre"
    )


def gender_gap_by_movie(
    ratings: DataFrame, users: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return each movie's male minus female mean rating, with Welch's t-statistic for the gap."""
    joined = join_users(
        inputs.filter_finite_ratings(ratings), inputs.get_user_genders(users)
    )
    male, female = (when(col("gender") == gender, col("rating")) for gender in GENDERS)
    gap = avg(male) - avg(female)
    gap_variance = sum(
        try_divide(sample_variance(group), F.count(group)) for group in (male, female)
    )
    movie_stats = joined.groupBy("movie_id").agg(
        F.count(male).alias("n_male"),
        F.count(female).alias("n_female"),
        avg(male).alias("male_avg"),
        avg(female).alias("female_avg"),
        gap.alias("gap"),
        try_divide(gap, sqrt(gap_variance)).alias("t_score"),
    )
    return movie_stats.filter(least("n_male", "n_female") >= min_count)


def age_divide_by_movie(
    ratings: DataFrame, users: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the age groups rating each movie highest and lowest; ties go to the younger group."""
    joined = join_users(
        inputs.filter_finite_ratings(ratings), inputs.get_user_age_groups(users)
    )
    age_group_stats = filter_min_support(
        stats_by_segment(joined, "movie_id", "age_group"), min_count
    )

    def min_age_group_by(sort_key: Column) -> Column:
        age_index = age_group_index(col("age_group"))
        return F.min(
            struct(sort_key.alias("order"), age_index, "age_group", "avg_rating")
        )

    movie_stats = age_group_stats.groupBy("movie_id").agg(
        F.count("*").cast("int").alias("n_groups"),
        min_age_group_by(-col("avg_rating")).alias("best"),
        min_age_group_by(col("avg_rating")).alias("worst"),
    )
    return movie_stats.filter(col("n_groups") >= 2).select(
        "movie_id",
        "n_groups",
        col("best.age_group").alias("best_group"),
        col("best.avg_rating").alias("best_avg"),
        col("worst.age_group").alias("worst_group"),
        col("worst.avg_rating").alias("worst_avg"),
        (col("best.avg_rating") - col("worst.avg_rating")).alias("spread"),
    )


def audience_balanced_means(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return each movie's post-stratified mean, weighting segments by their total user count."""
    segment_columns = ["gender", "age_group"]
    user_segments = inputs.get_user_segments(users)
    segment_stats = stats_by_key(
        join_users(inputs.filter_finite_ratings(ratings), user_segments),
        "movie_id",
        *segment_columns
    )
    # Safe to broadcast: two genders and four age groups give at most eight rows.
    weights = broadcast(
        user_segments.groupBy(*segment_columns).agg(F.count("*").alias("weight"))
    )
    by_movie = segment_stats.join(weights, segment_columns).groupBy("movie_id")
    return by_movie.agg(
        F.count("*").cast("int").alias("n_segments"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
        (F.sum(col("weight") * col("avg_rating")) / F.sum("weight")).alias(
            "balanced_avg"
        ),
    )


def age_group_at_rating_time(
    ratings: DataFrame, users: DataFrame, user_changes: DataFrame
) -> DataFrame:
    """Return the count and mean per movie and user age group as of the rating timestamp."""
    initial_snapshot = bucketize(dedupe_dimension(users, "user_id", "age"), "age").drop(
        "age"
    )
    periods = build_validity_periods(
        initial_snapshot, bucketize(user_changes, "age"), "user_id"
    )
    periods = filter_not_null(periods, "age_group").drop("version")
    joined = join_as_of(
        inputs.filter_finite_ratings(ratings, "user_id", "ts"), periods, "user_id", "ts"
    )
    return stats_by_key(joined, "movie_id", "age_group").drop("sum_rating")
