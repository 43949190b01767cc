"""Rating trends by UTC day and month.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date
range rather than the number of ratings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    unix_date,
    zeroifnull,
)

from reelstats.functions.dates import month_index, utc_day, utc_month
from reelstats.functions.exact import (
    sum_totals,
    to_exact_total,
    exact_mean,
    mean_exceeds,
)
from reelstats.operators.aggregates import stats_by_key, stats_by_tag
from reelstats.operators.filters import MIN_RATINGS, filter_not_null
from reelstats.plans import inputs


def daily_movie_totals(ratings: DataFrame) -> DataFrame:
    """Return the rating sum, count and mean per movie and ``day``."""
    day = utc_day(col("ts")).alias("day")
    return stats_by_key(inputs.filter_finite_ratings(ratings, "ts"), "movie_id", day)


def monthly_genre_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return monthly count and mean per genre, with previous-month and rolling 3-month means."""
    month = utc_month(col("ts")).alias("month")
    monthly_stats = stats_by_key(
        inputs.filter_finite_ratings(ratings, "ts"), "movie_id", month
    )
    with_genres = monthly_stats.join(inputs.get_movie_genre_entries(movies), "movie_id")
    genre_window = Window.partitionBy("genre").orderBy(month_index(col("month")))
    return stats_by_tag(with_genres, "genre", "month").select(
        "genre",
        "month",
        "n_ratings",
        "avg_rating",
        _mean_over(genre_window.rangeBetween(-1, -1)).alias("prev_avg"),
        _mean_over(genre_window.rangeBetween(-2, 0)).alias("avg_3_months"),
    )


def movie_running_mean(ratings: DataFrame) -> DataFrame:
    """Return each movie's cumulative count and mean at the end of every day it was rated."""
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_movie_totals(ratings).select(
        "movie_id",
        "day",
        "n_ratings",
        F.sum("n_ratings").over(cumulative_window).alias("total_ratings"),
        _mean_over(cumulative_window).alias("running_avg"),
    )


def rater_cohort_retention(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return monthly user retention by cohort (month of first rating) and age group."""
    user_months = filter_not_null(ratings, "user_id", "ts").select(
        "user_id", utc_month(col("ts")).alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    active_months = user_months.distinct().withColumn("cohort", first_month)
    counts = (
        active_months.join(inputs.get_user_age_groups(users), "user_id", "left")
        .groupBy(
            "cohort",
            coalesce("age_group", lit("unknown")).alias("age_group"),
            (month_index(col("month")) - month_index(col("cohort"))).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("n_active"))
    )
    cohort_window = Window.partitionBy("cohort", "age_group").orderBy("months_since")
    return counts.withColumn(
        "retention", col("n_active") / first("n_active").over(cohort_window)
    )


def rating_bursts(
    ratings: DataFrame,
    min_ratings: int = 10,
    min_volume_ratio: int = 5,
    min_prior_ratings: int = MIN_RATINGS,
    min_mean_shift: float = 1.0,
) -> DataFrame:
    """Detect days on which a movie's rating volume spikes and its mean rating shifts.

    Volume must be at least ``min_volume_ratio`` times the daily average of the previous 30 days,
    and the mean must differ from that of all prior ratings by at least ``min_mean_shift``.
    Means are compared with exact decimal arithmetic, so 2.2 and 3.2 differ by exactly 1.
    """
    lookback_days = 30
    movie_window = Window.partitionBy("movie_id").orderBy("day_number")
    prior_window = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    by_day = inputs.filter_finite_ratings(ratings, "ts").withColumn(
        "total", to_exact_total(col("rating"))
    )
    by_day = by_day.groupBy("movie_id", utc_day(col("ts")).alias("day"))
    total, n_ratings, prior_total, n_prior = map(
        col, ("total", "n_ratings", "prior", "n_prior")
    )
    daily_stats = by_day.agg(
        sum_totals(total).alias("total"), count("*").alias("n_ratings")
    )
    daily_stats = daily_stats.withColumn("day_number", unix_date("day")).select(
        "*",
        zeroifnull(F.sum(n_ratings).over(lookback_window)).alias("n_prior_30_days"),
        F.sum(n_ratings).over(prior_window).alias("n_prior"),
        sum_totals(total, over=prior_window).alias("prior"),
    )
    mean_increased = mean_exceeds(
        total, n_ratings, prior_total, n_prior, min_mean_shift
    )
    mean_decreased = mean_exceeds(
        prior_total, n_prior, total, n_ratings, min_mean_shift
    )
    bursts = daily_stats.filter(
        (n_ratings >= min_ratings)
        & (n_ratings * lookback_days >= min_volume_ratio * col("n_prior_30_days"))
        & (n_prior >= min_prior_ratings)
        & (mean_increased | mean_decreased)
    )
    return bursts.select(
        "movie_id",
        "day",
        "n_ratings",
        exact_mean(total, n_ratings).alias("day_avg"),
        "n_prior_30_days",
        exact_mean(prior_total, n_prior).alias("prior_avg"),
    )


def _mean_over(window: WindowSpec) -> Column:
    return F.sum("sum_rating").over(window) / F.sum("n_ratings").over(window)
