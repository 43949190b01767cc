"""Sketch- and sample-based estimates whose shuffle size does not grow with the rating count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
    year,
)

from reelstats.functions.dates import utc_month
from reelstats.operators.aggregates import stats_by_key, stats_by_tag
from reelstats.operators.filters import filter_not_null
from reelstats.operators.ordering import with_rank
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import join_dimension
from reelstats.plans import inputs
from reelstats.session import get_shuffle_partitions
from reelstats.sources.scratch import materialize

# Sketches hold 2**14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct users per ``genre`` and UTC ``month``."""
    genre_raters = _get_genre_raters(filter_not_null(ratings, "ts"), movies)
    by_genre_month = genre_raters.groupBy("genre", utc_month(col("ts")).alias("month"))
    return by_genre_month.agg(hll_sketch_agg("rater", SKETCH_BITS).alias("sketch"))


def estimate_genre_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre, by month and overall (``ALL``), from monthly sketches."""
    month_label = format_string("%04d-%02d", year("month"), month("month"))
    period_sketches = sketches.withColumn(
        "period", explode(array(month_label, lit("ALL")))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return period_sketches.groupBy("genre", "period").agg(
        estimate.alias("approx_users")
    )


def approx_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the user union and intersection size of each genre pair from theta sketches."""
    by_genre = _get_genre_raters(ratings, movies).groupBy("genre")
    sketches = by_genre.agg(theta_sketch_agg("rater", SKETCH_BITS).alias("sketch"))
    sketches = with_rank(sketches, ["genre"])
    # Generate pairs from ranks alone, and join the sketches only after repartitioning.
    rank_b = col("rank_b")
    pairs = sketches.select(col("rank").alias("rank_b")).filter(rank_b > 1)
    pairs = pairs.withColumn("rank_a", explode(sequence(lit(1), rank_b - 1)))
    pairs = pairs.repartition(
        get_shuffle_partitions(ratings.sparkSession), "rank_a", "rank_b"
    )
    for side in "ab":
        side_sketches = sketches.toDF(
            *(f"{column}_{side}" for column in sketches.columns)
        )
        pairs = join_dimension(pairs, side_sketches, f"rank_{side}")
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "genre_a",
        "genre_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def approx_busiest_ids(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the heavy hitters: movies and users with at least ``min_share`` of the ratings.

    The first scan builds fixed-size frequent-items summaries, which contain every id that can
    qualify. The second scan counts only those candidates.
    """
    id_types = ["movie", "user"]
    ids = ratings.select(*(col(f"{id_type}_id").alias(id_type) for id_type in id_types))
    candidates = dict(
        zip(id_types, ids.stat.freqItems(id_types, min_share / 4).first())
    )

    def build_candidate_struct(id_type: str) -> Column:
        candidate = when(col(id_type).isin(candidates[id_type]), col(id_type))
        return struct(
            lit(id_type).alias("kind"), candidate.alias("id"), col(id_type).alias("any")
        )

    def count_candidates() -> DataFrame:
        grouped = ids.select(
            inline(array(*map(build_candidate_struct, id_types)))
        ).groupBy("kind", "id")
        counts = grouped.agg(
            F.count("any").alias("approx_ratings"), F.count("*").alias("n_rows")
        )
        totals = (
            F.sum(column).over(Window.partitionBy("kind"))
            for column in counts.columns[2:]
        )
        return materialize(
            counts.withColumns(dict(zip(("n_present", "n_rows"), totals)))
        )

    counts = count_candidates()
    # freqItems also counts nulls, so rerun it on the non-null values of any mostly null column.
    mostly_null = (
        counts.filter(2 * col("n_present") < col("n_rows")).select("kind").distinct()
    )
    if types_to_recompute := [id_type for (id_type,) in mostly_null.collect()]:
        for id_type in types_to_recompute:
            (candidates[id_type],) = (
                filter_not_null(ids, id_type)
                .freqItems([id_type], min_share / 2)
                .first()
            )
        counts = count_candidates()
    share = try_divide("approx_ratings", "n_present")
    return (
        filter_not_null(counts, "id")
        .filter(share >= min_share)
        .drop("n_rows", "n_present")
    )


def approx_activity_quantiles(
    ratings: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of ratings per movie, ratings per user and movie means.

    The relative rank error is at most ``1 / accuracy``.
    """
    valid_ratings = inputs.filter_finite_ratings(ratings)
    count = F.count("*").cast("double")
    movie_stats = valid_ratings.groupBy("movie_id").agg(
        count.alias("ratings_per_movie"), avg("rating").alias("movie_mean")
    )
    user_stats = filter_not_null(valid_ratings, "user_id").groupBy("user_id")
    user_stats = user_stats.agg(count.alias("ratings_per_user"))
    unpivoted = union_shards(
        *(
            df.unpivot([], df.columns[1:], "measure", "value")
            for df in (movie_stats, user_stats)
        )
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    quantiles_by_percent = map_from_arrays(lit(list(percents)), quantiles)
    measures = unpivoted.groupBy("measure").agg(quantiles_by_percent.alias("quantiles"))
    return measures.select(
        "measure", explode("quantiles").alias("percent", "approx_value")
    )


def sampled_genre_preview(
    ratings: DataFrame, movies: DataFrame, sample_divisor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate genre counts and means from a Bernoulli sample at rate ``1 / sample_divisor``."""
    sample = inputs.filter_finite_ratings(ratings).sample(1 / sample_divisor, seed)
    movie_genre_totals = stats_by_key(sample, "movie_id").join(
        inputs.get_distinct_movie_genres(movies), "movie_id"
    )
    return stats_by_tag(movie_genre_totals, "genre").select(
        "genre",
        col("n_ratings").alias("n_sampled"),
        (col("n_ratings") * sample_divisor).alias("approx_ratings"),
        col("avg_rating").alias("approx_avg"),
    )


def _get_genre_raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and genre. ``rater`` is a hash because sketches skip empty ids."""
    hashed_ratings = filter_not_null(ratings, "user_id").withColumn(
        "rater", xxhash64("user_id")
    )
    return join_dimension(
        hashed_ratings, inputs.get_distinct_movie_genres(movies), "movie_id"
    )
