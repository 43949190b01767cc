"""Rating manipulation detection: near-duplicate accounts and coordinated rating rings."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from reelstats.functions.dates import utc_day
from reelstats.operators.components import connected_components
from reelstats.operators.cooccurrence import count_cooccurrences
from reelstats.operators.filters import filter_not_null
from reelstats.operators.skew import (
    Skew,
    join_many_to_many,
    join_dimension,
    aggregate_by_key,
)
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize

# A vote is a push vote if it is at either end of the scale or PUSH_DISTANCE from the baseline mean.
LOW_VOTE = 1.0
HIGH_VOTE = 5.0
PUSH_DISTANCE = 1.0

# Window lengths, in days, that are scanned for pushes.
_SPAN_DAYS = (1, 3, 7, 14, 28)

_DIRECTIONS = ("down", "up")

# Minimum ratio of a span's push vote rate to the baseline rate. On a very popular movie a much
# smaller increase would also be significant, but most of the flagged voters would be legitimate.
_MIN_EXCESS = 2


def approx_copycat_accounts(
    ratings: DataFrame,
    min_similarity: float = 0.8,
    min_movies: int = 10,
    miss_rate: float = 0.01,
    band_length: int = 6,
) -> DataFrame:
    """Find pairs of accounts whose sets of rated movies have a high Jaccard similarity.

    MinHash LSH generates candidate pairs with a false negative rate of at most ``miss_rate`` at
    the threshold, and lower above it. Each candidate is then verified against both accounts' full
    histories. A larger ``band_length`` yields fewer false candidates but requires more bands.
    """
    edges = inputs.rating_links(ratings)
    skew = Skew.sampled(edges, "user_id")
    n_bands = compute_band_count(min_similarity, miss_rate, band_length)
    buckets = _find_shared_buckets(edges, skew, min_movies, n_bands, band_length)
    candidate_pairs = count_cooccurrences(buckets, ["bucket"], "user_id", min_count=1)

    candidate_users = buckets.select("user_id").distinct()
    histories = materialize(
        join_dimension(edges, candidate_users, "user_id", skew=skew).distinct()
    )
    history_sizes = (
        histories.groupBy("user_id").count().filter(col("count") >= min_movies)
    )
    pairs = materialize(
        candidate_pairs.select(
            col("item_a").alias("user_a"), col("item_b").alias("user_b")
        )
        .join(history_sizes.toDF("user_a", "n_a"), "user_a")
        .join(history_sizes.toDF("user_b", "n_b"), "user_b")
        .filter(least("n_a", "n_b") / greatest("n_a", "n_b") >= min_similarity)
    )
    overlap_counts = (
        join_many_to_many(histories.toDF("user_a", "movie_id"), pairs, "user_a")
        .join(histories.toDF("user_b", "movie_id"), ["user_b", "movie_id"], "semi")
        .groupBy("user_a", "user_b", "n_a", "n_b")
        .agg(count("*").alias("n_common"))
    )
    similarity = col("n_common") / (col("n_a") + col("n_b") - col("n_common"))
    scored = overlap_counts.select(
        "user_a", "user_b", "n_common", similarity.alias("similarity")
    )
    return scored.filter(col("similarity") >= min_similarity)


def compute_band_count(
    min_similarity: float, miss_rate: float, band_length: int
) -> int:
    """Return the number of MinHash bands of ``band_length`` hashes needed to meet ``miss_rate``."""
    if not (0 < min_similarity <= 1 and 0 < miss_rate < 1):
        raise ValueError("similarity and miss rate must lie between 0 and 1")
    collision_prob = min_similarity**band_length
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def _find_shared_buckets(
    edges: DataFrame, skew: Skew, min_movies: int, n_bands: int, band_length: int
) -> DataFrame:
    """Return ``user_id`` and ``bucket`` for the LSH buckets that contain more than one account."""

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * band_length, (band_index + 1) * band_length)
        return xxhash64(
            lit(band_index), *(F.min(xxhash64(lit(n), "movie")) for n in seeds)
        )

    def compute_signatures(hashed: DataFrame) -> DataFrame:
        bands = array(*map(hash_band, range(n_bands))).alias("buckets")
        return (
            hashed.distinct()
            .groupBy("user_id")
            .agg(count("*").alias("n_movies"), bands)
        )

    hashed = edges.select("user_id", xxhash64("movie_id").alias("movie"))
    signatures = aggregate_by_key(
        hashed, skew.hot_keys("user_id"), compute_signatures, edges.count()
    )
    active_users = signatures.filter(col("n_movies") >= min_movies)
    buckets = materialize(
        active_users.select("user_id", explode("buckets").alias("bucket"))
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    return materialize(
        join_dimension(buckets, materialize(shared_buckets), "bucket", "semi")
    )


@dataclass(frozen=True)
class RingDetectionResult:
    """Detected rings: ``pushes`` has one row per push, ``members`` one per push and account.

    ``votes`` holds ``sum_rating`` and ``n_ratings`` per account and movie.
    """

    pushes: DataFrame
    members: DataFrame
    votes: DataFrame


def find_rings(
    ratings: DataFrame, min_accounts: int = 5, min_evidence: float = 12.0
) -> RingDetectionResult:
    """Detect pushes and cluster those sharing at least ``min_accounts`` accounts into a ``ring``.

    A push is a span of one day to four weeks in which at least ``min_accounts`` accounts rated a
    movie well below, or well above, its baseline mean, at a much higher rate than at other times.
    ``evidence`` is the log-likelihood ratio; a given span reaches a value ``e`` by chance with
    probability below ``exp(-e)``. Only an account's latest vote per movie counts, so neither a
    spike in normal traffic nor repeat votes from one account is a push. The ratings are read once.
    """
    by_account = inputs.filter_finite_ratings(ratings).groupBy("movie_id", "user_id")
    votes = materialize(
        by_account.agg(
            F.sum("rating").alias("sum_rating"),
            count("*").alias("n_ratings"),
            F.max(struct("ts", "rating")).alias("latest"),
        )
    )
    skew = Skew.sampled(votes, "movie_id")
    labeled_votes = _add_push_directions(votes, skew)
    pushes = _suppress_overlapping_spans(
        _score_push_spans(labeled_votes, min_accounts, min_evidence)
    )
    push_id = concat_ws("/", "first_day", "direction", "movie_id")
    pushes = materialize(pushes.withColumn("push", push_id))
    push_days = pushes.withColumn("day", explode(sequence("first_day", "last_day")))
    members = join_dimension(
        labeled_votes, push_days, ["movie_id", "day", "direction"], skew=skew
    )
    members = materialize(members.select("push", "user_id", "day"))

    overlaps = count_cooccurrences(members, ["user_id"], "push", min_accounts)
    edges = overlaps.select("item_a", "item_b").union(pushes.select("push", "push"))
    labels = materialize(
        connected_components(edges.toDF("a", "b")).toDF("push", "label")
    )
    ring_ids = labels.groupBy("label").agg(F.min("push").alias("ring"))
    pushes = materialize(
        pushes.join(join_dimension(labels, ring_ids, "label").drop("label"), "push")
    )
    return RingDetectionResult(
        pushes.drop("push"), join_dimension(members, pushes, "push").drop("push"), votes
    )


def detect_rating_rings(
    ratings: DataFrame,
    users: DataFrame,
    min_accounts: int = 5,
    min_evidence: float = 12.0,
) -> DataFrame:
    """Return one row per ring, targeted movie and direction, with the movie's adjusted mean.

    A ring's id is that of its first push. ``n_unlisted`` counts its accounts missing from ``users``.
    ``avg_without_rings`` excludes all ratings of the movie by the accounts that pushed it.
    """
    rings = find_rings(ratings, min_accounts, min_evidence)
    members = rings.members
    known_users = users.select("user_id").distinct().withColumn("listed", lit(True))
    unknown_user_id = when(col("listed").isNull(), col("user_id"))
    targets = (
        join_dimension(members, known_users, "user_id", "left")
        .groupBy("ring", "movie_id", "direction")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_distinct("user_id").alias("n_accounts"),
            count_distinct(unknown_user_id).alias("n_unlisted"),
            F.max("evidence").alias("evidence"),
        )
    )
    push_flags = members.select(
        "user_id", "movie_id", lit(True).alias("pushed")
    ).distinct()
    target_votes = join_dimension(
        rings.votes, rings.pushes.select("movie_id").distinct(), "movie_id", "semi"
    )
    flagged_votes = target_votes.join(push_flags, ["user_id", "movie_id"], "left")

    def sum_where(column: str, flagged: bool) -> Column:
        return F.sum(when(col("pushed").isNotNull() == flagged, col(column)))

    adjusted_stats = flagged_votes.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        sum_where("n_ratings", flagged=True).alias("n_removed"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
        (sum_where("sum_rating", False) / sum_where("n_ratings", False)).alias(
            "avg_without_rings"
        ),
    )
    return targets.join(adjusted_stats, "movie_id")


def ring_accounts(
    ratings: DataFrame, min_accounts: int = 5, min_evidence: float = 12.0
) -> DataFrame:
    """Return each ring's accounts and the number of its pushes each took part in, for review."""
    members = find_rings(ratings, min_accounts, min_evidence).members
    return members.groupBy("ring", "user_id").agg(
        count("*").alias("n_pushes"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def find_persistent_rings(
    ratings: DataFrame,
    min_movies: int = 3,
    min_accounts: int = 5,
    min_evidence: float = 6.0,
) -> DataFrame:
    """Return accounts that pushed at least ``min_movies`` movies in one ring, with the ring size.

    This excludes one-off brigading and accounts that voted during a push by coincidence. The same
    accounts rarely co-occur repeatedly by chance, so the per-push evidence threshold is lower here.
    """
    members = find_rings(ratings, min_accounts, min_evidence).members
    account_stats = members.groupBy("ring", "user_id").agg(
        count_distinct("movie_id").alias("n_movies"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    repeat_members = materialize(account_stats.filter(col("n_movies") >= min_movies))
    ring_sizes = repeat_members.groupBy("ring").agg(count("*").alias("ring_size"))
    return join_dimension(
        repeat_members, ring_sizes.filter(col("ring_size") >= min_accounts), "ring"
    )


def _add_push_directions(votes: DataFrame, skew: Skew) -> DataFrame:
    """Return each account's latest vote with its ``day`` and push ``direction``, if any.

    The baseline is the mean of daily means, which is robust to a single high-volume day.
    """
    day = utc_day(col("latest.ts")).alias("day")
    rating = col("rating")
    baseline = col("usual")
    latest_votes = votes.select("movie_id", "user_id", day, "latest.rating")
    valid_votes = filter_not_null(latest_votes, "user_id", "day")
    daily_means = valid_votes.groupBy("movie_id", "day").agg(avg(rating).alias("mean"))
    baselines = materialize(
        daily_means.groupBy("movie_id").agg(F.round(avg("mean"), 6).alias("usual"))
    )
    direction = when(
        rating <= greatest(baseline - PUSH_DISTANCE, lit(LOW_VOTE)), "down"
    ).when(rating >= least(baseline + PUSH_DISTANCE, lit(HIGH_VOTE)), "up")
    return join_dimension(valid_votes, baselines, "movie_id", skew=skew).withColumn(
        "direction", direction
    )


def _find_candidate_days(votes: DataFrame, min_accounts: int) -> DataFrame:
    """Count ``voters`` and ``pushers`` per movie, day and direction, along with movie totals.

    Every push fits within the longest span starting on its first day, so only days in such a span
    with at least ``min_accounts`` push votes are returned. The totals still cover all days.
    """
    daily = votes.groupBy("movie_id", "day").agg(
        count("*").alias("voters"),
        *(
            count_if(col("direction") == direction).alias(direction)
            for direction in _DIRECTIONS
        ),
    )
    day_number = col("day_number")
    max_offset = max(_SPAN_DAYS) - 1
    movie_window = Window.partitionBy("movie_id").orderBy(day_number)
    full_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_window = movie_window.rangeBetween(0, max_offset)
    daily = daily.withColumn("day_number", unix_date("day")).withColumns(
        {
            f"all_{name}": F.sum(name).over(full_window)
            for name in ("voters", *_DIRECTIONS)
        }
        | {
            f"coming_{direction}": F.sum(direction).over(forward_window)
            for direction in _DIRECTIONS
        }
    )

    def build_direction_stats(direction: str) -> Column:
        is_span_start = (col(direction) > 0) & (
            col(f"coming_{direction}") >= min_accounts
        )
        return struct(
            lit(direction).alias("direction"),
            col(direction).alias("pushers"),
            col(f"all_{direction}").alias("all_pushers"),
            F.max(when(is_span_start, day_number)).over(running_window).alias("opened"),
        )

    daily = daily.filter(
        greatest(*(f"all_{direction}" for direction in _DIRECTIONS)) >= min_accounts
    )
    stats = daily.withColumn("sides", array(*map(build_direction_stats, _DIRECTIONS)))
    stats = stats.select(
        "movie_id", "day", day_number, "voters", "all_voters", inline("sides")
    )
    return stats.filter(day_number - col("opened") <= max_offset).drop("opened")


def _score_push_spans(
    votes: DataFrame, min_accounts: int, min_evidence: float
) -> DataFrame:
    """Score each span that starts with a push vote, using the movie's other days as baseline."""
    direction_window = Window.partitionBy("movie_id", "direction")

    def aggregate_span(n_days: int) -> Column:
        span_window = direction_window.orderBy("day_number").rangeBetween(0, n_days - 1)
        return struct(
            F.sum("pushers").over(span_window).alias("k"),
            F.sum("voters").over(span_window).alias("n"),
            F.max(when(col("pushers") > 0, col("day")))
            .over(span_window)
            .alias("last_day"),
        )

    k, n = col("k"), col("n")
    spans = (
        _find_candidate_days(votes, min_accounts)
        .withColumn("spans", array(*map(aggregate_span, _SPAN_DAYS)))
        .filter(col("pushers") > 0)
        .select("*", inline("spans"))
    )
    # Smooth with a prior of one push vote in ten, for movies with little history.
    base_rate = (col("all_pushers") - k + 1) / (col("all_voters") - n + 10)
    non_push_term = when(
        k < n, (n - k) * log((n - k) / (n * (1 - base_rate)))
    ).otherwise(0.0)
    evidence = (k * log(k / (n * base_rate)) + non_push_term).alias("evidence")
    anomalous = spans.filter((k >= min_accounts) & (k >= _MIN_EXCESS * n * base_rate))
    first_day = col("day").alias("first_day")
    scored = anomalous.select("movie_id", "direction", first_day, "last_day", evidence)
    return scored.filter(col("evidence") >= min_evidence)


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that overlap a higher-scoring one. The date range bounds the spans per movie."""

    def is_local_max(span: Column) -> Column:
        def suppresses_span(other: Column) -> Column:
            overlaps = (other.first_day <= span.last_day) & (
                span.first_day <= other.last_day
            )
            return overlaps & (other > span)

        return ~exists("spans", suppresses_span)

    span_set = collect_set(struct("evidence", "first_day", "last_day")).alias("spans")
    by_movie = spans.groupBy("movie_id", "direction").agg(span_set)
    return by_movie.select(
        "movie_id", "direction", inline(F.filter("spans", is_local_max))
    )
