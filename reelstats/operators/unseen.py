"""Selection of each user's top-k unseen movies from a shared ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    floor,
    getbit,
    least,
    lit,
    sequence,
    zeroifnull,
)

from reelstats.operators.ordering import ranking_order, top_k_per_group, with_rank
from reelstats.operators.skew import Skew, join_dimension
from reelstats.sources.scratch import materialize

_WORD_BITS = 64


def top_k_unseen(
    user_segments: DataFrame,
    scores: DataFrame,
    seen: DataFrame,
    k: int,
    head: int = 256,
    skew: Skew | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies: ``user_id``, ``rank``, ``movie_id``, ``score``.

    ``user_segments`` maps each ``user_id`` to a ``segment``, ``scores`` holds the ``score`` of each
    segment's candidate movies, and ``seen`` holds the user, segment and movie of each view. Ties
    are broken by ascending movie id. ``skew`` describes the movies in ``seen``.

    To avoid joining users to full rankings, seen movies are encoded as a bitmap over rank
    positions. A user who has seen ``n`` ranked movies needs only the first ``n + k`` bits. The top
    ``head`` positions cover nearly all users; full rankings are computed only for the rest.
    """
    order_by = ranking_order("score", "movie_id")
    top_rankings = materialize(top_k_per_group(scores, ["segment"], order_by, head))
    bitmaps = _build_seen_bitmaps(user_segments, top_rankings, seen, k, skew)
    exceeds_head = col("n_seen") + k > head
    recommendations = _select_unseen_positions(
        bitmaps.filter(~exceeds_head), top_rankings, k
    )
    fallback_users = bitmaps.filter(exceeds_head & (col("word") == 0)).select(
        "user_id", "segment"
    )
    if fallback_users.isEmpty():
        return recommendations
    full_rankings = materialize(with_rank(scores, order_by, by=["segment"]))
    bitmaps = _build_seen_bitmaps(
        materialize(fallback_users), full_rankings, seen, k, skew
    )
    return recommendations.unionByName(
        _select_unseen_positions(bitmaps, full_rankings, k)
    )


def _build_seen_bitmaps(
    user_segments: DataFrame,
    rankings: DataFrame,
    seen: DataFrame,
    k: int,
    skew: Skew | None,
) -> DataFrame:
    """Return each user's ``n_seen`` ranked movies and the ``bits`` of each ``word`` needed."""
    seen_ranks = join_dimension(seen, rankings, ["segment", "movie_id"], skew=skew)
    position = col("rank") - 1
    bitmaps = seen_ranks.groupBy("user_id", floor(position / _WORD_BITS).alias("word"))
    bitmaps = materialize(
        bitmaps.agg(bit_or(_shift_left(1, position % _WORD_BITS)).alias("bits"))
    )
    seen_counts = bitmaps.groupBy("user_id").agg(
        F.sum(bit_count("bits")).alias("n_seen")
    )
    last_word = floor((col("n_seen") + k - 1) / _WORD_BITS)
    return materialize(
        user_segments.join(seen_counts, "user_id", "left")
        .fillna(0, "n_seen")
        .withColumn("word", explode(sequence(lit(0), last_word)))
        .join(bitmaps, ["user_id", "word"], "left")
        .fillna(0, "bits")
    )


def _select_unseen_positions(
    bitmaps: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the ranked movies at the first ``k`` unset bits of each user's bitmap."""
    bits, offset = col("bits"), col("offset")
    preceding_words = Window.partitionBy("user_id").orderBy("word")
    preceding_words = preceding_words.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sequence(lit(0), least(bit_count(bits) + k, lit(_WORD_BITS)) - 1)
    rank = col("word") * _WORD_BITS + offset + 1
    lower_bits = bits.bitwiseAND(bitwise_not(_shift_left(-1, offset)))
    n_skipped = col("seen_earlier") + bit_count(lower_bits)
    unseen_ranks = (
        bitmaps.withColumn(
            "seen_earlier", zeroifnull(F.sum(bit_count(bits)).over(preceding_words))
        )
        .withColumn("offset", explode(offsets))
        .filter((getbit(bits, offset) == 0) & (rank - n_skipped <= k))
        .select(
            "user_id",
            "segment",
            rank.alias("rank"),
            (rank - n_skipped).alias("own_rank"),
        )
    )
    recommendations = join_dimension(unseen_ranks, rankings, ["segment", "rank"])
    return recommendations.select(
        "user_id", col("own_rank").cast("int").alias("rank"), "movie_id", "score"
    )


def _shift_left(value: int, n_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), n_bits.cast("int"))
