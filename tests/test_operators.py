"""Test the generic operators against brute-force implementations and on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelstats.operators import aggregates, joins, records
from reelstats.operators.components import connected_components, partition_graph
from reelstats.operators.cooccurrence import count_cooccurrences
from reelstats.operators.ordering import top_k_per_group, with_rank
from reelstats.operators.skew import (
    HotKeys,
    Skew,
    join_many_to_many,
    join_dimension,
    repartition_by_key,
)
from reelstats.operators.unseen import top_k_unseen
from tests.comparing import assert_rows_equal, to_rows
from tests.conftest import settings


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 90,000 fact rows: a third share one hot key and about a tenth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 7 > 0, col("id") % 5000)
    return spark.range(90_000, numPartitions=16).select(key.alias("key"))


def largest_partition_fraction(df) -> float:
    sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    dimension = spark.range(1, 4000, 2).select(col("id").alias("key"), -col("id"))
    assert len(HotKeys.of(skewed, "key").hashes) == 2
    salted = join_dimension(skewed, dimension, "key", how)
    plain = skewed.join(dimension, "key", how)
    assert Counter(to_rows(salted)) == Counter(to_rows(plain))


def test_hot_keys_are_spread_across_partitions(
    spark, skewed, no_broadcast, fixed_partitions
):
    dimension = spark.range(5000).toDF("key")
    assert largest_partition_fraction(skewed.join(dimension, "key")) > 0.4
    assert largest_partition_fraction(join_dimension(skewed, dimension, "key")) < 0.25
    assert largest_partition_fraction(repartition_by_key(skewed, "key")) < 0.25


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    counts = spark.range(50_000).selectExpr(
        "id AS key", "if(id < 3000, 10000, 1) AS count"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(Skew.counted({"key": counts}).hot_keys("key").hashes) == 3000


def test_skew_sample_supports_multiple_columns_and_composite_keys(skewed):
    skew = Skew.sampled(
        skewed.withColumn("even", monotonically_increasing_id()), "even", "key"
    )
    assert not skew.hot_keys("even")
    assert set(skew.hot_keys("day", "key").hashes) == set(
        HotKeys.of(skewed, "key").hashes
    )


@pytest.mark.parametrize("n_left, n_right", [(3, 20_000), (20_000, 3), (400, 400)])
def test_many_to_many_join_spreads_hot_keys_from_either_side(
    spark, no_broadcast, n_left, n_right
):
    def make_skewed_df(n_hot: int, column: str):
        return spark.range(-n_hot, 50).selectExpr(
            "greatest(id, -1) AS key", f"id AS {column}"
        )

    joined = join_many_to_many(
        make_skewed_df(n_left, "a"), make_skewed_df(n_right, "b"), "key", side=50
    )
    assert joined.count() == joined.distinct().count() == n_left * n_right + 50
    assert largest_partition_fraction(joined) < 0.3


def test_dedupe_dimension_selects_one_row_per_id_by_value(frame):
    movies = frame(
        "movies", [("1", "B", None), ("1", "A", "Z"), ("1", None, "Z"), (None, "C", "")]
    )
    assert_rows_equal(joins.dedupe_dimension(movies, "movie_id"), [("1", "B", None)])
    assert_rows_equal(
        joins.dedupe_dimension(movies, "movie_id", "genres"), [("1", "Z")]
    )


def test_strict_cast_rejects_invalid_numbers_but_allows_nulls(frame):
    def cast(*values):
        return records.cast_strict(
            frame("rating string", list(zip(values))), {"rating": "double"}
        )

    assert_rows_equal(cast("4.5", None), [(4.5,), (None,)])
    with pytest.raises(Exception, match="bad rating: '4 stars'"):
        cast("4.5", "4 stars").collect()


def test_pivot_and_conditional_means_keep_column_for_empty_segment(frame):
    ratings = frame(
        "movie string, side string, rating double", [("m", "a", 1.0), ("m", "a", 2.0)]
    )
    columns = {"a": "mean_a", "b": "mean_b"}
    segment_stats = aggregates.stats_by_segment(ratings, "movie", "side")
    assert_rows_equal(
        aggregates.pivot_means(segment_stats, "movie", "side", columns),
        [("m", 1.5, None)],
    )
    assert_rows_equal(
        aggregates.conditional_means(ratings, "movie", "side", columns),
        [("m", 1.5, None)],
    )


def test_ranks_are_consecutive_across_partitions(frame, fixed_partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.randrange(20), n) for n in range(2000)]
    df = frame("kind string, score int, id int", rows).repartition(5)
    ordered = sorted(rows, key=lambda row: (-row[1], row[2]))
    order = [desc("score"), "id"]
    assert_rows_equal(
        with_rank(df, order), [(*row, n) for n, row in enumerate(ordered, 1)]
    )
    groups = ([row for row in ordered if row[0] == kind] for kind in "ab")
    ranked_by_kind = [(*row, n) for group in groups for n, row in enumerate(group, 1)]
    assert_rows_equal(with_rank(df, order, by=["kind"]), ranked_by_kind)
    for k in (3, 1200):
        expected = [row for row in ranked_by_kind if row[-1] <= k]
        assert_rows_equal(top_k_per_group(df, ["kind"], order, k), expected)


@pytest.mark.parametrize(
    "min_count, piece_size", [(1, 1000), (5, 1000), (5, 7), (2, 7), (1, 7)]
)
def test_cooccurrence_counts_are_exact(frame, min_count, piece_size):
    rng = random.Random(min_count)
    items = ["", *map(str, range(80))]
    baskets = [{"0", *rng.sample(items, rng.randrange(9))} for _ in range(300)]
    baskets += [set(items)] * 2 + [set(items[::2])] + [{"3", "4", "5"}] * 7
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    memberships = frame("basket int, item string", rows + rows[:50])
    assert_rows_equal(
        count_cooccurrences(
            memberships, ["basket"], "item", min_count, piece_size=piece_size
        ),
        [(*pair, n) for pair, n in counts.items() if n >= min_count],
    )


def test_pairs_are_partially_aggregated_before_a_single_shuffle(frame, capsys):
    memberships = frame("basket int, item int", [(1, 1), (1, 2)])
    count_cooccurrences(memberships, ["basket"], "item", 1).explain()
    plan_after_pairing = capsys.readouterr().out.partition("Generate")[0]
    assert (
        plan_after_pairing.count("Exchange") == 1
        and "partial_count" in plan_after_pairing
    )


def test_huge_basket_is_counted_without_generating_all_pairs(spark, frame):
    huge_basket = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_baskets = frame(
        "basket int, item bigint",
        [(n, item) for n in (1, 2, 3, 4) for item in (10, 20)],
    )
    assert_rows_equal(
        count_cooccurrences(huge_basket.union(small_baskets), ["basket"], "item", 5),
        [(10, 20, 5)],
    )


@pytest.mark.parametrize("remainder", [0, 100])
def test_connected_components_of_long_chains_stars_and_self_loops(frame, remainder):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -1)]
    )
    groups = defaultdict(list)
    labels = connected_components(frame("a bigint, b bigint", edges), remainder)
    for node, label in sorted(to_rows(labels)):
        groups[label].append(node)
    assert list(groups.values()) == [[-1], list(range(501)), list(range(1000, 1200))]


@pytest.mark.parametrize("remainder", [400, 100_000])
def test_partition_graph_bounds_partition_size_and_edge_cuts(frame, remainder):
    chain = frame("a bigint, b bigint", [(n, n + 1) for n in range(999)])
    labels = dict(partition_graph(chain, 100, remainder).collect())
    assert len(labels) == 1000 and max(Counter(labels.values()).values()) <= 150
    assert sum(labels[n] != labels[n + 1] for n in range(999)) < 30


@pytest.mark.parametrize("head", [256, 20])
def test_top_k_unseen_is_exact_for_any_history_length(frame, head):
    rng = random.Random(2)
    scores = [("long", f"m{n}", float(rng.randrange(40))) for n in range(200)]
    scores += [("short", "m1", 1.0), ("short", "m2", 1.0)]
    ordered = sorted(scores, key=lambda row: (-row[2], row[1]))
    ranked_movies = [movie for segment, movie, _ in ordered if segment == "long"]
    seen = {f"first {n}": ranked_movies[:n] for n in (0, 15, 16, 62, 64, 128, 197, 200)}
    seen |= {f"any {n}": rng.sample(ranked_movies, n) for n in (3, 100, 190)}
    user_segments = {
        **dict.fromkeys(seen, "long"),
        "brief": "short",
        "unserved": "none",
    }
    seen["brief"] = ["m1", "m1", "elsewhere"]

    expected = []
    for user, segment in user_segments.items():
        candidates = [row[1:] for row in ordered if row[0] == segment]
        unseen = [
            (movie, score)
            for movie, score in candidates
            if movie not in seen.get(user, [])
        ]
        expected += [
            (user, rank, *candidate) for rank, candidate in enumerate(unseen[:5], 1)
        ]
    actual = top_k_unseen(
        frame("user_id string, segment string", list(user_segments.items())),
        frame("segment string, movie_id string, score double", scores),
        frame(
            "user_id string, segment string, movie_id string",
            [
                (user, user_segments[user], movie)
                for user in seen
                for movie in seen[user]
            ],
        ),
        k=5,
        head=head,
    )
    assert_rows_equal(actual, expected)
