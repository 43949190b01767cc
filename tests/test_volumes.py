"""Tests for shuffle volume, task size and state updates with broadcast joins disabled."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reelstats.models import age_classifier, taste
from reelstats.models.recommender import recommend_movies
from reelstats.operators import cooccurrence
from reelstats.plans import affinity, core, integrity, matching, network, quality
from reelstats.sources.scratch import materialize
from reelstats.streaming.means import OneVoteMeans
from reelstats.streaming.sources import replay_rows
from tests.comparing import assert_rows_equal
from tests.conftest import settings
from tests.measuring import measured

pytestmark = pytest.mark.usefixtures("no_broadcast")

N_RATINGS = 120_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate ratings of 300 movies by 4,000 users, plus a hot-key user with 10% of the rows."""
    return materialize(
        spark.range(N_RATINGS, numPartitions=4).selectExpr(
            "if(id % 10 = 0, 'busy', string(pmod(hash(id, 1), 4000))) user_id",
            "string(pmod(hash(id, 2), 300)) movie_id",
            "double(1 + pmod(hash(id, 3), 5)) rating",
            "timestamp(1600000000 + id * 860) ts",
            "1 shard",
        )
    )


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_skewed_user_does_not_cause_full_signature_shuffle(
    spark, ratings, fixed_partitions
):
    with measured(spark) as metrics:
        assert integrity.approx_copycat_accounts(ratings).collect() == []
    assert metrics.shuffled_bytes < 80 * N_RATINGS


def shuffled_rows_per_iteration(spark, query, ratings) -> float:
    with measured(spark) as short_run:
        query(ratings, iterations=1).collect()
    with measured(spark) as long_run:
        query(ratings, iterations=3).collect()
    return (long_run.shuffled_rows - short_run.shuffled_rows) / 2


def test_user_biases_are_not_shuffled(spark, ratings):
    assert (
        0
        < shuffled_rows_per_iteration(spark, network.bias_adjusted_scores, ratings)
        < 4000
    )


def test_biases_are_exact_when_user_spans_multiple_blocks(ratings):
    ratings_pdf = ratings.toPandas()
    residual = ratings_pdf.rating - ratings_pdf.rating.mean()
    user_bias = 0

    def damped_mean(values, key):
        groups = values.groupby(ratings_pdf[key])
        return groups.transform("sum") / (groups.transform("size") + 5)

    for _ in range(3):
        movie_bias = damped_mean(residual - user_bias, "movie_id")
        user_bias = damped_mean(residual - movie_bias, "user_id")
    scores = network.bias_adjusted_scores(ratings, iterations=3).select(
        "movie_id", "score"
    )
    expected = dict(zip(ratings_pdf.movie_id, ratings_pdf.rating.mean() + movie_bias))
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-12)


def test_rare_movie_pairs_are_not_shuffled(spark):
    n_users, movies_per_user = 200, 150
    interactions = spark.range(n_users * movies_per_user).selectExpr(
        f"string(id % {n_users}) user_id", "string(pmod(hash(id), 3000)) movie_id"
    )
    with measured(spark) as metrics:
        assert affinity.similar_movies(interactions).collect()
    assert metrics.shuffled_rows < n_users * movies_per_user**2 / 2 / 5


@pytest.mark.parametrize("kind, piece_size", [("int", 1000), ("bigint", 16)])
def test_blockwise_cooccurrence_counts_match_brute_force(
    frame, monkeypatch, kind, piece_size
):
    monkeypatch.setattr(cooccurrence, "_ITEMS_PER_BLOCK", 900)
    monkeypatch.setattr(cooccurrence, "_PAIRS_AT_ONCE", 50)
    rng = random.Random(1)
    baskets = [{0, 1, *rng.sample(range(-5, 80), rng.randrange(9))} for _ in range(400)]
    baskets += [set(rng.sample(range(-5, 80), 50)) for _ in range(7)]
    rows = [(n, item, -item) for n, basket in enumerate(baskets) for item in basket]
    basket_items = frame(f"basket int, item {kind}, note int", rows + rows[:50])
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_rows_equal(
        cooccurrence.count_cooccurrences(
            basket_items, ["basket"], "item", 5, ["note"], piece_size
        ),
        [(a, b, n, -a, -b) for (a, b), n in counts.items() if n >= 5],
    )


def test_user_weights_are_not_shuffled(spark, ratings):
    assert (
        0
        < shuffled_rows_per_iteration(spark, network.reputation_weighted_means, ratings)
        < 4000
    )


def test_recommender_avoids_shuffling_factors_per_rating_and_seen_items(
    spark, ratings, tmp_path
):
    with measured(spark) as metrics:
        assert recommend_movies(ratings, str(tmp_path / "out")).count() == 4000 * 10
    assert metrics.shuffled_bytes < 130 * N_RATINGS


@pytest.fixture(scope="module")
def movies(spark):
    """Generate movies that each have a long title and eight of twelve genres."""
    genres = "array_join(transform(sequence(id, id + 7), n -> concat('g', n % 12)), '|') genres"
    return materialize(
        spark.range(300).selectExpr(
            "string(id) movie_id", "sha2(string(id), 512) title", genres
        )
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("reelstats.operators.skew._ROWS_PER_TASK", 5000, raising=False)


def capture_profile_task_counts(monkeypatch, module) -> list[int]:
    """Return a list that records the task count each time ``module`` builds its profiles."""
    task_counts = []
    original_fn = module.with_sparse_features

    def record_task_count(*args):
        features_df = original_fn(*args)
        task_counts.append(len(features_df.inputFiles()))
        return features_df

    monkeypatch.setattr(module, "with_sparse_features", record_task_count)
    return task_counts


def test_taste_profiles_are_built_with_bounded_task_size(
    ratings, movies, small_tasks, monkeypatch, tmp_path
):
    task_counts = capture_profile_task_counts(monkeypatch, taste)
    assignments = taste.taste_clusters(ratings, movies, str(tmp_path / "out"))
    assert assignments.where("user_id = 'busy'").first().n_movies == 300
    assert task_counts[0] >= N_RATINGS / 5000


@pytest.fixture(scope="module")
def users(spark):
    columns = "string(id) user_id", "'F' gender", "int(10 + id % 60) age"
    return materialize(spark.range(4000).selectExpr(*columns))


def test_age_features_are_built_with_bounded_task_size(
    ratings, users, movies, small_tasks, monkeypatch, tmp_path
):
    task_counts = capture_profile_task_counts(monkeypatch, age_classifier)
    predictions = age_classifier.predict_age_group(
        ratings, users, movies, str(tmp_path / "out")
    )
    assert predictions.count() == 400
    assert task_counts[0] >= N_RATINGS / 5000


def test_vote_backlog_is_merged_with_few_state_updates(spark, ratings, tmp_path):
    job = OneVoteMeans(spark, str(tmp_path / "job"), N_RATINGS)
    query = job.start(replay_rows(ratings, batches=2), availableNow=True)
    query.awaitTermination()
    n_votes = ratings.select("user_id", "movie_id").distinct().count()
    assert sum(row.n_voters for row in job.read().collect()) == n_votes
    n_updates = sum(
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    )
    assert 0 < n_updates < N_RATINGS / 500


def test_titles_are_not_shuffled_with_each_rating(spark, ratings, users, movies):
    def measure_shuffle_bytes(movies_df) -> int:
        with measured(spark) as metrics:
            materialize(core.enrich_ratings(ratings, users, movies_df))
        return metrics.shuffled_bytes

    truncated_movies = movies.selectExpr(
        "movie_id", "left(title, 1) title", "left(genres, 1) genres"
    )
    assert (
        measure_shuffle_bytes(movies) - measure_shuffle_bytes(truncated_movies)
        < N_RATINGS
    )


def test_duplicates_are_counted_with_bounded_task_size(spark, ratings, small_tasks):
    duplicates = spark.range(60_000).selectExpr(
        "'a'", "'b'", "3d", "timestamp(0)", "int(1 + id % 3)"
    )
    with measured(spark) as metrics:
        (row,) = quality.duplicate_ratings(ratings.union(duplicates)).collect()
    assert (row.n_first, row.n_second) == (20_000, 40_000)
    assert metrics.largest_task < 10_000


def test_only_candidate_days_for_push_attacks_are_scored(spark):
    columns = "'m' movie_id", "date_from_unix_date(int(id)) day"
    baseline_votes = spark.range(1000).selectExpr(
        *columns, "if(id % 100 = 0, 'up', null) direction"
    )
    attack_votes = (
        spark.range(510, 538)
        .where("id < 514 OR id = 537")
        .selectExpr(*columns, "'down'")
    )
    candidate_days = integrity._find_candidate_days(
        baseline_votes.union(attack_votes), min_accounts=5
    )
    assert_rows_equal(
        candidate_days.select("day_number", "direction", "all_pushers", "all_voters"),
        [(day, "down", 5, 1005) for day in range(510, 538)],
    )


def test_unmatched_title_variants_are_not_exploded_per_genre(spark, frame):
    # Each synthetic title is a single 32-letter word; only movies 0 and 1000 share one.
    word = "translate(md5(string(id % 1000)), '0123456789', 'ghjkmnpqrs')"
    movies_df = spark.range(1001).selectExpr(
        "string(id) movie_id",
        f"concat({word}, ' (1999)') title",
        "'a|b|c|d|e|f' genres",
    )
    with measured(spark) as metrics:
        matches = matching.match_duplicate_movies(
            movies_df, frame("ratings", []), True
        ).collect()
    assert sorted(row.movie_id for row in matches) == ["0", "1000"]
    assert metrics.shuffled_rows < 3 * 34 * 1001
