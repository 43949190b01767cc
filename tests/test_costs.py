"""Tests for the I/O cost of queries and streaming micro-batches with broadcast joins disabled."""

import pytest
from pyspark.sql.functions import col, lit

from reelstats.models.recommender import recommend_movies
from reelstats.plans import affinity, audience, estimates, integrity
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import SCHEMAS
from reelstats.streaming.ingest import UserUpserts
from reelstats.streaming.means import OneVoteMeans, SegmentMeans
from reelstats.streaming.sources import read_parquet_stream
from reelstats.streaming.windows import RatingSessions, TrendingMovies
from tests.conftest import settings
from tests.measuring import measured

HISTORY_ROWS = 200_000

SCAN_BUDGETS = {
    "recommendations": (lambda ratings, users, out: recommend_movies(ratings, out), 3),
    "rings": (
        lambda ratings, users, out: integrity.detect_rating_rings(ratings, users),
        1,
    ),
    "ring accounts": (lambda ratings, users, out: integrity.ring_accounts(ratings), 1),
    "segment picks": (
        lambda ratings, users, out: affinity.unseen_segment_picks(ratings, users),
        2,
    ),
    "busiest ids": (
        lambda ratings, users, out: estimates.approx_busiest_ids(ratings),
        2,
    ),
}


@pytest.mark.parametrize("name", SCAN_BUDGETS)
def test_ratings_scans_stay_within_budget(spark, awkward, no_broadcast, tmp_path, name):
    query, max_scans = SCAN_BUDGETS[name]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ratings = awkward.ratings.mapInArrow(count_rows, awkward.ratings.schema)
    query(ratings, awkward.users, str(tmp_path / "out")).collect()
    assert 0 < rows_read.value <= max_scans * awkward.ratings.count()


@pytest.fixture(scope="module")
def history(spark):
    """Return 1,000 days of rows with unique IDs, usable as ratings, users or user changes."""
    return materialize(
        spark.range(HISTORY_ROWS).selectExpr(
            *(
                "string(id) user_id",
                "string(id) movie_id",
                "3d rating",
                "1 shard",
                "id change_id",
            ),
            *(
                "timestamp(id * 432) ts",
                "ts changed_at",
                "'upsert' op",
                "'F' gender",
                "30 age",
            ),
        )
    )


@pytest.mark.parametrize(
    "job_type, source, needs_users",
    [
        (OneVoteMeans, "ratings", False),
        (SegmentMeans, "ratings", True),
        (TrendingMovies, "ratings", False),
        (RatingSessions, "ratings", False),
        (UserUpserts, "user_changes", True),
    ],
)
def test_small_batch_reads_and_writes_state_incrementally(
    spark, history, no_broadcast, tmp_path, job_type, source, needs_users
):
    extra_args = (
        [history] if needs_users else [HISTORY_ROWS // 10] * (job_type is OneVoteMeans)
    )
    job = job_type(spark, str(tmp_path / "job"), *extra_args)
    input_dir = str(tmp_path / "inbox")
    history.write.parquet(input_dir)
    stream = read_parquet_stream(spark, input_dir, SCHEMAS[source])
    job.catch_up(stream)
    updated_columns = {"rating": lit(4.0), "change_id": col("change_id") + HISTORY_ROWS}
    batch_df = history.filter(col("change_id").between(100_000, 100_002)).withColumns(
        updated_columns
    )
    batch_df.write.mode("append").parquet(input_dir)
    with measured(spark) as io_metrics:
        job.catch_up(stream)
    assert 0 < io_metrics.rows < HISTORY_ROWS / 4
    change_dirs = [str(path) for path in tmp_path.glob("job/*/*-changes-*")]
    assert 0 < spark.read.parquet(max(change_dirs)).count() < 100


def test_median_of_skewed_movie_is_distributed_across_tasks(spark, no_broadcast):
    ratings = spark.range(1_000_000).selectExpr(
        "'hot' movie_id", "pow(id, 3) / 1e18 rating"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), measured(spark) as io_metrics:
        (movie,) = audience.movie_rating_distribution(ratings).collect()
    assert movie.median_rating == pytest.approx(
        (499_999**3 + 500_000**3) / 2e18, rel=1e-14
    )
    assert io_metrics.largest_task < 500_000
