"""Tests for the month-partitioned rating archive."""

from datetime import date
from pathlib import Path

import pytest

from reelstats.jobs import queries, sql
from reelstats.jobs.rating_archive import RatingArchive
from reelstats.sources import stored_table
from tests.comparing import assert_matches_sql, assert_rows_equal, to_rows


@pytest.fixture
def archive(spark, awkward, tmp_path) -> RatingArchive:
    archive = RatingArchive(spark, str(tmp_path))
    for shard, ratings in [*awkward.deliveries()] * 2:
        archive.add(ratings.repartition(2), f"shard-{shard}")
    return archive


def list_data_files(archive: RatingArchive) -> set[str]:
    return {
        file.as_uri().replace("%3D", "=") for file in Path(archive.path).rglob("part-*")
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_inventory_matches_sql_with_one_file_per_month(request, spark, tables):
    data_dir = request.getfixturevalue(tables).folder
    inventory = queries.compact_rating_archive(spark, data_dir)
    assert_matches_sql(
        inventory.drop("n_files", "n_bytes"), sql.MONTHLY_ARCHIVE_CONTENTS, data_dir
    )
    assert inventory.filter("n_files <> 1 OR n_bytes <= 0").isEmpty()


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    archive, awkward, frame
):
    archive.compact()
    assert archive.expire() == [] and list_data_files(archive) == set(
        archive.read().inputFiles()
    )
    september_files = archive.read_month(date(2023, 9, 1)).inputFiles()
    late_row = ("u", "m", float("nan"), None, 2)
    archive.add(frame("ratings", [late_row]), "late")
    archive.compact()
    assert archive.read_month(date(2023, 9, 1)).inputFiles() == september_files
    assert len(september_files) == len(archive.read_month(None).inputFiles()) == 1
    assert_rows_equal(archive.read(), [*to_rows(awkward.ratings), late_row])


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    archive = RatingArchive(spark, str(tmp_path), min_file_bytes=100_000)
    columns = [
        "md5(string(id)) user_id",
        "'m' movie_id",
        "4d rating",
        "timestamp(0) ts",
        "1 shard",
    ]
    archive.add(spark.range(50_000, numPartitions=40).selectExpr(*columns), "all")
    archive.compact()
    stats = archive.inventory().first()
    assert (
        stats.n_users == stats.n_first == 50_000
        and 1 < stats.n_files <= stats.n_bytes / 100_000
    )


def test_interrupted_or_lossy_compaction_leaves_archive_unchanged(
    spark, archive, awkward, monkeypatch
):
    def fail_commit(*args):
        raise OSError("stopped")

    active_files = set(archive.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored_table, "touch", fail_commit)
        archive.compact()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            RatingArchive, "_dealt_into_files", lambda _, df, n_files: df.distinct()
        )
        archive.compact()
    assert archive.expire() == [] and set(archive.read().inputFiles()) == active_files

    reopened_archive = RatingArchive(spark, archive.path)
    reopened_archive.compact()
    assert reopened_archive.expire() and active_files <= list_data_files(archive)
    assert_rows_equal(reopened_archive.read(), to_rows(awkward.ratings))
