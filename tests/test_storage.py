"""Tests for scratch storage, stored tables and table maintenance jobs."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelstats.jobs import maintenance, sql
from reelstats.sources import scratch, stored_table
from reelstats.sources.stored_table import DELETED, AppendTable, KeyedTable
from tests.comparing import assert_matches_sql, assert_rows_equal, to_rows
from tests.conftest import settings

SCHEMA = "key string, value int"
CHANGES_SCHEMA = f"{SCHEMA}, {DELETED} boolean"


def timestamp_on_day(day: int) -> datetime:
    return datetime(2023, 1, day, tzinfo=timezone.utc)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("key",), compact_after=3)


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("not ours")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
    scratch.release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


def test_missing_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_shared_folder(make_fake_session("local[2]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(make_fake_session(master))


def test_append_is_idempotent(spark, frame, tmp_path):
    writer, reader = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for label in ("a/b_c", "d", "a/b_c"):
        writer.append(frame(SCHEMA, [(label, 1)]), label)
        assert label in reader.labels()
    assert reader.labels() == ["a/b_c", "d"]
    assert_rows_equal(reader.read(), [("a/b_c", 1), ("d", 1)])


def test_read_during_commit_does_not_duplicate_rows(
    spark, frame, tmp_path, monkeypatch
):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    original_touch = stored_table.touch
    monkeypatch.setattr(
        stored_table,
        "touch",
        lambda *args: (original_touch(*args), append_table.labels()),
    )
    append_table.append(frame(SCHEMA, [("a", 1)]), "a")
    assert_rows_equal(append_table.read(), [("a", 1)])


def test_appends_are_compacted_in_tiers(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_FAN_IN", 2)
    rows = [(str(n), n) for n in range(7)]
    for row in rows:
        AppendTable(spark, str(tmp_path), SCHEMA).append(frame(SCHEMA, [row]), row[0])
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(append_table.read(), rows)
    assert len({Path(file).parent for file in append_table.read().inputFiles()}) == 3
    assert (
        append_table.labels() == [key for key, _ in rows]
        and len(append_table.superseded()) == 8
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "5k", "-1"])
def test_compaction_preserves_upserts_and_deletes(spark, table, frame, broadcast_limit):
    expected = {}
    batches = [
        [(f"k{n}", n, False) for n in range(5000)] + [("never", 0, True)],
        [("k1", None, False), ("k2", 0, True), ("k4", 0, True), ("new", 1, False)],
        [("k2", 22, False), ("new", 0, True)],
        [("k3", 33, False)],
        [("k3", 0, True), ("new", 2, False)],
        [(f"k{n}", -n, n % 2 == 0) for n in range(10, 5000)],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch_id, batch in enumerate(batches):
            table.upsert(frame(CHANGES_SCHEMA, batch), f"step-{batch_id}")
            expected |= {key: value for key, value, _ in batch}
            for key in (key for key, _, is_deleted in batch if is_deleted):
                del expected[key]
            assert_rows_equal(table.read(), expected.items())
        summed_df = table.added_to_stored(
            frame(SCHEMA, [("k2", 1), ("k3", 1)]), "value"
        )
        assert_rows_equal(summed_df.drop("stored"), [("k2", 23), ("k3", 1)])
    superseded_dirs = table.superseded()
    commit_types = [Path(path).name.split("-")[1] for path in superseded_dirs]
    assert commit_types == ["rows", *["changes"] * 3, "merged", *["changes"] * 2]
    assert not any(
        path in file for path in superseded_dirs for file in table.read().inputFiles()
    )


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(
    table, frame, monkeypatch
):
    def fail_commit(*args):
        raise OSError("stopped")

    table.upsert(frame(SCHEMA, [("a", 1)]), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored_table, "touch", fail_commit)
        table.upsert(frame(SCHEMA, [("a", 2), ("b", 2)]), "second")
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(frame(SCHEMA, [("a", 3)]), "second")
    assert_rows_equal(table.read(), [("a", 3)])


def test_latest_ratings_merge_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    latest = maintenance.LatestRatings(spark, str(tmp_path))
    (_, first_batch), (_, second_batch) = awkward.deliveries()
    for ratings, label in ((second_batch, "2"), (first_batch, "1"), (first_batch, "1")):
        latest.merge(ratings, label)
    is_invalid = (
        "user_id IS NULL OR movie_id IS NULL OR NOT coalesce(abs(rating) < 99, false)"
    )
    assert (
        latest.quarantine.read().count()
        == awkward.ratings.filter(is_invalid).count()
        > 0
    )
    latest.merge(second_batch, "2 resent")
    assert_matches_sql(latest.read(), sql.UPSERT_LATEST_RATINGS, awkward.folder)


def test_movie_totals_ignore_duplicate_batches(spark, awkward, tmp_path):
    for shard, ratings in [*awkward.deliveries()] * 2:
        maintenance.MovieTotals(spark, str(tmp_path)).add(ratings, shard)
    totals = maintenance.MovieTotals(spark, str(tmp_path))
    assert totals.table.labels() == ["shard-1", "shard-2"]
    assert_matches_sql(totals.read(), sql.REFRESH_MOVIE_TOTALS, awkward.folder)


def test_late_upsert_does_not_restore_deleted_row(spark, frame, tmp_path):
    movies = maintenance.Dimension.movies(spark, str(tmp_path))
    movies.start_from(frame("movies", [("1", "Kept", "A"), ("2", "Gone", "B")]))
    movies.merge(
        frame("movie_changes", [(1, "2", "delete", None, None, timestamp_on_day(9))]),
        "first",
    )
    movies.merge(
        frame("movie_changes", [(2, "2", "upsert", "Late", None, timestamp_on_day(8))]),
        "second",
    )
    assert_rows_equal(movies.read(), [("1", "Kept", "A", None)])


def test_erasure_leaves_all_other_rows_unchanged(spark, frame, tmp_path):
    retained = [
        (None, "m", 1.0, None, 1),
        ("back", None, None, timestamp_on_day(1), 2),
        ("back", "m", 2.0, None, 2),
    ]
    erased = [
        ("closed", "m", 6.0, timestamp_on_day(20), 1),
        ("closed", None, None, None, 1),
    ]
    changes = [
        (1, "closed", "upsert", "M", 1, timestamp_on_day(2)),
        (2, "closed", "delete", None, None, timestamp_on_day(2)),
        (4, "back", "delete", None, None, timestamp_on_day(2)),
        (3, "back", "upsert", None, None, timestamp_on_day(3)),
    ]
    ratings = frame("ratings", retained * 2 + erased)
    out = Path(tmp_path, "out")
    changes_df = frame("user_changes", changes)
    for _ in range(2):
        impact_df, _ = maintenance.erase_closed_accounts(ratings, changes_df, str(out))
        assert_rows_equal(spark.read.parquet(str(out / "ratings")), retained * 2)
    assert to_rows(impact_df) == [("m", 1, 4, 2.4, 1.5)]


@pytest.mark.parametrize("killed", [False, True])
def test_in_place_erasure_returns_paths_to_expire(spark, frame, tmp_path, killed):
    store_dir = tmp_path / "store"
    ratings_path = str(store_dir / "ratings")
    frame("ratings", [("closed", "m", 1.0), ("open", "m", 3.0)]).write.parquet(
        ratings_path
    )
    changes_df = frame(
        "user_changes", [(1, "closed", "delete", None, None, timestamp_on_day(2))]
    )
    impact_df, (backup_dir,) = maintenance.erase_in_place(changes_df, str(store_dir))
    assert_rows_equal(impact_df, [("m", 1, 1, 2.0, 3.0)])
    if killed:
        # Simulate a process killed between the two renames.
        store_dir.rename(tmp_path / f"_pending-{Path(backup_dir).name}")
        assert (
            backup_dir
            in maintenance.erase_in_place(changes_df, str(store_dir)).to_expire
        )
    assert_rows_equal(
        spark.read.parquet(ratings_path), [("open", "m", 3.0, None, None)]
    )
    assert (
        spark.read.parquet(f"{backup_dir}/ratings").filter("user_id = 'closed'").count()
        == 1
    )
