"""Tests for streaming job recovery and late-arriving data."""

import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelstats import cli
from reelstats.catalog import STREAMS
from reelstats.definitions import SQL
from reelstats.sources import stored_table
from reelstats.sources.tables import SCHEMAS
from reelstats.streaming.ingest import LoadRatings
from reelstats.streaming.means import GenreDaily, MovieStats, OneVoteMeans
from reelstats.streaming.sources import (
    replay_lines,
    replay_rows,
    read_parquet_stream,
    read_text_stream,
)
from reelstats.streaming.windows import RatingSessions
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("name", STREAMS)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, name
):
    job_class, source, static_tables = STREAMS[name]
    reference_sql = SQL["stream_" + name.replace("-", "_")]
    staging_dir = tmp_path / "backlog"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    source_df = awkward.read(source).repartition(3)
    if source == "rating_lines":
        source_df.select("line").write.text(str(staging_dir))
        stream = read_text_stream(spark, str(input_dir), files_per_batch=1)
    else:
        source_df.write.parquet(str(staging_dir))
        stream = read_parquet_stream(
            spark, str(input_dir), SCHEMAS[source], files_per_batch=1
        )
    *initial_files, last_file = staging_dir.glob("part-*")

    def run_job():
        return job_class(
            spark, str(tmp_path / "job"), *map(awkward.read, static_tables)
        ).catch_up(stream)

    commit = stored_table.touch
    failure_points = ["after", "before"]

    def commit_or_fail(session, path):
        failure_point = (
            failure_points.pop()
            if failure_points and path.endswith("batch-1")
            else None
        )
        if failure_point != "before":
            commit(session, path)
        if failure_point:
            raise OSError(f"stopped {failure_point} the commit")

    monkeypatch.setattr(stored_table, "touch", commit_or_fail)
    for file in initial_files:
        shutil.copy(file, input_dir)
    for failure_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match=f"stopped {failure_point}"):
            run_job()
    shutil.copy(last_file, input_dir)
    assert_matches_sql(run_job(), reference_sql, awkward.folder)


def test_replay_runs_multiple_batches_and_preserves_session_conf(
    spark, awkward, tmp_path
):
    original_conf = spark.conf.getAll
    job = MovieStats(spark, str(tmp_path), awkward.movies)
    job.catch_up(replay_rows(awkward.ratings))
    assert job.table.labels() == ["batch-0", "batch-1", "batch-2"]
    assert spark.conf.getAll == original_conf


def test_replay_preserves_leading_byte_order_mark(spark, frame, tmp_path):
    lines = frame("rating_lines", [("\ufeff1,2,3",)] * 7)
    loaded_df = LoadRatings(spark, str(tmp_path)).catch_up(
        replay_lines(lines.coalesce(1))
    )
    assert_rows_equal(loaded_df, [("\ufeff1", "2", 3.0, None)] * 7)


def test_stream_command_processes_input_exactly_once(spark, awkward, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    awkward.ratings.write.parquet(input_dir)
    command = ["stream", "genre-daily", input_dir, job_dir]
    assert cli.main(command) == 1
    assert [cli.main([*command, "--tables", awkward.folder]) for _ in range(2)] == [
        0,
        0,
    ]
    result_df = GenreDaily(spark, job_dir, awkward.movies).read()
    assert_matches_sql(result_df, SQL["stream_genre_daily"], awkward.folder)


def test_streaming_load_ingests_new_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()
    job = LoadRatings(spark, str(tmp_path / "job"))
    query = job.start(read_text_stream(spark, str(input_dir)))
    try:
        for name in ("a.txt", "b.txt"):
            # Synthetic lines: one valid, one with too few fields, one with a non-numeric rating.
            (tmp_path / name).write_text("1,2,4.5\n1,2\n1,2,many\n")
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [("1", "2", 4.5, None)] * 2)
    assert_rows_equal(
        job.quarantine.read(), [("a.txt", "1,2,many"), ("b.txt", "1,2,many")]
    )


def test_late_ratings_merge_and_extend_sessions(spark, frame, tmp_path):
    def timestamp_at(minutes):
        return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)

    job = RatingSessions(spark, str(tmp_path))
    for minutes, sessions in [
        ([0, 60, 90.001], [(0, 0, 1), (60, 60, 1), (90.001, 90.001, 1)]),
        ([30], [(0, 60, 3), (90.001, 90.001, 1)]),
        ([-30, 0], [(-30, 60, 5), (90.001, 90.001, 1)]),
        ([61], [(-30, 90.001, 7)]),
        ([120], [(-30, 120, 8)]),
    ]:
        job.store(
            frame("ratings", [("u", None, 3.0, timestamp_at(m)) for m in minutes]),
            str(minutes),
        )
        assert_rows_equal(
            job.read(),
            [
                ("u", timestamp_at(start), timestamp_at(end), n, 3.0)
                for start, end, n in sessions
            ],
        )


def test_superseded_vote_does_not_affect_mean(spark, frame, tmp_path):
    newer_vote = ("a", "m", 2.0, datetime(2023, 1, 1, tzinfo=timezone.utc))
    for expected_votes, rows in (
        (10**3, [("a", "m", 1e300), ("b", "m", 1.0)]),
        (10**9, [newer_vote]),
    ):
        frame("ratings", rows).write.mode("append").parquet(
            input_dir := str(tmp_path / "inbox")
        )
        job = OneVoteMeans(spark, str(tmp_path / "job"), expected_votes)
        job.catch_up(read_parquet_stream(spark, input_dir, SCHEMAS["ratings"]))
    assert_rows_equal(job.read(), [("m", 2, 1.5)])
