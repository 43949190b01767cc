"""Check means of ratings with no exact floating-point representation against rational arithmetic."""

import math
import random
from datetime import datetime, timezone
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count

from reelstats.functions.exact import (
    sum_totals,
    to_exact_total,
    exact_mean,
    mean_in_cents,
)
from reelstats.jobs.reports import REPORTS, run_reports
from reelstats.plans.trends import rating_bursts
from tests.comparing import assert_rows_equal
from tests.conftest import settings


def build_reports(
    spark, folder: Path, ratings: list[tuple[str, str]]
) -> dict[str, str]:
    """Return the text of all four reports for the given (movie, rating) pairs from one male user."""
    lines = [f"u,{movie},{rating}" for movie, rating in ratings]
    files = {
        "movies.txt": [
            f"{movie},Title {movie},Genre {movie}" for movie in dict(ratings)
        ],
        "users.txt": ["u,M,30"],
        "ratings_1.txt": lines[::2],
        "ratings_2.txt": lines[1::2],
    }
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_text("\n".join(content))
    report_paths = run_reports(spark, list(REPORTS), str(folder), str(folder / "out"))
    return {name: Path(path).read_text() for name, path in report_paths.items()}


def test_means_match_nearest_double_and_round_half_up(frame):
    rng = random.Random(0)
    groups = [
        [str(rng.randint(-9, 50) / 10) for _ in range(rng.randint(1, 8))]
        for _ in range(500)
    ]
    groups += [
        ["3.22499999999999999"],
        ["+.5", "4.", "35e-1", "0", "1e-999999"],
        ["999999.995"],
    ]
    rows = [(n, text) for n, texts in enumerate(groups) for text in texts]
    total = sum_totals(to_exact_total(col("text").cast("double"), col("text")))
    mean_exprs = (mean_fn(total, count("*")) for mean_fn in (exact_mean, mean_in_cents))
    for n, mean, rounded in (
        frame("n int, text string", rows).groupBy("n").agg(*mean_exprs).collect()
    ):
        exact = sum(Fraction(text) for text in groups[n] if float(text)) / len(
            groups[n]
        )
        assert mean == float(exact)
        assert rounded == math.copysign(
            math.floor(100 * abs(exact) + Fraction(1, 2)) / 100, exact
        )


def test_reports_round_half_up_and_include_very_large_ratings(spark, tmp_path):
    ratings = [("a", text) for text in ("3.0", "3.1", "3.3", "3.5")] + [
        ("b", "1e300"),
        ("b", "2"),
    ]
    for text in build_reports(spark, tmp_path, ratings).values():
        first, second = text.splitlines()
        assert " 3.23" in first and f" 5{'0' * 299}.00" in second


def test_reports_ignore_order_and_partitioning_and_break_ties_by_smallest_id(
    spark, tmp_path
):
    rng = random.Random(1)
    ratings = [(f"m{n % 60}", str(rng.randint(5, 40) / 10)) for n in range(480)]
    ratings += [("1", "4.44")] * 7 + [
        (m, r) for m in "023" for r in "4.9 4.7 4.3 4.1 4.2".split()
    ]
    first_run = build_reports(spark, tmp_path / "first", ratings)
    footer = "Title 0 is the highest rated movie with an average rating of 4.44 among"
    assert footer in first_run["movie"]
    rng.shuffle(ratings)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert build_reports(spark, tmp_path / "second", ratings) == first_run


@pytest.mark.parametrize("partitions", [1, 7])
def test_burst_threshold_is_inclusive_at_exactly_one_star(frame, partitions):
    baseline_ts, burst_ts = (
        datetime(2023, month, 1, tzinfo=timezone.utc) for month in (1, 6)
    )
    bursts = [
        (2.2, 3.2),
        (2.4, 3.4),
        (2.9, 3.9),
        (3.1, 4.1),
        (3.9, 2.9),
        (-0.3, 0.7),
        (2.0, 1e300),
    ]
    non_bursts = [
        (2.2, math.nextafter(3.2, 0)),
        (3.9, math.nextafter(2.9, 9)),
        (1e300, 1e300),
    ]
    cases = {str(pair): ([pair[0]] * 5, [pair[1]] * 10) for pair in bursts + non_bursts}
    cases["thirds"] = [2.0, 2.0, 2.1] * 2, [3.0, 3.0, 3.1] * 4
    rows = [
        (None, movie, rating, ts)
        for movie, ratings_by_day in cases.items()
        for ts, day_ratings in zip((baseline_ts, burst_ts), ratings_by_day)
        for rating in day_ratings
    ]
    actual = rating_bursts(frame("ratings", rows).repartition(partitions))
    assert_rows_equal(actual.select("movie_id"), zip([*map(str, bursts), "thirds"]))
