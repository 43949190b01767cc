"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reelstats.catalog import QUERIES
from reelstats.plans import estimates
from reelstats.sql_parts import (
    DAY,
    FINITE_RATINGS,
    GENRES,
    RATING_EDGES,
    RATINGS_WITH_USER,
)
from tests.comparing import to_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def result(name, tables):
    return to_rows(QUERIES[name](tables.spark, tables.folder))


def query_exact_rows(sql, tables):
    return to_rows(run_sql(sql, tables.folder))


def test_genre_audience(tables):
    sql = f"""
        SELECT genre, coalesce(period, 'ALL'), count(DISTINCT user_id)
        FROM (SELECT *, strftime({DAY}, '%Y-%m') AS period FROM ratings)
        JOIN {GENRES} USING (movie_id)
        WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY genre, ROLLUP (period)"""
    actual = sorted(result("approx_genre_audience", tables))
    expected = sorted(query_exact_rows(sql, tables))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (*_, estimate), (*_, exact) in zip(actual, expected):
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_audience_overlap(tables):
    sql = f"SELECT genre, list(user_id) FROM {RATING_EDGES} JOIN {GENRES} USING (movie_id) GROUP BY genre"
    raters = {genre: set(users) for genre, users in query_exact_rows(sql, tables)}
    actual = sorted(result("approx_audience_overlap", tables))
    assert [row[:2] for row in actual] == list(combinations(sorted(raters), 2))
    for a, b, n_union, n_overlap in actual:
        tolerance = max(0.05 * len(raters[a] | raters[b]), 2)
        assert abs(n_union - len(raters[a] | raters[b])) <= tolerance
        assert (
            abs(n_overlap - len(raters[a] & raters[b])) <= tolerance
            and 0 <= n_overlap <= n_union
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, frame):
    def make_ratings(movie, start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS user_id",
            f"'{movie}' AS movie_id",
            "timestamp_seconds(0) AS ts",
        )

    ratings = make_ratings("1", 0, 300_000).union(make_ratings("2", 200_000, 400_000))
    movies = frame("movies", [("1", "", "A"), ("2", "", "B")])
    overlap = estimates.approx_audience_overlap(ratings, movies).first()
    assert overlap.approx_either == pytest.approx(400_000, rel=0.03)
    assert overlap.approx_both == pytest.approx(100_000, rel=0.05)
    sketches = estimates.monthly_audience_sketches(ratings, movies)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    sizes = sorted(
        row.approx_users
        for row in estimates.estimate_genre_audience(sketches).collect()
    )
    assert sizes == pytest.approx([200_000, 200_000, 300_000, 300_000], rel=0.03)


def test_heavy_hitter_ids(tables):
    expected = []
    for kind in ("movie", "user"):
        counts = Counter(
            query_exact_rows(
                f"SELECT {kind}_id AS id FROM ratings WHERE id IS NOT NULL", tables
            )
        )
        expected += [
            (kind, *key, n) for key, n in counts.items() if 200 * n >= counts.total()
        ]
    assert sorted(result("approx_busiest_ids", tables)) == sorted(expected)


def test_activity_quantiles(tables):
    queries = {
        "ratings_per_movie": f"SELECT count(*) FROM {FINITE_RATINGS} GROUP BY movie_id",
        "movie_mean": f"SELECT avg(rating) FROM {FINITE_RATINGS} GROUP BY movie_id",
        "ratings_per_user": f"SELECT count(*) FROM {RATINGS_WITH_USER} GROUP BY user_id",
    }
    values = {
        name: sorted(v for (v,) in query_exact_rows(sql, tables))
        for name, sql in queries.items()
    }
    actual = result("approx_activity_quantiles", tables)
    assert len(actual) == len({row[:2] for row in actual}) == 18
    for measure, percentile, value in actual:
        n = len(values[measure])
        quantile = percentile / 100
        assert value in values[measure]
        assert bisect_left(values[measure], value) <= (quantile + 0.005) * n + 1
        assert bisect_right(values[measure], value) >= (quantile - 0.005) * n - 1


def test_genre_preview(tables):
    sql = f"""
        SELECT genre, count(*), avg(rating), stddev_samp(rating)
        FROM {FINITE_RATINGS} JOIN {GENRES} USING (movie_id) GROUP BY genre HAVING count(*) >= 1000"""
    actual = {genre: stats for genre, *stats in result("sampled_genre_preview", tables)}
    large_genres = query_exact_rows(sql, tables)
    assert large_genres
    for genre, n, mean, stddev in large_genres:
        n_sampled, approx_ratings, approx_avg = actual[genre]
        assert (
            abs(n_sampled - n / 10) <= 1.5 * n**0.5 and approx_ratings == 10 * n_sampled
        )
        assert abs(approx_avg - mean) <= 5 * stddev / n_sampled**0.5
