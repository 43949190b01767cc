"""Test detection of copycat accounts, rating rings and duplicate movies. All test data is synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from reelstats.plans import integrity, matching
from reelstats.sql_parts import RATING_EDGES
from tests.comparing import assert_rows_equal, to_rows, run_sql


def timestamp_on_day(day_offset: int) -> datetime:
    return datetime(2023, 1, 1, 12, tzinfo=timezone.utc) + timedelta(days=day_offset)


def test_copycat_detection_has_no_false_positives_and_high_recall(sample):
    sql = f"""
        WITH sized AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {RATING_EDGES} QUALIFY n >= 10)
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sized a JOIN sized b USING (movie_id) WHERE a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.8"""
    expected = set(to_rows(run_sql(sql, sample.folder)))
    actual = to_rows(integrity.approx_copycat_accounts(sample.ratings))
    assert (
        set(actual) <= expected
        and len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0
    )


def test_pairs_all_identical_accounts_and_skips_low_activity_users(frame):
    clones = ["", *(f"clone{n}" for n in range(39))]
    rows = [(user, f"m{n}") for user in [*clones, None] for n in range(10)]
    rows += [(user, f"s{n}") for user in ("short1", "short2") for n in range(9)] * 2
    rows += [(f"fan{n}", "m0") for n in range(20_000)] * 10
    actual = integrity.approx_copycat_accounts(frame("ratings", rows))
    assert_rows_equal(
        actual, [(a, b, 10, 1.0) for a, b in combinations(sorted(clones), 2)]
    )


@pytest.mark.parametrize("length", [1, 6, 10])
def test_lsh_band_count_bounds_false_negative_rate(length):
    assert (1 - 0.8**length) ** integrity.compute_band_count(0.8, 0.01, length) <= 0.01


def test_duplicate_ratings_do_not_affect_copycat_pairs(sample):
    duplicated = sample.ratings.selectExpr("*", "explode(sequence(1, 190))")
    expected, actual = (
        integrity.approx_copycat_accounts(df) for df in (sample.ratings, duplicated)
    )
    assert_rows_equal(actual, to_rows(expected))


@pytest.fixture(scope="module")
def pushed_ratings(frame):
    """Return baseline ratings plus two rating rings and two benign spikes.

    One ring downvotes two movies and the other upvotes a third.
    """
    rng = random.Random(3)
    stars = [1.0, 2.5, 3.0, 3.0, 3.5, 3.5, 4.0, 4.0, 4.5, 5.0]
    rows = [
        (f"u{n}", m, stars[n % 10], timestamp_on_day(n))
        for n in range(100)
        for m in "abcde"
    ]
    rows += [
        (f"foe{n}", m, 0.5, timestamp_on_day(d))
        for n in range(20)
        for m, d in (("a", 150), ("b", 160))
    ]
    rows += [(f"fan{n}", "c", 5.0, timestamp_on_day(170)) for n in range(12)]
    rows += [
        (f"rush{n}", "d", rng.choice(stars), timestamp_on_day(180)) for n in range(200)
    ]
    rows += [("keen", "e", 5.0, timestamp_on_day(190))] * 50 + [
        (None, "e", 0.5, timestamp_on_day(191))
    ] * 50
    return frame("ratings", [*rows, ("foe1", "a", 1.5, None)])


def test_detects_rings_and_recomputes_means_without_them(frame, pushed_ratings):
    users = frame("users", [(f"foe{n}",) for n in range(15)] * 2)
    rings = integrity.detect_rating_rings(pushed_ratings, users)
    columns = [
        "movie_id",
        "ring",
        "n_accounts",
        "n_unlisted",
        "n_removed",
        "avg_without_rings",
    ]
    expected = [
        ("a", "2023-05-31/down/a", 20, 5, 21, 3.4),
        ("b", "2023-05-31/down/a", 20, 5, 20, 3.4),
        ("c", "2023-06-20/up/c", 12, 12, 12, 3.4),
    ]
    assert_rows_equal(rings.select(*columns), expected)


def test_ring_accounts_match_injected_accounts(pushed_ratings):
    accounts = integrity.ring_accounts(pushed_ratings).select("user_id", "n_pushes")
    assert_rows_equal(
        accounts,
        [(f"foe{n}", 2) for n in range(20)] + [(f"fan{n}", 1) for n in range(12)],
    )


def test_persistent_rings_exclude_single_movie_rings(pushed_ratings):
    accounts = integrity.find_persistent_rings(pushed_ratings, min_movies=2)
    expected = [(f"foe{n}", 2, 20) for n in range(20)]
    assert_rows_equal(accounts.select("user_id", "n_movies", "ring_size"), expected)


def test_detects_rings_with_slow_or_moderate_ratings(frame):
    stars = [1.0, 2.5, 3.0, 3.0, 3.5, 3.5, 4.0, 4.0, 4.5, 5.0]
    rows = []
    for ring, rating, per_day in (
        ("plain", 0.5, 40),
        ("slow", 0.5, 4),
        ("mild", 1.5, 40),
    ):
        for movie in (f"{ring}-{n}" for n in range(3)):
            rows += [
                (f"u{n}", movie, stars[n % 10], timestamp_on_day(n)) for n in range(300)
            ]
            rows += [
                (f"{ring}{n}", movie, rating, timestamp_on_day(151 + n // per_day))
                for n in range(40)
            ]
    accounts_by_ring = defaultdict(set)
    for row in (
        integrity.ring_accounts(frame("ratings", rows)).filter("n_pushes = 3").collect()
    ):
        accounts_by_ring[row.ring.split("/")[2].removesuffix("-0")].add(row.user_id)
    assert sorted(accounts_by_ring) == ["mild", "plain", "slow"]
    for ring, detected in accounts_by_ring.items():
        assert {f"{ring}{n}" for n in range(40)} <= detected and len(detected) <= 42


def test_matches_title_variants_but_not_sequels_or_remakes(frame):
    expected_groups = [
        [
            *("The Quiet Harbour (1999)", " quiet harbour, THE (1999)"),
            *("Quiet Harbour", "Quiet Harbor (1999)"),
        ],
        ["Café Nørd (2001)", "Café Nord (2001)", "Cafe Nord: Director's Cut (2001)"],
        ["Salt & Stone (2005)", "Salt and Stone (2005)", "Salt and Sotne (2005)"],
        ["ハナ (2010)", "ハナ! (2010)"],
    ]
    unmatched_titles = [
        *("The Quiet Harbour 2 (1999)", "The Quiet Harbour 3 (1999)", "バナ (2010)"),
        *(
            "Lantern (1950)",
            "Lantern (2020)",
            "Lantern",
            "Saga XVIII (1980)",
            "Saga XXVIII (1980)",
        ),
        *("Cat (2000)", "Car (2000)", "", "", "(2000)", "(2000)", None, None),
    ]
    titles = [title for group in expected_groups for title in group] + unmatched_titles
    movies = [(str(n), title, "Saga") for n, title in enumerate(titles)]
    movies += [
        ("other genre", "Salt and Store (2005)", "Farce"),
        (None, titles[0]),
        movies[-7],
    ]
    rating_rows = [("u", "1", 4.0), ("v", "1", 5.0), ("u", "0", 3.0), ("u", "2", None)]
    ratings = frame("ratings", rating_rows)
    matches = matching.match_duplicate_movies(
        frame("movies", movies), ratings
    ).collect()

    groups = defaultdict(list)
    for match in sorted(matches, key=lambda match: int(match.movie_id)):
        key = (
            match.canonical_id,
            match.n_entries,
            match.pooled_ratings,
            match.pooled_avg,
        )
        groups[key].append(match.title)
    assert list(groups.values()) == expected_groups
    assert list(groups)[:2] == [("1", 4, 3, 4.0), ("4", 3, 0, None)]


def test_same_title_movies_match_only_when_genres_overlap(frame):
    movies = [
        (1, "Harbour (1999)", "Saga|Noir"),
        (2**40, "The Harbor (1999)", "noir"),
        (3, "Harbour", "Farce|Saga"),
        (4, "Harbour (1999)", "Heist"),
        (5, "Harbour (1999)", None),
    ]
    ratings = frame("forum_ratings", [(7, 3, 4.0), (7, 4, 1.0)])
    actual = matching.match_duplicate_movies(
        frame("forum_movies", movies), ratings, True
    )
    assert_rows_equal(
        actual.select("movie_id", "canonical_id"), [(1, 3), (2**40, 3), (3, 3)]
    )


def duplicate_groups(
    frame, movies: list[tuple], split_by_genre: bool
) -> list[list[int]]:
    tables = frame("forum_movies", movies), frame("forum_ratings", [])
    groups = defaultdict(list)
    for match in matching.match_duplicate_movies(*tables, split_by_genre).collect():
        groups[match.canonical_id].append(match.movie_id)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("part_namesakes", [False, True])
def test_typo_without_year_matches_but_does_not_merge_remakes(frame, part_namesakes):
    # The misspelled titles are intentional test data.
    movies = [
        *(
            (1, "Harbour (1999)", "Saga"),
            (2, "Harbuor", "Saga|Noir"),
            (3, "Harbuors", "Noir"),
        ),
        (4, "Harbuor", "Farce"),
        *((5, "Lantern (1950)", "Saga"), (6, "Lantern (2020)", "Noir")),
        *((7, "Lanterrn", "Saga|Noir"), (8, "Lantern", "Saga|Noir")),
        *(
            (9, "Meadow (1980)", "Saga"),
            (10, "Meadows (2001)", "Saga"),
            (11, "Meadow", "Saga"),
        ),
        *((12, "Thistle", "Saga"), (13, "Thistel", "Saga")),
    ]
    harbour_ids = [1, 2, 3] if part_namesakes else [1, 2, 3, 4]
    assert duplicate_groups(frame, movies, part_namesakes) == [
        harbour_ids,
        [7, 8],
        [9, 11],
        [12, 13],
    ]


@pytest.mark.parametrize("part_namesakes", [False, True])
def test_movie_without_genres_matches_only_an_unambiguous_group(frame, part_namesakes):
    # The misspelled titles are intentional test data.
    movies = [
        *(
            (1, "Harbour (1999)", "Saga"),
            (2, "Harbour (1999)", None),
            (3, "Harbuor (1999)", "|"),
        ),
        *((4, "Harbor", ""), (5, "Thistle (1970)", None), (6, "Thistle (1970)", "")),
        (7, "Thistle (2010)", None),
        *(
            (8, "Stone (2005)", "Saga"),
            (9, "Store (2005)", "Noir"),
            (10, "Stove (2005)", None),
        ),
    ]
    assert duplicate_groups(frame, movies, part_namesakes) == [[1, 2, 3, 4], [5, 6]]
