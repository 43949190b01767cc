"""Test column expressions against Python reference implementations and explicit edge cases."""

import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from reelstats.functions import audience, catalogue, dates, numbers, text
from tests.conftest import settings


@pytest.fixture(scope="module")
def evaluate(frame):
    def run(expression, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return run


def assert_evaluates_to(evaluate, expression, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(expression, list(cases), data_type))) == cases


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(",,, \t\x00a é\U0001f3ac", max_size=8), min_size=40, max_size=40)
)
def test_split_and_trim_match_python_reference(evaluate, lines):
    def parse_first_two_fields(line):
        fields = line.split(",")
        while line and fields and not fields[-1]:
            fields.pop()
        return ([field.strip(text.TRIM_CHARS) for field in fields] + [None, None])[:2]

    def expression(line):
        return array(*(text.field_at(text.split_fields(line, ","), n) for n in (0, 1)))

    assert evaluate(expression, lines) == [
        parse_first_two_fields(line) for line in lines
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_finite_decimal_literals(spark, evaluate, ansi):
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x1p2",
        "\uff14",
        "4\n",
        ".",
        "1e",
        None,
    ]
    decimals = {
        "4": 4.0,
        "+4.5": 4.5,
        "-.25": -0.25,
        "3.": 3.0,
        "35e-1": 3.5,
        "04.0": 4.0,
    }
    integers = {"+025": 25, "-2147483648": -(2**31), "2147483648": None, "25.0": None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(
            evaluate, numbers.parse_decimal, decimals | dict.fromkeys(invalid)
        )
        assert_evaluates_to(
            evaluate, numbers.parse_integer, integers | dict.fromkeys(invalid)
        )


def test_half_star_means_are_formatted_with_half_up_rounding(evaluate):
    cases = [
        (half_stars, 2 * n)
        for n in (8, 20, 40, 100, 200)
        for half_stars in range(n, 10 * n + 1)
    ]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in cases
    ]
    formatted = evaluate(
        numbers.two_decimals, [a / b for a, b in cases] + [None], "double"
    )
    assert formatted == [*map(str, expected), None]


def test_nan_and_infinities_are_not_finite(evaluate):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_age_groups_include_their_upper_bound(evaluate):
    groups = {
        -1: "0-18",
        18: "0-18",
        19: "18-35",
        35: "18-35",
        36: "35-50",
        50: "35-50",
        51: "50+",
    }
    assert_evaluates_to(evaluate, audience.age_group, groups | {None: None}, "int")


@pytest.mark.parametrize(
    "bounds, labels", [([1], ["a"]), ([], ["a"]), ([2, 1], ["a", "b", "c"])]
)
def test_rejects_inconsistent_buckets(spark, bounds, labels):
    with pytest.raises(ValueError):
        audience.bucket_label(col("value"), bounds, labels)


def test_genre_entries_keep_duplicates_and_non_trailing_empty_values(evaluate):
    entries = {
        "A| B|A": ["A", "B", "A"],
        "|A||": ["", "A"],
        "A| ": ["A", ""],
        "": [""],
        "||": [],
    }
    assert_evaluates_to(evaluate, catalogue.genre_entries, entries | {None: None})
    assert_evaluates_to(
        evaluate, catalogue.genre_set, {"B| A|B||a": ["A", "B", "a"], "": []}
    )


def test_release_year_must_be_title_suffix(evaluate):
    years = {
        "A (1999) \t": 1999,
        "(1999) A": None,
        "A (99)": None,
        "A 1999": None,
        None: None,
    }
    assert_evaluates_to(evaluate, catalogue.release_year, years)


def test_quoted_fields(evaluate):
    titles = {
        '1, "a, ""b""" ,c': 'a, "b"',
        '1,a"b,': 'a"b',
        '1,"",c': "",
        '1," a ",c,"d"': "a",
    }
    assert_evaluates_to(evaluate, lambda line: text.quoted_field(line, 1), titles)
    malformed = ["1,a", '1,"a,c', '1,"a"b,c', '1,a,c,"d', '1,"a"",c', ""]
    expected_validity = dict.fromkeys([*titles, ",,"], True) | dict.fromkeys(
        malformed, False
    )
    assert_evaluates_to(
        evaluate, lambda line: text.is_quoted_record(line, 3), expected_validity
    )


def test_parses_very_long_quoted_lines_without_truncation(evaluate):
    line = '1,"' + 'x,""' * 50_000 + '",c' + ",d" * 50_000
    assert evaluate(lambda value: text.is_quoted_record(value, 3), [line]) == [True]
    assert evaluate(lambda value: text.quoted_field(value, 1), [line]) == [
        'x,"' * 50_000
    ]


def test_utc_day_ignores_session_time_zone(spark, evaluate):
    days = {
        datetime(2023, 3, 31, 23, 59, 59, 999999, timezone.utc): date(2023, 3, 31),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_evaluates_to(evaluate, dates.utc_day, days, "timestamp")
