"""Shared SQL fragments for the reference queries.

Most queries have a reference implementation in DuckDB SQL, in the adjacent ``sql`` module. It
defines the expected result without regard to scalability, and the tests compare the two.
"""


def trimmed(expr: str) -> str:
    """Return SQL that trims spaces and control characters from both ends of ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split(expr: str, sep: str) -> str:
    """Return SQL that splits ``expr`` on ``sep`` and drops trailing empty fields."""
    stripped = f"rtrim({expr}, {sep})"
    return f"CASE WHEN {expr} <> '' AND {stripped} = '' THEN [] ELSE string_split({stripped}, {sep}) END"


def records(table: str, min_fields: int = 0) -> str:
    """Return a subquery that splits lines on commas, keeping those with at least ``min_fields``."""
    fields_expr = split("line", "','")
    return f"(SELECT *, {fields_expr} AS fields FROM {table} WHERE len(fields) >= {min_fields})"


def field(index: int) -> str:
    """Return SQL for the trimmed field at the 1-based ``index``."""
    return trimmed(f"fields[{index}]")


def decimal(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, or null if it is invalid."""
    is_numeric = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({parsed}) THEN {parsed} END"


def integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 32-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def age_group(age: str) -> str:
    """Return SQL that buckets ``age`` into an age group."""
    return (
        f"CASE WHEN {age} <= 18 THEN '0-18' WHEN {age} <= 35 THEN '18-35' "
        f"WHEN {age} <= 50 THEN '35-50' WHEN {age} > 50 THEN '50+' END"
    )


def format_two_decimals(expr: str) -> str:
    """Return SQL that formats ``expr`` to two decimal places, rounding half up."""
    return (
        f"CASE {expr} WHEN 'nan' THEN 'NaN' WHEN 'inf' THEN 'Infinity' "
        f"WHEN '-inf' THEN '-Infinity' "
        f"ELSE round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR END"
    )


def utf16_sort_key(expr: str) -> str:
    """Return SQL for a UTF-16 sort key, which orders U+E000 to U+FFFF after surrogate pairs."""
    return rf"regexp_replace({expr}, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')"


def greatest_pair(table: str, key: str, first_col: str, second_col: str) -> str:
    """Return a subquery that keeps the greatest column pair per non-null key (nulls lowest)."""
    return f"""(
    SELECT {key}, {first_col}, {second_col} FROM {table} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY {first_col} DESC NULLS LAST, {second_col} DESC NULLS LAST) = 1)"""


def latest_change(table: str, key: str) -> str:
    """Return a subquery with the latest change per ``key``, breaking ties by ``change_id``."""
    return f"""(
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


DAY = "make_timestamp(epoch_us(ts))::DATE"
MONTH = f"date_trunc('month', {DAY})::DATE"

ALL_LINES = "(FROM rating_lines UNION ALL FROM movie_lines UNION ALL FROM user_lines)"

NON_NULL_RATINGS = (
    "(SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)"
)
FINITE_RATINGS = (
    "(SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating))"
)
TIMESTAMPED_RATINGS = f"(SELECT * FROM {FINITE_RATINGS} WHERE ts IS NOT NULL)"
RATINGS_WITH_USER = f"(SELECT * FROM {FINITE_RATINGS} WHERE user_id IS NOT NULL)"
LIKES = (
    f"(SELECT DISTINCT user_id, movie_id FROM {RATINGS_WITH_USER} WHERE rating >= 4)"
)
RATING_EDGES = """(
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""
LATEST_VOTES = f"""(
    SELECT user_id, movie_id, rating, ts FROM {RATINGS_WITH_USER}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""

DEDUPED_MOVIES = greatest_pair("movies", "movie_id", "title", "genres")
TITLES = "(SELECT movie_id, max(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY 1)"
GENRE_ENTRIES = f"""(
    SELECT movie_id, {trimmed("entry")} AS genre
    FROM (SELECT movie_id, unnest({split("max(genres)", "'|'")}) AS entry
          FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id))"""
GENRES = f"(SELECT DISTINCT movie_id, genre FROM {GENRE_ENTRIES} WHERE genre <> '')"

DEDUPED_USERS = greatest_pair("users", "user_id", "gender", "age")
PROFILES = (
    f"(SELECT user_id, gender, {age_group('age')} AS age_group FROM {DEDUPED_USERS})"
)
SEGMENTS = (
    f"(SELECT * FROM {PROFILES} WHERE gender IN ('M', 'F') AND age_group IS NOT NULL)"
)
GENDERS = """(
    SELECT user_id, max(gender) AS gender FROM users
    GROUP BY user_id HAVING max(gender) IN ('M', 'F'))"""
AGE_GROUPS = f"""(
    SELECT user_id, {age_group("max(age)")} AS age_group FROM users
    WHERE age IS NOT NULL GROUP BY user_id)"""
