"""Reference SQL queries for the batch jobs' results; see ``reelstats.sql_parts``."""

from reelstats.sql_parts import (
    ALL_LINES,
    FINITE_RATINGS,
    NON_NULL_RATINGS,
    MONTH,
    DEDUPED_MOVIES,
    PROFILES,
    DEDUPED_USERS,
    LATEST_VOTES,
    age_group,
    decimal,
    field,
    greatest_pair,
    integer,
    latest_change,
    records,
    split,
    trimmed,
)
from reelstats.steps import sql as steps

LOAD_RATINGS = steps.CAST_STRICT

_USER_LINES = f"""(
    SELECT {field(1)} AS user_id, {field(2)} AS gender, {integer(field(3))} AS age
    FROM {records("user_lines", 3)})"""


def _parsed_movies_sql(min_fields: int) -> str:
    return f"""(
    SELECT {field(1)} AS movie_id, {field(2)} AS title, {field(3)} AS genres
    FROM {records("movie_lines", min_fields)})"""


def _report_from_text_sql(report_sql: str, min_movie_fields: int = 3) -> str:
    """Wrap a report query so that it reads parsed text lines instead of the typed tables."""
    return f"""
WITH ratings AS ({LOAD_RATINGS}), users AS {_USER_LINES}, movies AS {_parsed_movies_sql(min_movie_fields)}
{report_sql}"""


MOVIE_REPORT_JOB = _report_from_text_sql(steps.APPEND_FOOTER, min_movie_fields=2)
GENRE_REPORT_JOB = _report_from_text_sql(steps.GENRE_REPORT)
GENDER_REPORT_JOB = _report_from_text_sql(steps.GENDER_REPORT)
AGE_REPORT_JOB = _report_from_text_sql(steps.AGE_REPORT)

ALL_REPORTS_JOB = f"""
SELECT 'movie' AS report, * FROM ({steps.numbered_lines(MOVIE_REPORT_JOB, "section,")})
UNION ALL SELECT 'genre', * FROM ({steps.numbered_lines(GENRE_REPORT_JOB)})
UNION ALL SELECT 'gender', * FROM ({steps.numbered_lines(GENDER_REPORT_JOB)})
UNION ALL SELECT 'age', * FROM ({steps.numbered_lines(AGE_REPORT_JOB)})
"""

LOAD_MOVIES = f"""
WITH lines AS {_parsed_movies_sql(3)}
SELECT movie_id, title,
       [{trimmed("entry")} FOR entry IN {split("genres", "'|'")}] AS genres, n_lines
FROM {greatest_pair("lines", "movie_id", "title", "genres")}
JOIN (SELECT movie_id, count(*) AS n_lines FROM lines GROUP BY 1) USING (movie_id)
"""

LOAD_USERS = f"""
WITH lines AS (SELECT * FROM {_USER_LINES} WHERE age IS NOT NULL)
SELECT user_id, gender, age, {age_group("age")} AS age_group, n_lines
FROM {greatest_pair("lines", "user_id", "gender", "age")}
JOIN (SELECT user_id, count(*) AS n_lines FROM lines GROUP BY 1) USING (user_id)
"""

_FIELD_AND_COMMA = r'[\x00-\x20]*(?:"(?:[^"]|"")*"[\x00-\x20]*|[^",\x00-\x20][^,]*|),'

LOAD_QUOTED_MOVIES = f"""
WITH pieces AS (
    SELECT [{trimmed("piece[:-2]")}
            FOR piece IN regexp_extract_all(line || ',', '{_FIELD_AND_COMMA}')] AS texts
    FROM movie_lines WHERE regexp_full_match(line || ',', '(?:{_FIELD_AND_COMMA}){{3,}}')
), unquoted AS (
    SELECT [if(text ^@ '"', replace(text[2:-2], '""', '"'), text) FOR text IN texts] AS fields
    FROM pieces
)
SELECT {field(1)} AS movie_id, {field(2)} AS title, {field(3)} AS genres FROM unquoted
"""

VALIDATE_INPUT_FILES = f"""
SELECT file_name,
       CASE WHEN file_name = 'movies.txt' AND len(fields) = 2 THEN 'title_only'
            WHEN len(fields) < 3 THEN 'short'
            WHEN file_name = 'users.txt' AND {integer(field(3))} IS NULL THEN 'bad_number'
            WHEN file_name LIKE 'ratings%' AND {decimal(field(3))} IS NULL THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line) AS example
FROM {records(ALL_LINES)} GROUP BY ALL
"""

ENRICH_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, gender, age_group, coalesce(title, movie_id) AS label, genres
FROM ratings JOIN {PROFILES} USING (user_id) LEFT JOIN {DEDUPED_MOVIES} USING (movie_id)
"""

UPSERT_LATEST_RATINGS = f"SELECT * FROM {LATEST_VOTES}"

REFRESH_MOVIE_TOTALS = f"""
SELECT movie_id, sum(rating) AS sum_rating, count(*) AS n_ratings, avg(rating) AS avg_rating,
       max(shard) AS last_shard
FROM {NON_NULL_RATINGS} GROUP BY movie_id
"""

MERGE_MOVIE_CHANGES = f"""
SELECT movie_id, title, genres, change_id
FROM {latest_change("movie_changes", "movie_id")} WHERE op = 'upsert'
UNION ALL
SELECT movie_id, title, genres, NULL FROM {DEDUPED_MOVIES} ANTI JOIN movie_changes USING (movie_id)
"""

USER_PROFILE_HISTORY = f"""
WITH events AS (
    SELECT user_id, changed_at AS valid_from,
           CASE WHEN op = 'upsert' THEN {{'gender': gender, 'age': age}} END AS state
    FROM {latest_change("user_changes", "user_id, changed_at")}
    UNION ALL
    SELECT user_id, NULL, {{'gender': gender, 'age': age}} FROM {DEDUPED_USERS}
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))::INT AS version,
       state.gender AS gender, state.age AS age, valid_from, valid_to
FROM periods WHERE state IS NOT NULL
"""

ERASE_CLOSED_ACCOUNTS = f"""
SELECT movie_id, count(op) AS n_erased, count(*) - count(op) AS n_left, avg(rating) AS avg_before,
       avg(rating) FILTER (op IS NULL) AS avg_after
FROM {FINITE_RATINGS}
LEFT JOIN (SELECT user_id, op FROM {latest_change("user_changes", "user_id")} WHERE op = 'delete')
    USING (user_id)
GROUP BY movie_id HAVING count(op) > 0
"""

MONTHLY_ARCHIVE_CONTENTS = f"""
SELECT {MONTH} AS month, count(*) FILTER (shard = 1) AS n_first,
       count(*) FILTER (shard <> 1) AS n_second, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, sum(rating) FILTER (isfinite(rating)) AS sum_rating
FROM ratings GROUP BY month
"""
