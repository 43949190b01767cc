"""Reference SQL for the intermediate report steps; see ``reelstats.sql_parts``."""

from reelstats.plans.sql import (
    GENRE_RATING_STATS,
    MOVIE_RATING_STATS,
    RATINGS_BY_AGE_GROUP,
    RATINGS_BY_GENDER,
    TOP_RATED_MOVIE,
)
from reelstats.sql_parts import (
    ALL_LINES,
    GENDERS,
    GENRE_ENTRIES,
    NON_NULL_RATINGS,
    DEDUPED_MOVIES,
    TITLES,
    DEDUPED_USERS,
    age_group,
    decimal,
    field,
    records,
    split,
    trimmed,
    format_two_decimals,
    utf16_sort_key,
)

_TOTALS = "sum(rating) AS sum_rating, count(*) AS n_ratings, avg(rating) AS avg_rating"

SCAN_DELIMITED = f"SELECT file_name, fields FROM {records(ALL_LINES)}"

DROP_SHORT_RECORDS = f"SELECT file_name, fields FROM {records('rating_lines', 3)}"

PROJECT_FIELDS = f"""
SELECT file_name, {field(1)} AS user_id, {field(2)} AS movie_id, {field(3)} AS rating,
       {field(4)} AS ts
FROM ({DROP_SHORT_RECORDS})
"""

CAST_STRICT = f"""
SELECT * FROM (SELECT * REPLACE ({decimal("rating")} AS rating) FROM ({PROJECT_FIELDS}))
WHERE rating IS NOT NULL
"""

UNION_SHARDS = "SELECT file_name, line FROM rating_lines"

DEDUPE_DIMENSION = f"SELECT * FROM {DEDUPED_MOVIES}"

FILTER_TITLED = f"SELECT * FROM {TITLES} WHERE title <> ''"

FILTER_CATEGORIES = "SELECT * FROM users WHERE gender IN ('M', 'F')"

BUCKETIZE = f"SELECT *, {age_group('age')} AS age_group FROM users"

EXPLODE_TAGS = f"""
SELECT movie_id, {trimmed("entry")} AS genre
FROM (SELECT movie_id, unnest({split("genres", "'|'")}) AS entry FROM movies)
"""

JOIN_MOVIES = f"""
SELECT user_id, movie_id, rating, title, genres FROM ratings JOIN {DEDUPED_MOVIES} USING (movie_id)
"""

JOIN_USERS = f"""
SELECT user_id, movie_id, rating, gender, age FROM ratings JOIN {DEDUPED_USERS} USING (user_id)
"""

STATS_BY_KEY = f"SELECT movie_id, {_TOTALS} FROM {NON_NULL_RATINGS} GROUP BY movie_id"

LABEL_WITH_FALLBACK = f"""
SELECT * REPLACE (coalesce(title, movie_id) AS title)
FROM ({STATS_BY_KEY}) LEFT JOIN {TITLES} USING (movie_id)
"""

FILTER_MIN_SUPPORT = f"SELECT * FROM ({STATS_BY_KEY}) WHERE n_ratings >= 5"

TOP_K = f"""
SELECT * FROM ({MOVIE_RATING_STATS})
WHERE n_ratings >= 5 AND avg_rating > 0 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

STATS_BY_TAG = f"""
SELECT genre, {_TOTALS} FROM {NON_NULL_RATINGS} JOIN {GENRE_ENTRIES} USING (movie_id) GROUP BY genre
"""

CONDITIONAL_MEANS = f"SELECT * EXCLUDE (title) FROM ({RATINGS_BY_GENDER})"

UNION_KEYS = f"SELECT movie_id FROM ({RATINGS_BY_GENDER})"

FILL_MISSING = f"""
SELECT movie_id, coalesce(male_avg, 0) AS male_avg, coalesce(female_avg, 0) AS female_avg
FROM ({RATINGS_BY_GENDER})
"""

STATS_BY_SEGMENT = f"""
SELECT movie_id, gender, {_TOTALS} FROM {NON_NULL_RATINGS} JOIN {GENDERS} USING (user_id) GROUP BY ALL
"""

PIVOT_MEANS = f"SELECT * EXCLUDE (title) FROM ({RATINGS_BY_AGE_GROUP})"


def _dedupe_by_title(query: str) -> str:
    return f"""
SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY title ORDER BY movie_id DESC) = 1
"""


COLLAPSE_BY_LABEL = _dedupe_by_title(MOVIE_RATING_STATS)

MOVIE_REPORT = f"""
SELECT title AS key,
       'Average rating: ' || {format_two_decimals("avg_rating")}
           || ' (Total ratings: ' || n_ratings || ')' AS value
FROM ({COLLAPSE_BY_LABEL})
"""

TOP_MOVIE_REPORT = f"""
SELECT 'RESULT' AS key,
       title || ' is the highest rated movie with an average rating of ' || avg_rating
           || ' among movies with at least 5 ratings.' AS value
FROM ({TOP_RATED_MOVIE})
"""

APPEND_FOOTER = f"""
SELECT 0 AS section, * FROM ({MOVIE_REPORT}) UNION ALL SELECT 1, * FROM ({TOP_MOVIE_REPORT})
"""

GENRE_REPORT = f"""
SELECT genre AS key, 'Avg: ' || {format_two_decimals("avg_rating")} || ', Count: ' || n_ratings AS value
FROM ({GENRE_RATING_STATS})
"""

GENDER_REPORT = f"""
SELECT title AS key,
       'Male: ' || coalesce({format_two_decimals("male_avg")}, '0.00')
           || ', Female: ' || coalesce({format_two_decimals("female_avg")}, '0.00') AS value
FROM ({_dedupe_by_title(RATINGS_BY_GENDER)})
"""

AGE_REPORT = f"""
SELECT title AS key,
       '0-18: ' || coalesce({format_two_decimals("avg_0_18")}, 'NA')
           || ', 18-35: ' || coalesce({format_two_decimals("avg_18_35")}, 'NA')
           || ', 35-50: ' || coalesce({format_two_decimals("avg_35_50")}, 'NA')
           || ', 50+: ' || coalesce({format_two_decimals("avg_50_plus")}, 'NA') || ', ' AS value
FROM ({_dedupe_by_title(RATINGS_BY_AGE_GROUP)})
"""

SORT_BY_LABEL = f"SELECT * FROM ({GENDER_REPORT}) ORDER BY {utf16_sort_key('key')}"

WRITE_REPORT = f"SELECT key || chr(9) || value AS line FROM ({AGE_REPORT})"


def numbered_lines(report_query: str, order_by_prefix: str = "") -> str:
    """Return a query that numbers a report's lines, sorted by ``order_by_prefix`` and then key."""
    return f"""
SELECT row_number() OVER (ORDER BY {order_by_prefix} {utf16_sort_key("key")}) AS line_no,
       key || chr(9) || value AS line
FROM ({report_query})
"""


EXPORT_MERGED = numbered_lines(APPEND_FOOTER, "section,")
