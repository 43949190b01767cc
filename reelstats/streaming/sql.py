"""Reference SQL for the final state of each streaming job; see ``reelstats.sql_parts``."""

from reelstats.jobs.sql import LOAD_RATINGS
from reelstats.plans.sql import MOVIE_RATING_STATS, TOP_RATED_MOVIE
from reelstats.sql_parts import (
    AGE_GROUPS,
    DAY,
    GENDERS,
    GENRE_ENTRIES,
    NON_NULL_RATINGS,
    TIMESTAMPED_RATINGS,
    DEDUPED_USERS,
    LATEST_VOTES,
    latest_change,
)

STREAM_LOAD_RATINGS = f"SELECT user_id, movie_id, rating, ts FROM ({LOAD_RATINGS})"

STREAM_DEDUPE_RATINGS = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

STREAM_USER_UPSERTS = f"""
SELECT user_id, gender, age, change_id
FROM {latest_change("user_changes", "user_id")} WHERE op = 'upsert'
UNION ALL
SELECT user_id, gender, age, NULL FROM {DEDUPED_USERS} ANTI JOIN user_changes USING (user_id)
"""

STREAM_MOVIE_STATS = f"""
SELECT *, movie_id IN (SELECT movie_id FROM ({TOP_RATED_MOVIE})) AS is_top
FROM ({MOVIE_RATING_STATS})
"""

STREAM_GENRE_DAILY = f"""
SELECT genre, {DAY} AS day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {TIMESTAMPED_RATINGS} JOIN {GENRE_ENTRIES} USING (movie_id) GROUP BY ALL
"""

STREAM_SEGMENT_MEANS = f"""
SELECT movie_id, segment, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {NON_NULL_RATINGS}
JOIN (SELECT user_id, gender AS segment FROM {GENDERS} UNION ALL SELECT * FROM {AGE_GROUPS})
    USING (user_id)
GROUP BY ALL
"""

STREAM_ONE_VOTE_MEANS = f"""
SELECT movie_id, count(*) AS n_voters, avg(rating) AS avg_vote FROM {LATEST_VOTES} GROUP BY movie_id
"""

STREAM_TRENDING_MOVIES = f"""
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS rank,
       movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT movie_id, rating, {DAY} - unnest(range(7))::INT AS window_start FROM {TIMESTAMPED_RATINGS})
GROUP BY window_start, movie_id QUALIFY rank <= 10
"""

STREAM_RATING_SESSIONS = """
WITH paused AS (
    SELECT user_id, ts, rating,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM paused
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""
