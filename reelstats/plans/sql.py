"""Reference SQL queries defining the result of each analysis; see ``reelstats.sql_parts``."""

from reelstats.sql_parts import (
    AGE_GROUPS,
    DAY,
    FINITE_RATINGS,
    GENDERS,
    GENRE_ENTRIES,
    GENRES,
    NON_NULL_RATINGS,
    LIKES,
    RATING_EDGES,
    MONTH,
    PROFILES,
    SEGMENTS,
    RATINGS_WITH_USER,
    TIMESTAMPED_RATINGS,
    TITLES,
    age_group,
    latest_change,
    trimmed,
)

MOVIE_RATING_STATS = f"""
SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM {NON_NULL_RATINGS} JOIN {TITLES} USING (movie_id)
WHERE title <> ''
GROUP BY movie_id, title
"""

TOP_RATED_MOVIE = f"""
SELECT * FROM ({MOVIE_RATING_STATS})
WHERE n_ratings >= 5 AND avg_rating > 0 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, movie_id LIMIT 1
"""

GENRE_RATING_STATS = f"""
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM {NON_NULL_RATINGS} JOIN {GENRE_ENTRIES} USING (movie_id)
GROUP BY genre
"""

RATINGS_BY_GENDER = f"""
SELECT movie_id, coalesce(any_value(title), movie_id) AS title,
       avg(rating) FILTER (gender = 'M') AS male_avg,
       avg(rating) FILTER (gender = 'F') AS female_avg
FROM {NON_NULL_RATINGS} JOIN {GENDERS} USING (user_id) LEFT JOIN {TITLES} USING (movie_id)
GROUP BY movie_id
"""

RATINGS_BY_AGE_GROUP = f"""
SELECT movie_id, coalesce(any_value(title), movie_id) AS title,
       avg(rating) FILTER (age_group = '0-18') AS avg_0_18,
       avg(rating) FILTER (age_group = '18-35') AS avg_18_35,
       avg(rating) FILTER (age_group = '35-50') AS avg_35_50,
       avg(rating) FILTER (age_group = '50+') AS avg_50_plus
FROM {NON_NULL_RATINGS} JOIN {AGE_GROUPS} USING (user_id) LEFT JOIN {TITLES} USING (movie_id)
GROUP BY movie_id
"""

MOVIE_AGE_GROUP_STATS = f"""
SELECT movie_id, age_group,
       sum(rating) AS sum_rating, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {NON_NULL_RATINGS} JOIN {AGE_GROUPS} USING (user_id)
GROUP BY movie_id, age_group
"""

UNMATCHED_IDS = """
SELECT 'unknown_movie' AS kind, movie_id AS id, count(*) AS n_ratings
FROM ratings ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY movie_id
UNION ALL
SELECT 'unknown_user', user_id, count(*)
FROM ratings ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT DISTINCT 'unrated_movie', movie_id, 0
FROM movies ANTI JOIN ratings USING (movie_id) WHERE movie_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'idle_user', user_id, 0
FROM users ANTI JOIN ratings USING (user_id) WHERE user_id IS NOT NULL
"""

DIMENSION_CONFLICTS = """
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n_rows,
       count(DISTINCT (title, genres)) AS n_versions,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS n_ratings
FROM movies m WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'user', user_id, count(*), count(DISTINCT (gender, age)),
       (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id)
FROM users u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""

MOVIES_HIDDEN_BY_TITLE = f"""
SELECT *, first_value(movie_id) OVER namesakes AS shown_movie_id,
       first_value(avg_rating) OVER namesakes AS shown_avg_rating
FROM ({MOVIE_RATING_STATS})
WINDOW namesakes AS (PARTITION BY title ORDER BY movie_id DESC)
QUALIFY movie_id <> shown_movie_id
"""

DUPLICATE_RATINGS = """
SELECT user_id, movie_id, rating, ts,
       count(*) FILTER (shard = 1) AS n_first, count(*) FILTER (shard <> 1) AS n_second,
       n_first > 0 AND n_second > 0 AS across_shards
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) > 1
"""

REPORT_COVERAGE = """
WITH joined AS (
    SELECT r.movie_id IS NULL OR r.rating IS NULL AS incomplete, m.*, u.*
    FROM ratings r
    LEFT JOIN (SELECT movie_id, max(title) AS title, max(genres) AS genres
               FROM movies GROUP BY 1) m ON r.movie_id = m.movie_id
    LEFT JOIN (SELECT user_id, max(gender) AS gender, max(age) AS age
               FROM users GROUP BY 1) u ON r.user_id = u.user_id
), outcomes AS (
    SELECT 'movie' AS analysis,
           CASE WHEN incomplete THEN 'incomplete' WHEN movie_id IS NULL THEN 'unknown_movie'
                WHEN coalesce(title, '') = '' THEN 'no_title' ELSE 'counted' END AS outcome
    FROM joined
    UNION ALL
    SELECT 'genre',
           CASE WHEN incomplete THEN 'incomplete' WHEN movie_id IS NULL THEN 'unknown_movie'
                WHEN genres IS NULL OR regexp_full_match(genres, '[|]+') THEN 'no_genre'
                ELSE 'counted' END
    FROM joined
    UNION ALL
    SELECT 'gender',
           CASE WHEN incomplete THEN 'incomplete' WHEN user_id IS NULL THEN 'unknown_user'
                WHEN gender IN ('M', 'F') THEN 'counted' ELSE 'other_gender' END
    FROM joined
    UNION ALL
    SELECT 'age',
           CASE WHEN incomplete THEN 'incomplete' WHEN user_id IS NULL THEN 'unknown_user'
                WHEN age IS NULL THEN 'no_age' ELSE 'counted' END
    FROM joined
)
SELECT analysis, outcome, count(*) AS n_ratings,
       count(*) / (SELECT count(*) FROM ratings) AS share
FROM outcomes GROUP BY analysis, outcome
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, movie_id))::INT AS rank,
       movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM {FINITE_RATINGS} JOIN {TITLES} USING (movie_id) JOIN {GENRES} USING (movie_id)
WHERE title <> ''
GROUP BY genre, movie_id, title HAVING count(*) >= 5 AND avg(rating) > 0
QUALIFY rank <= 10
"""

TOP_MOVIES_PER_SEGMENT = f"""
SELECT gender, age_group,
       (row_number() OVER (
           PARTITION BY gender, age_group ORDER BY avg(rating) DESC, movie_id))::INT AS rank,
       movie_id, coalesce(any_value(title), movie_id) AS title,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM {FINITE_RATINGS} JOIN {SEGMENTS} USING (user_id) LEFT JOIN {TITLES} USING (movie_id)
GROUP BY gender, age_group, movie_id HAVING count(*) >= 5 AND avg(rating) > 0
QUALIFY rank <= 10
"""

WEIGHTED_MOVIE_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS rank
FROM (
    SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 5 * (SELECT avg(rating) FROM {FINITE_RATINGS})) / (count(*) + 5) AS score
    FROM {FINITE_RATINGS} JOIN {TITLES} USING (movie_id)
    WHERE title <> '' GROUP BY movie_id, title)
"""

RANK_SHIFT_AFTER_DELIVERY = f"""
WITH earlier AS (
    SELECT movie_id, avg(rating) AS avg_before,
           row_number() OVER (ORDER BY avg(rating) DESC, movie_id) AS rank_before
    FROM {FINITE_RATINGS} WHERE shard = 1 GROUP BY movie_id HAVING count(*) >= 5
), later AS (
    SELECT movie_id, avg(rating) AS avg_after,
           row_number() OVER (ORDER BY avg(rating) DESC, movie_id) AS rank_after
    FROM {FINITE_RATINGS} GROUP BY movie_id HAVING count(*) >= 5
)
SELECT movie_id, avg_before, avg_after, rank_before, rank_after,
       rank_before - rank_after AS places_gained
FROM later LEFT JOIN earlier USING (movie_id)
"""

USER_RATING_STATS = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       avg(movie_mean) AS avg_movie_mean, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM {FINITE_RATINGS})
WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOVIE_RATING_DISTRIBUTION = f"""
SELECT movie_id, count(*) AS n_ratings,
       [{", ".join(f"count(*) FILTER (rating * 2 = {n})" for n in range(1, 11))}] AS histogram,
       count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS n_off_scale,
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM {FINITE_RATINGS} GROUP BY movie_id
"""

GENRE_AUDIENCE_CUBE = f"""
WITH raters AS (
    SELECT user_id, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'other' END AS sex,
           coalesce(age_group, 'unknown') AS ages
    FROM {PROFILES}
)
SELECT genre, coalesce(sex, 'ALL') AS gender, coalesce(ages, 'ALL') AS age_group,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM {FINITE_RATINGS} JOIN raters USING (user_id) JOIN {GENRE_ENTRIES} USING (movie_id)
GROUP BY genre, CUBE (sex, ages)
"""

USER_FAVORITE_GENRE = f"""
SELECT user_id, genre, avg(rating) AS avg_rating, count(*) AS n_ratings,
       (count(*) OVER (PARTITION BY user_id))::INT AS n_genres
FROM {RATINGS_WITH_USER} JOIN {GENRES} USING (movie_id)
GROUP BY user_id, genre HAVING count(*) >= 5
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY avg(rating) DESC, genre) = 1
"""

GENDER_GAP_BY_MOVIE = f"""
WITH sides AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance
    FROM {FINITE_RATINGS} JOIN {GENDERS} USING (user_id)
    GROUP BY movie_id, gender HAVING count(*) >= 5
)
SELECT movie_id, m.n AS n_male, f.n AS n_female, m.mean AS male_avg, f.mean AS female_avg,
       m.mean - f.mean AS gap,
       gap / nullif(sqrt(m.variance / m.n + f.variance / f.n), 0) AS t_score
FROM sides m JOIN sides f USING (movie_id) WHERE m.gender = 'M' AND f.gender = 'F'
"""

AGE_DIVIDE_BY_MOVIE = f"""
WITH cells AS (
    SELECT movie_id, age_group, avg(rating) AS mean
    FROM {FINITE_RATINGS} JOIN {AGE_GROUPS} USING (user_id)
    GROUP BY movie_id, age_group HAVING count(*) >= 5
)
SELECT movie_id, count(*)::INT AS n_groups,
       first(age_group ORDER BY mean DESC, age_group) AS best_group, max(mean) AS best_avg,
       first(age_group ORDER BY mean, age_group) AS worst_group, min(mean) AS worst_avg,
       max(mean) - min(mean) AS spread
FROM cells GROUP BY movie_id HAVING count(*) >= 2
"""

AUDIENCE_BALANCED_MEANS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_group) AS weight FROM {SEGMENTS}
), cells AS (
    SELECT movie_id, weight, sum(rating) AS total, count(*) AS n
    FROM {FINITE_RATINGS} JOIN members USING (user_id) GROUP BY movie_id, gender, age_group, weight
)
SELECT movie_id, count(*)::INT AS n_segments, sum(total) / sum(n) AS avg_rating,
       sum(weight * (total / n)) / sum(weight) AS balanced_avg
FROM cells GROUP BY movie_id
"""

AGE_GROUP_AT_RATING_TIME = f"""
WITH aged AS (
    SELECT movie_id, rating,
           CASE WHEN c.op IS NULL THEN u.age WHEN c.op = 'upsert' THEN c.age END AS age
    FROM {TIMESTAMPED_RATINGS} r
    ASOF LEFT JOIN {latest_change("user_changes", "user_id, changed_at")} c
        ON r.user_id = c.user_id AND r.ts >= c.changed_at
    LEFT JOIN (SELECT user_id, max(age) AS age FROM users GROUP BY 1) u ON r.user_id = u.user_id
)
SELECT movie_id, {age_group("age")} AS age_group, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM aged WHERE age IS NOT NULL GROUP BY ALL
"""

GENRE_PAIR_STATS = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM {GENRES} a JOIN {GENRES} b USING (movie_id) LEFT JOIN {FINITE_RATINGS} USING (movie_id)
WHERE a.genre < b.genre GROUP BY ALL
"""

GENRE_BY_RELEASE_DECADE = rf"""
WITH years AS (
    SELECT movie_id,
           try_cast(regexp_extract({trimmed("title")}, '\(([0-9]{{4}})\)$', 1) AS INT) AS year
    FROM {TITLES}
)
SELECT genre, year // 10 * 10 AS decade, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {FINITE_RATINGS} JOIN {GENRE_ENTRIES} USING (movie_id) JOIN years USING (movie_id)
GROUP BY ALL
"""

MONTHLY_GENRE_TREND = f"""
WITH months AS (
    SELECT genre, {MONTH} AS month, count(*) AS n, sum(rating) AS total
    FROM {TIMESTAMPED_RATINGS} JOIN {GENRE_ENTRIES} USING (movie_id) GROUP BY ALL
)
SELECT genre, a.month, a.n AS n_ratings, a.total / a.n AS avg_rating,
       max(b.total / b.n) FILTER (date_diff('month', b.month, a.month) = 1) AS prev_avg,
       sum(b.total) / sum(b.n) AS avg_3_months
FROM months a JOIN months b USING (genre)
WHERE date_diff('month', b.month, a.month) BETWEEN 0 AND 2
GROUP BY genre, a.month, a.n, a.total
"""

_DAYS = f"""(
    SELECT movie_id, {DAY} AS day, count(*) AS n, sum(rating) AS total FROM {TIMESTAMPED_RATINGS} GROUP BY ALL)"""

MOVIE_RUNNING_MEAN = f"""
SELECT movie_id, day, n AS n_ratings, (sum(n) OVER so_far)::BIGINT AS total_ratings,
       sum(total) OVER so_far / sum(n) OVER so_far AS running_avg
FROM {_DAYS} WINDOW so_far AS (PARTITION BY movie_id ORDER BY day)
"""

RATER_COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT user_id, {MONTH} AS month, min({MONTH}) OVER (PARTITION BY user_id) AS cohort
    FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL
), counts AS (
    SELECT cohort, coalesce(age_group, 'unknown') AS age_group,
           date_diff('month', cohort, month)::INT AS months_since, count(*) AS n_active
    FROM active LEFT JOIN {AGE_GROUPS} USING (user_id) GROUP BY ALL
)
SELECT c.*, c.n_active / start.n_active AS retention
FROM counts c JOIN counts start USING (cohort, age_group) WHERE start.months_since = 0
"""

RATING_BURSTS = f"""
SELECT movie_id, d.day, d.n AS n_ratings, d.total / d.n AS day_avg,
       coalesce(sum(p.n) FILTER (p.day >= d.day - 30), 0)::BIGINT AS n_prior_30_days,
       sum(p.total) / sum(p.n) AS prior_avg
FROM {_DAYS} d JOIN {_DAYS} p USING (movie_id)
WHERE d.n >= 10 AND p.day < d.day
GROUP BY movie_id, d.day, d.n, d.total
HAVING 30 * d.n >= 5 * n_prior_30_days AND sum(p.n) >= 5
   AND abs(d.total * sum(p.n) - sum(p.total) * d.n) >= d.n * sum(p.n)
"""

SIMILAR_MOVIES = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM {RATING_EDGES}
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 5
)
SELECT movie_id,
       (row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INT AS rank,
       other_movie_id, n_common, similarity
FROM pairs QUALIFY rank <= 10
"""

LIKED_TOGETHER_RULES = f"""
WITH likes AS {LIKES},
likers AS (SELECT count(DISTINCT user_id) AS n FROM likes),
holders AS (
    SELECT *, count(*) OVER (PARTITION BY if_liked) AS n_if
    FROM (SELECT user_id, [movie_id] AS if_liked FROM likes
          UNION ALL
          SELECT user_id, [a.movie_id, b.movie_id]
          FROM likes a JOIN likes b USING (user_id) WHERE a.movie_id < b.movie_id)
    QUALIFY n_if >= (SELECT greatest(5, n / 1000) FROM likers)
)
SELECT if_liked, movie_id AS then_liked, count(*) AS n_users, count(*) / n_if AS confidence,
       confidence / (n_then / (SELECT n FROM likers)) AS lift
FROM holders
JOIN (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_then FROM likes) USING (user_id)
WHERE NOT list_contains(if_liked, movie_id)
GROUP BY if_liked, movie_id, n_if, n_then
HAVING count(*) >= (SELECT greatest(5, n / 1000) FROM likers) AND 4 * count(*) >= n_if
"""

UNSEEN_SEGMENT_PICKS = f"""
WITH lists AS (
    SELECT gender, age_group, movie_id, avg(rating) AS segment_avg,
           row_number() OVER (
               PARTITION BY gender, age_group ORDER BY avg(rating) DESC, movie_id) AS place
    FROM {FINITE_RATINGS} JOIN {SEGMENTS} USING (user_id)
    GROUP BY gender, age_group, movie_id HAVING count(*) >= 5
), reach AS (
    SELECT user_id, gender, age_group, unnest(range(1, count(movie_id) + 6)) AS place
    FROM {SEGMENTS} LEFT JOIN {RATING_EDGES} USING (user_id) GROUP BY user_id, gender, age_group
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank,
       movie_id, segment_avg
FROM reach JOIN lists USING (gender, age_group, place) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 5
"""

_PLAIN_FIGURES = "count(*) AS n_ratings, avg(rating) AS avg_rating"


def _unroll_ctes(template: str, iterations: int) -> str:
    """Repeat the CTEs in ``template`` per iteration, numbering them via ``{old}`` and ``{new}``."""
    return ",".join(template.format(old=n, new=n + 1) for n in range(iterations))


_OFFSET_STEP = """
movies_{new} AS MATERIALIZED (
    SELECT movie_id, sum(rating - mean - bias) / (count(*) + 5) AS bias
    FROM rated JOIN users_{old} USING (user_id) GROUP BY movie_id
), users_{new} AS MATERIALIZED (
    SELECT user_id, sum(rating - mean - bias) / (count(*) + 5) AS bias
    FROM rated JOIN movies_{new} USING (movie_id) GROUP BY user_id
)"""

BIAS_ADJUSTED_SCORES = f"""
WITH rated AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM {RATINGS_WITH_USER}),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM rated),
{_unroll_ctes(_OFFSET_STEP, 10)}
SELECT movie_id, {_PLAIN_FIGURES}, any_value(mean + bias) AS score
FROM rated JOIN movies_10 USING (movie_id) GROUP BY movie_id
"""

_REPUTATION_STEP = """
users_{new} AS MATERIALIZED (
    SELECT user_id, 1 / (0.25 + avg((rating - score) ** 2)) AS weight
    FROM rated JOIN movies_{old} USING (movie_id) GROUP BY user_id
), movies_{new} AS MATERIALIZED (
    SELECT movie_id, sum(weight * rating) / sum(weight) AS score
    FROM rated JOIN users_{new} USING (user_id) GROUP BY movie_id
)"""

REPUTATION_WEIGHTED_MEANS = f"""
WITH rated AS MATERIALIZED {RATINGS_WITH_USER},
movies_0 AS (SELECT movie_id, avg(rating) AS score FROM rated GROUP BY movie_id),
{_unroll_ctes(_REPUTATION_STEP, 5)}
SELECT movie_id, {_PLAIN_FIGURES}, any_value(score) AS score
FROM rated JOIN movies_5 USING (movie_id) GROUP BY movie_id
"""

_WALK_STEP = """
users_{new} AS MATERIALIZED (
    SELECT user_id, sum(score / n_fans) / count(*) AS share
    FROM likes JOIN movies_{old} USING (movie_id) GROUP BY user_id
), movies_{new} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_fans,
           0.15::DOUBLE / count(*) OVER () + 0.85 * sum(share) AS score
    FROM likes JOIN users_{new} USING (user_id) GROUP BY movie_id
)"""

MOVIE_CENTRALITY = f"""
WITH likes AS MATERIALIZED {LIKES},
movies_0 AS (
    SELECT movie_id, count(*) AS n_fans, 1 / count(*) OVER () AS score FROM likes GROUP BY movie_id
),
{_unroll_ctes(_WALK_STEP, 10)}
SELECT * FROM movies_10
"""
