"""Check that models beat their baselines on holdout data and that it never leaks into training."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from reelstats import cli
from reelstats.models.age_classifier import predict_age_group
from reelstats.models.genre_classifier import predict_movie_genres
from reelstats.models.holdout import HOLDOUT_START
from reelstats.models.rating_predictor import RatingModel, predict_ratings
from reelstats.models.recommender import recommend_movies
from reelstats.models.taste import taste_clusters
from reelstats.sql_parts import AGE_GROUPS, GENRES, RATING_EDGES
from tests.comparing import assert_rows_equal, to_rows, run_sql

HOLDOUT_PREDICATE = f"ts >= TIMESTAMPTZ '{HOLDOUT_START.isoformat()}'"
NOT_NULL_PREDICATE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def run_reference_sql(sql, tables):
    return to_rows(run_sql(sql, tables.folder))


def get_well_connected_ids(entity, tables):
    sql = f"""SELECT {entity}_id FROM {RATING_EDGES} SEMI JOIN {entity}s USING ({entity}_id)
              GROUP BY 1 HAVING count(*) >= 5"""
    return [key for (key,) in run_reference_sql(sql, tables)]


def approx_reported_metrics(spark, output_dir):
    row = spark.read.parquet(f"{output_dir}/evaluation").first()
    return pytest.approx((row.model, row.baseline))


def set_column_where(df, condition, column, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def test_rating_predictions(spark, sample, out):
    sql = f"""SELECT user_id, movie_id, rating, {HOLDOUT_PREDICATE} AS later FROM ratings
              WHERE {NOT_NULL_PREDICATE} AND rating BETWEEN 0.5 AND 5"""
    ratings_pdf = run_sql(sql, sample.folder).to_pandas()
    training = ratings_pdf[~ratings_pdf.later]
    holdout = ratings_pdf[ratings_pdf.later]
    predictions = predict_ratings(sample.ratings, out).toPandas()
    scored = holdout.merge(predictions, how="outer", validate="many_to_one")
    assert len(scored) == len(holdout) and scored.predicted.between(0.5, 5).all()
    movie_means = scored.movie_id.map(training.groupby("movie_id").rating.mean())
    rmse, baseline = (
        np.sqrt(((scored.rating - predicted) ** 2).mean())
        for predicted in (scored.predicted, movie_means.fillna(training.rating.mean()))
    )
    assert rmse <= 0.97 * baseline and (rmse, baseline) == approx_reported_metrics(
        spark, f"{out}/holdout"
    )

    expected = list(predictions.itertuples(index=False))
    is_holdout = col("ts") >= HOLDOUT_START
    perturbed = set_column_where(
        sample.ratings, is_holdout, "rating", 5.5 - col("rating")
    )
    rerun_predictions = predict_ratings(perturbed, out)
    assert_rows_equal(rerun_predictions, expected)
    saved_model = RatingModel.load(spark, f"{out}/model")
    assert_rows_equal(
        saved_model.score(rerun_predictions.drop("predicted")).drop("baseline"),
        expected,
    )


def test_recommendations(spark, sample, out):
    seen, holdout = defaultdict(set), set()
    sql = f"SELECT DISTINCT user_id, movie_id, {HOLDOUT_PREDICATE} FROM ratings WHERE {NOT_NULL_PREDICATE}"
    for user, movie, is_holdout in run_reference_sql(sql, sample):
        if is_holdout:
            holdout.add((user, movie))
        else:
            seen[user].add(movie)
    rater_counts = Counter(movie for movies in seen.values() for movie in movies)
    popular = sorted(rater_counts, key=lambda movie: (-rater_counts[movie], movie))
    users = sorted(user for user in seen if len(seen[user]) >= 5)
    baseline = {
        (u, m)
        for u in users
        for m in islice((m for m in popular if m not in seen[u]), 10)
    }

    rows = sorted(to_rows(recommend_movies(sample.ratings, out)))
    recs = {(user, movie) for user, _, movie, _ in rows}
    assert [row[:2] for row in rows] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert len(recs) == len(rows) and all(
        m in rater_counts and m not in seen[u] for u, m in recs
    )
    assert all(a[3] >= b[3] > 0 for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    assert len(recs & holdout) >= 1.2 * len(baseline & holdout)
    assert len({user for user, _ in recs - baseline}) >= len(users) / 2
    assert (len(recs & holdout), len(baseline & holdout)) == approx_reported_metrics(
        spark, out
    )
    training_only = sample.ratings.where(col("ts") < HOLDOUT_START).repartition(3)
    assert_rows_equal(recommend_movies(training_only, out), rows)


def test_recommendations_are_limited_to_available_unseen_movies(frame, out):
    training_ts = datetime(2022, 1, 1, tzinfo=timezone.utc)
    rows = [(user, str(n), None, training_ts) for user in "ab" for n in range(5)]
    rows.append(("b", "", 1.0, training_ts))
    assert_rows_equal(
        recommend_movies(frame("ratings", rows), out).drop("score"), [("a", 1, "")]
    )


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_taste_clusters(request, spark, out, name):
    tables = request.getfixturevalue(name)
    edges = run_sql(
        f"FROM {RATING_EDGES} JOIN {GENRES} USING (movie_id)", tables.folder
    ).to_pandas()
    n_movies = edges.groupby("user_id").movie_id.nunique().loc[lambda n: n >= 5]
    profiles = (
        pd.crosstab(edges.user_id, edges.genre)
        .loc[n_movies.index]
        .div(n_movies, axis=0)
    )

    actual = taste_clusters(tables.ratings, tables.movies, out).toPandas()
    actual = actual.set_index("user_id").sort_index()
    assert actual.n_movies.equals(n_movies) and set(actual.cluster) == set(range(8))
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.9
    assert (actual.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    assert_rows_equal(
        spark.read.parquet(f"{out}/clusters"), actual.cluster.value_counts().items()
    )
    saved_profiles = spark.read.parquet(f"{out}/profiles").where("mean_share > 0")
    assert_rows_equal(
        saved_profiles,
        [(*key, share) for key, share in centroids.stack().items() if share],
    )


def test_genre_predictions(spark, sample, out):
    genres = dict(
        run_reference_sql(
            f"SELECT movie_id, list(genre) FROM {GENRES} GROUP BY 1", sample
        )
    )
    expected_ids = [
        m
        for m in get_well_connected_ids("movie", sample)
        if m.endswith("7") or m not in genres
    ]

    rows = sorted(to_rows(predict_movie_genres(sample.ratings, sample.movies, out)))
    assert [row[:2] for row in rows] == [
        (m, m.endswith("7")) for m in sorted(expected_ids)
    ]
    cases = [
        (genres[movie], predicted) for movie, _, predicted in rows if movie in genres
    ]
    hit_rate = sum(predicted in labels for labels, predicted in cases) / len(cases)
    baseline = max(
        Counter(genre for labels, _ in cases for genre in labels).values()
    ) / len(cases)
    assert hit_rate >= 1.5 * baseline and (
        hit_rate,
        baseline,
    ) == approx_reported_metrics(spark, out)
    perturbed = set_column_where(
        sample.movies, col("movie_id").endswith("7"), "genres", "Hidden"
    )
    assert_rows_equal(predict_movie_genres(sample.ratings, perturbed, out), rows)


def test_age_predictions(spark, sample, out):
    groups = dict(run_reference_sql(f"FROM {AGE_GROUPS}", sample))
    expected_ids = [
        u
        for u in get_well_connected_ids("user", sample)
        if u.endswith("7") or u not in groups
    ]

    rows = sorted(
        to_rows(predict_age_group(sample.ratings, sample.users, sample.movies, out))
    )
    assert [row[:2] for row in rows] == [
        (u, u.endswith("7")) for u in sorted(expected_ids)
    ]
    cases = [(groups[user], predicted) for user, _, predicted in rows if user in groups]
    accuracy = sum(label == predicted for label, predicted in cases) / len(cases)
    baseline = max(Counter(label for label, _ in cases).values()) / len(cases)
    assert accuracy >= baseline + 0.05 and (
        accuracy,
        baseline,
    ) == approx_reported_metrics(spark, out)
    perturbed = set_column_where(sample.users, col("user_id").endswith("7"), "age", 99)
    assert_rows_equal(
        predict_age_group(sample.ratings, perturbed, sample.movies, out), rows
    )


@pytest.mark.parametrize("n_unrated, movies_each", [(40, 101), (1, 20_000)])
def test_models_use_rated_genres_even_when_unrated_genres_are_more_frequent(
    spark, frame, tmp_path, n_unrated, movies_each
):
    rng, ages = random.Random(0), [10, 30, 40, 60]
    movies = [
        (f"x{n}", None, f"Unrated {n % n_unrated}")
        for n in range(n_unrated * movies_each)
    ]
    movies += [(f"m{g}-{n}", None, f"Rated {g}") for g in range(8) for n in range(100)]
    rated_by_user = {user: rng.sample(range(100), 10) for user in range(2400)}
    rows = [
        (str(user), f"m{user // 300}-{n}", 4.0)
        for user in rated_by_user
        for n in rated_by_user[user]
    ]
    ratings = frame("ratings", rows)
    movies = frame("movies", movies)
    users = frame("users", [(str(u), None, ages[u // 600]) for u in range(2400)])

    clusters = taste_clusters(ratings, movies, str(tmp_path / "tastes")).toPandas()
    assert clusters.cluster.nunique() == 8 and clusters.distance.max() < 1e-6
    genres = to_rows(predict_movie_genres(ratings, movies, str(tmp_path / "genres")))
    assert len(genres) == 80 and all(
        predicted == f"Rated {movie[1]}" for movie, _, predicted in genres
    )
    predict_age_group(ratings, users, movies, str(tmp_path / "ages"))
    assert (1.0, 0.25) == approx_reported_metrics(spark, tmp_path / "ages")


def test_models_handle_edge_case_rows_without_broadcast_joins(
    awkward, no_broadcast, tmp_path
):
    ratings = awkward.ratings
    users = awkward.users
    movies = awkward.movies
    for result in (
        predict_ratings(ratings, str(tmp_path / "ratings")),
        recommend_movies(ratings, str(tmp_path / "movies")),
        predict_movie_genres(ratings, movies, str(tmp_path / "genres")),
        predict_age_group(ratings, users, movies, str(tmp_path / "ages")),
    ):
        result_pdf = result.toPandas()
        assert len(result_pdf) and result_pdf.notna().all(axis=None)


def test_train_command_logs_evaluation_metrics(awkward, out, caplog):
    assert cli.main(["train", "genres", awkward.folder, out]) == 0
    assert "hit_rate is" in caplog.text
