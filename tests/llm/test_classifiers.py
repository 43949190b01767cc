"""Tests for the quality ranker and the toxicity model on unseen texts."""

from collections import Counter

import numpy as np
import pytest

from reelstats.llm import quality, toxicity
from reelstats.llm.training import (
    fit_logistic,
    fit_sparse_logistic,
    sample_labelled_examples,
    sigmoid,
)
from tests.comparing import assert_rows_equal, to_rows
from tests.llm.samples import (
    COLLIDING_DOCS_SCHEMA,
    DOCS_SCHEMA,
    INSULTS,
    EDGE_CASE_TEXTS,
    abusive,
    junk,
    prose,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_docs(frame, make_positive, make_negative) -> tuple:
    """Return document and label DataFrames in which every fourth document is labelled 1."""
    docs = [(n, (make_negative if n % 4 else make_positive)(n)) for n in range(400)]
    return frame(DOCS_SCHEMA, docs), frame(
        LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def ranker(frame) -> quality.QualityRanker:
    return quality.fit_to_labels(*make_labelled_docs(frame, prose, junk))


@pytest.fixture(scope="module")
def model(frame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(*make_labelled_docs(frame, abusive, prose))


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    signs = np.where(rng.random(len(features)) < sigmoid(features @ weights), 1, -1)
    assert fit_logistic(features, signs, np.array([1, 5, 0.5]), 0.1) == pytest.approx(
        weights, abs=0.1
    )


def test_sparse_fit_matches_dense_fit(frame):
    rng = np.random.default_rng(0)
    dense = rng.integers(0, 4, size=(7000, 3))
    signs = rng.choice([-1, 1], 7000)
    feature_indices = [
        np.arange(3, dtype=np.int32).repeat(row).tobytes() for row in dense
    ]
    sparse_df = frame(
        "sign int, places binary", list(zip(signs.tolist(), feature_indices))
    )
    expected = fit_logistic(dense, signs, np.ones(3), 1)
    single_partition, multi_partition = (
        fit_sparse_logistic(sparse_df.repartition(n), np.ones(3), 1) for n in (1, 5)
    )
    assert np.array_equal(
        single_partition, multi_partition
    ) and single_partition == pytest.approx(expected, abs=1e-6)


def test_training_sample_is_capped_and_ignores_invalid_labels(frame):
    docs = frame(
        DOCS_SCHEMA,
        [*((n, prose(n)) for n in range(60)), *((n, None) for n in range(60, 64))],
    )
    labels = [(n, 0) for n in range(50)] * 2 + [
        (50, 1),
        (51, 0),
        (51, 1),
        (52, None),
        (53, 2),
    ]
    labels += [(None, 1), *((n, 1) for n in range(60, 999))]
    examples = sample_labelled_examples(
        docs, frame(LABELS_SCHEMA, labels), max_per_label=10
    )
    assert examples.filter("label = 0").count() == 10
    assert_rows_equal(
        examples.filter("label = 1").select("text"), [("",), (prose(50),)]
    )


@pytest.mark.parametrize("n_junk", [0, 5, 150])
def test_drop_low_quality_removes_only_junk_at_any_class_ratio(frame, ranker, n_junk):
    clean_rows = with_colliding_columns([(n, prose(n)) for n in range(1000, 1100)])
    clean_rows += with_colliding_columns([(None, prose(7))] * 2)
    junk_rows = with_colliding_columns(
        [(n, junk(n)) for n in range(2000, 2000 + n_junk)]
    )
    filtered_df = quality.drop_low_quality(
        docs := frame(COLLIDING_DOCS_SCHEMA, clean_rows + junk_rows), ranker
    )
    assert filtered_df.dtypes == docs.dtypes and Counter(
        to_rows(filtered_df)
    ) == Counter(clean_rows)


@pytest.mark.parametrize(
    "share, n_rejected", [(0, 0), (0.25, 10), (0.6, 20), (0.75, 30), (1, 40)]
)
def test_score_quality_rejects_requested_fraction_and_keeps_ties(
    frame, share, n_rejected
):
    log_words_weights = np.eye(len(quality.text_features("")))[-3]
    word_counts = [*range(1, 21), *[21] * 10, *range(22, 32)]
    docs = frame(
        DOCS_SCHEMA, [(n, "word " * n_words) for n, n_words in enumerate(word_counts)]
    )
    scored_df = quality.score_quality(
        docs, quality.QualityRanker(log_words_weights, 0.0), share
    )
    assert_rows_equal(
        scored_df.filter("score < 0.5").select("doc_id"), zip(range(n_rejected))
    )


def test_ranker_learns_ordering_from_pairwise_preferences(frame):
    def make_text(seed: int, n_uppercase: int) -> str:
        return prose(seed, 100 - n_uppercase) + " " + prose(-seed, n_uppercase).upper()

    pairs = [
        (make_text(n, n % 60), make_text(n + 500, n % 60 + 25)) for n in range(1, 200)
    ]
    ranker = quality.fit_to_preferences(
        frame("preferred string, other string", pairs + [(None,)])
    )
    unseen_df = frame(
        DOCS_SCHEMA, [(n, make_text(900 + n, n)) for n in (0, 30, 60, 90)]
    )
    scores = [score for (score,) in unseen_df.select(ranker.merit("text")).collect()]
    assert scores == sorted(set(scores), reverse=True)


def test_drop_toxic_removes_toxic_rows_and_preserves_others(frame, model):
    long_text = prose(5, 200_000)
    clean_rows = [(n, prose(n)) for n in range(1000, 1100)] + [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_text),
    ]
    toxic_rows = [(n, abusive(n)) for n in range(2000, 2100)] + [
        (3, abusive(3).upper())
    ]
    toxic_rows.append((4, " ".join([long_text, *INSULTS])))
    filtered_df = toxicity.drop_toxic(
        frame(COLLIDING_DOCS_SCHEMA, with_colliding_columns(clean_rows + toxic_rows)),
        model,
    )
    assert Counter(to_rows(filtered_df)) == Counter(with_colliding_columns(clean_rows))


def test_toxicity_model_learns_rare_insult_among_many_common_ones(frame):
    # Random letter sequences are synthetic placeholders for the common insults.
    letters = np.random.default_rng(0).choice(list("bcdfgjqxyz"), size=(150, 8))
    common_insults = " ".join(map("".join, letters))
    rare_insult = INSULTS[0]
    suffixes = [common_insults] * 60 + [rare_insult] * 15 + [""] * 200
    docs = frame(
        DOCS_SCHEMA,
        [(n, f"{prose(n, 600)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    labels = frame(
        LABELS_SCHEMA, [(n, int(suffix != "")) for n, suffix in enumerate(suffixes)]
    )
    unseen_df = frame(
        DOCS_SCHEMA, [(1, f"{prose(900, 600)} {rare_insult}"), (2, prose(900, 600))]
    )
    filtered_df = toxicity.drop_toxic(unseen_df, toxicity.fit_toxicity(docs, labels))
    assert_rows_equal(filtered_df.select("doc_id"), [(2,)])


def test_models_do_not_depend_on_partitioning(frame, ranker, model):
    def make_repartitioned(*text_factories) -> list:
        return [df.repartition(5) for df in make_labelled_docs(frame, *text_factories)]

    assert np.array_equal(
        quality.fit_to_labels(*make_repartitioned(prose, junk)).weights, ranker.weights
    )
    assert np.array_equal(
        toxicity.fit_toxicity(*make_repartitioned(abusive, prose)).weights,
        model.weights,
    )


def test_scoring_handles_edge_case_texts_and_empty_input(frame, ranker, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000)]
    for score_fn, fitted_model in (
        (quality.score_quality, ranker),
        (toxicity.score_toxicity, model),
    ):
        scored_df = score_fn(
            frame(f"{DOCS_SCHEMA}, score string", list(enumerate(texts))), fitted_model
        )
        scores = dict(scored_df.select("doc_id", "score").collect())
        assert len(scores) == len(texts) and all(
            0 <= value <= 1 for value in scores.values()
        )
        assert scores[0] == scores[1]
        assert score_fn(frame(DOCS_SCHEMA, []), fitted_model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_no_rows_are_dropped_when_a_label_class_is_missing(frame, labels):
    docs = frame(DOCS_SCHEMA, [(1, junk(1)), (2, abusive(2))])
    labels = frame(LABELS_SCHEMA, labels)
    assert (
        quality.drop_low_quality(docs, quality.fit_to_labels(docs, labels)).count() == 2
    )
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() == 2
