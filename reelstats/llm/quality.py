"""Document quality filtering using Bradley-Terry ranking and a quantile threshold.

A document's raw score (``merit``) is a weighted sum of features of its full text. The probability
that one document is preferred to another is the logistic function of their score difference, so
the weights are fitted by logistic regression on feature differences. The resulting scores are only
relative, so the rejection threshold is a quantile of the raw scores across the corpus.
"""

import math
import operator
import unicodedata
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, struct, xxhash64

from reelstats.llm.columns import map_slices, to_valid_utf8
from reelstats.llm.training import fit_logistic, sample_labelled_examples
from reelstats.sources.scratch import materialize

# Character classes in match order: punctuation groups, then Unicode general category prefixes.
_PUNCTUATION_GROUPS = (".,;:", "!?")
_UNICODE_CATEGORIES = ("Lu", "L", "M", "N", "Z", "P", "S", "C")
_N_CLASSES = len(_PUNCTUATION_GROUPS) + len(_UNICODE_CATEGORIES)

# Raw scores are clipped and binned, which bounds the histogram size for any corpus.
_MAX_RAW_SCORE = 200.0
_HISTOGRAM_BINS_PER_UNIT = 128


def _character_class(character: str) -> int:
    category = "Z" if character.isspace() else unicodedata.category(character)
    matches = [character in group for group in _PUNCTUATION_GROUPS] + list(
        map(category.startswith, _UNICODE_CATEGORIES)
    )
    return matches.index(True)


_CHAR_CLASS_LOOKUP = np.array(
    [_character_class(chr(code)) for code in range(1 << 16)], np.uint8
)


def text_features(text: str) -> np.ndarray:
    """Compute language-agnostic features: character class ratios, repetition and lengths."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        _CHAR_CLASS_LOOKUP.take(code_points, mode="clip"), minlength=_N_CLASSES
    )
    words = text.split()
    lines = text.splitlines()
    utf8_bytes = text.encode()
    n_chars = max(len(text), 1)
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    duplicate_trigrams = max(len(words) - 2, 0) - len(
        set(zip(words, words[1:], words[2:]))
    )
    ratios = np.array(
        [
            *(class_counts / n_chars),
            sum(map(str.isalpha, words)) / n_words,
            sum(map(str.isupper, words)) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            (len(words) - len(word_counts)) / n_words,
            (max(word_counts.values(), default=1) - 1) / n_words,
            duplicate_trigrams / n_words,
            (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_chars,
            np.count_nonzero(
                (code_points[2:] == code_points[1:-1])
                & (code_points[2:] == code_points[:-2])
            )
            / n_chars,
            max(1 - len(zlib.compress(utf8_bytes, 1)) / max(len(utf8_bytes), 1), 0),
        ]
    )
    log_lengths = np.log([n_words, n_chars / n_words, n_chars / max(len(lines), 1)])
    return np.concatenate([ratios, np.sqrt(ratios), log_lengths])


_N_FEATURES = len(text_features(""))


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and the raw score that best separates positive from negative examples."""

    weights: np.ndarray
    boundary: float

    def merit(self, text: Column | str) -> Column:
        """Return the raw quality score of the full text, treating null as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_scores = [
                math.fsum(text_features(text.as_py()) * self.weights) for text in texts
            ]
            return pa.array(np.clip(raw_scores, -_MAX_RAW_SCORE, _MAX_RAW_SCORE))

        return map_slices(score_batch, to_valid_utf8(text), "double")


def fit_to_preferences(
    pairs: DataFrame, max_pairs: int = 80_000, penalty: float = 1.0
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` text pairs where ``preferred`` ranks above ``other``."""
    distinct_pairs = pairs.select("preferred", "other").distinct()
    pair_features = distinct_pairs.select(
        _extract_features("preferred").alias("won"),
        _extract_features("other").alias("lost"),
    )
    sample = pair_features.orderBy(xxhash64("won", "lost")).limit(max_pairs).toArrow()
    preferred = _to_feature_matrix(sample["won"])
    rejected = _to_feature_matrix(sample["lost"])
    return _fit_ranker(preferred - rejected, preferred, rejected, penalty)


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    pairs_per_doc: int = 8,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker on pairs where a document with ``label`` 1 ranks above one with ``label`` 0.

    Samples up to ``max_per_label`` documents per label and pairs each with the opposite label at
    least ``pairs_per_doc`` times. If either label has no examples, all texts get the same score.
    """
    examples = sample_labelled_examples(docs, labels, max_per_label)
    sample = examples.select(
        "key", "label", _extract_features("text").alias("features")
    ).toArrow()
    sample = sample.sort_by("key")
    features = _to_feature_matrix(sample["features"])
    is_positive = sample["label"].to_numpy() == 1
    positives = features[is_positive]
    negatives = features[~is_positive]
    n_pairs = (
        pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    rng = np.random.default_rng(0)
    preferred, rejected = (
        group[rng.permutation(n_pairs) % max(len(group), 1)]
        for group in (positives, negatives)
    )
    return _fit_ranker(preferred - rejected, positives, negatives, penalty)


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_fraction: float | None = None,
    columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``columns`` and a ``score`` from 0 to 1 for every row; below 0.5 means rejected.

    The score is the probability of outranking a document at the ``reject_fraction`` quantile of raw
    scores. The fraction defaults to the proportion of the corpus below the ranker's decision
    boundary, so nothing is rejected from a clean corpus. Tied documents get the same outcome and are
    kept if the tie spans the quantile. Null text is treated as empty, duplicate rows count towards
    the quantile, and empty input yields no rows.
    """
    scored = _score_documents(docs, struct(*columns), ranker, reject_fraction)
    with_score = col("row").withField("score", col("score"))
    return scored.select(with_score.alias("row")).select("row.*")


def drop_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with only their original columns."""
    scored = _score_documents(docs, struct("*"), ranker, reject_fraction)
    return scored.filter(col("score") >= 0.5).select("row.*")


def _extract_features(text_col: str) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return map_slices(extract_batch, to_valid_utf8(text_col), "array<double>")


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)


def _fit_ranker(
    differences: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    penalty: float,
) -> QualityRanker:
    if not len(differences):
        return QualityRanker(np.zeros(_N_FEATURES), 0.0)
    rms = np.sqrt(np.mean(differences**2, axis=0))
    weights = fit_logistic(
        differences, np.ones(len(differences)), 1 / (rms + 0.02), penalty
    )
    return QualityRanker(
        weights,
        _find_decision_threshold(
            np.sort(positives @ weights), np.sort(negatives @ weights)
        ),
    )


def _find_decision_threshold(
    positive_scores: np.ndarray, negative_scores: np.ndarray
) -> float:
    """Return the midpoint of the widest score gap among those that minimize misclassifications."""
    scores = np.union1d(positive_scores, negative_scores)
    previous_scores = np.append(scores[0] - 1, scores[:-1])
    errors = (
        np.searchsorted(positive_scores, scores)
        + len(negative_scores)
        - np.searchsorted(negative_scores, scores)
    )
    best_index = np.lexsort((previous_scores - scores, errors))[0]
    return float(previous_scores[best_index] + scores[best_index]) / 2


def _score_documents(
    docs: DataFrame, row: Column, ranker: QualityRanker, reject_fraction: float | None
) -> DataFrame:
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    raw_scores = materialize(
        docs.select(row.alias("row"), ranker.merit("text").alias("merit"))
    )
    histogram = (
        raw_scores.groupBy(floor(col("merit") * _HISTOGRAM_BINS_PER_UNIT))
        .count()
        .collect()
    )
    bin_indices, counts = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    bin_centers = (bin_indices + 0.5) / _HISTOGRAM_BINS_PER_UNIT
    if reject_fraction is None:
        reject_fraction = counts[bin_centers < ranker.boundary].sum() / max(
            counts.sum(), 1
        )
    threshold = _histogram_quantile(bin_centers, counts, reject_fraction)
    return raw_scores.select(
        "row", (1 / (1 + exp(threshold - col("merit")))).alias("score")
    )


def _histogram_quantile(
    bin_centers: np.ndarray, counts: np.ndarray, fraction: float
) -> float:
    """Return the midpoint between two bins with at most ``fraction`` of the total count below it."""
    if not len(bin_centers):
        return 0.0
    n_bins_below = np.searchsorted(
        np.cumsum(counts) / counts.sum(), fraction, side="right"
    )
    padded = np.concatenate([[bin_centers[0] - 1], bin_centers, [bin_centers[-1] + 1]])
    return float(padded[n_bins_below] + padded[n_bins_below + 1]) / 2
