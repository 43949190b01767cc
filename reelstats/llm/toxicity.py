"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (ACL 2012), using logistic loss so that scores are probabilities.
Each feature is an n-gram's count in the whole text, capped at three. Counts are not normalized by
length, so a few insults are not diluted in a long document. N-grams in the training sample are
counted on the executors, and all those significantly associated with the label are kept.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from reelstats.llm.columns import map_slices, to_valid_utf8
from reelstats.llm.training import (
    fit_sparse_logistic,
    sample_labelled_examples,
    sigmoid,
)

_SHORTEST, _LONGEST = 3, 7
_FREQUENT_NGRAM_COUNT = 3
_HASH_BITS = 24
_PREFILTER_SHIFT = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 1 << 16
_COUNT_BATCH_SIZE = 1 << 20
# Critical value of the G-test at p = 0.001. Very small samples use a lower threshold.
_G_TEST_CRITICAL_VALUE = 10.83
# A large scale leaves the intercept almost unregularized.
_INTERCEPT_SCALE = 10.0


@dataclass(frozen=True)
class NgramSet:
    """A model's vocabulary of n-gram hashes, sorted in ascending order."""

    hashes: np.ndarray

    def features(self, text: str) -> np.ndarray:
        """Return indices into ``hashes`` for the text's n-grams, once per occurrence, up to 3."""
        matches = np.zeros(0, np.int64)
        for hashes in _ngram_hashes(text):
            candidates = hashes[self._sieve.take(hashes >> _PREFILTER_SHIFT)]
            candidates.sort()
            indices = np.searchsorted(self.hashes, candidates)
            matches = np.concatenate(
                [matches, indices[self.hashes.take(indices, mode="clip") == candidates]]
            )
            matches.sort()
            tail = matches[_FREQUENT_NGRAM_COUNT:]
            matches = np.concatenate(
                [
                    matches[:_FREQUENT_NGRAM_COUNT],
                    tail[tail != matches[:-_FREQUENT_NGRAM_COUNT]],
                ]
            )
        return matches

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Small prefilter indexed by hash prefix that rejects most out-of-vocabulary n-grams."""
        prefilter = np.zeros(1 << _HASH_BITS - _PREFILTER_SHIFT, bool)
        prefilter[self.hashes >> _PREFILTER_SHIFT] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with an intercept and n-gram weights premultiplied by their log-count ratios."""

    ngrams: NgramSet
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, treating null as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            weight_sums = [
                self.weights[self.ngrams.features(text.as_py())].sum() for text in texts
            ]
            return pa.array(sigmoid(np.array(weight_sums) + self.intercept))

        return map_slices(score_batch, to_valid_utf8(text), "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    l2_penalty: float = 2.0,
) -> ToxicityModel:
    """Train on at most ``max_per_label`` documents for each ``label``, 1 (toxic) and 0 (clean).

    The model is fitted on the executors, using every n-gram that passes a G-test against the label.
    Other n-grams would only add noise, which accumulates in long texts that contain most of them.
    If either label has no examples, the returned model classifies every text as non-toxic.
    """
    examples = sample_labelled_examples(docs, labels, max_per_label)
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel(NgramSet(np.zeros(0, int)), np.zeros(0), -math.inf)
    selected = (
        _select_significant_ngrams(examples, label_counts[1], label_counts[0])
        .toArrow()
        .sort_by("ngram")
    )
    ngrams = NgramSet(selected["ngram"].to_numpy())
    intercept_index = len(selected)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        rows = (
            np.append(ngrams.features(text.as_py()), intercept_index) for text in texts
        )
        return pa.array([row.astype(np.int32).tobytes() for row in rows], pa.binary())

    feature_indices = map_slices(featurize_batch, col("text"), "binary").alias("places")
    train_df = examples.select((2 * col("label") - 1).alias("sign"), feature_indices)
    scales = np.append(selected["ratio"].to_numpy(), _INTERCEPT_SCALE)
    weights = fit_sparse_logistic(train_df, scales, l2_penalty)
    return ToxicityModel(ngrams, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column for every row, duplicates included, without a shuffle."""
    return docs.withColumn("score", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input schema."""
    return docs.filter(model.score("text") < threshold)


def _ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes of the lowercased, space-padded text, with control chars as spaces."""
    text = f" {text.lower()} "
    for start in range(0, len(text), _CHAR_BATCH_SIZE):
        chunk = text[start : start + _CHAR_BATCH_SIZE + _LONGEST - 1]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" ")
        )
        hashes_by_length = [code_points * _HASH_MULTIPLIER]
        for n in range(1, _LONGEST):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] ^ code_points[n:]) * _HASH_MULTIPLIER
            )
        chunk_hashes = [
            hashes[:_CHAR_BATCH_SIZE] for hashes in hashes_by_length[_SHORTEST - 1 :]
        ]
        yield np.concatenate(chunk_hashes) >> (32 - _HASH_BITS)


def _select_significant_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return each ``ngram`` that passes the G-test, with its smoothed log-count ``ratio``."""
    n = n_toxic + n_clean

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.min_scalar_type(n))
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                # NumPy increments a repeated index only once, so this counts document frequency.
                counts[label][np.concatenate(list(_ngram_hashes(text.as_py())))] += 1
        for start in range(0, 1 << _HASH_BITS, _COUNT_BATCH_SIZE):
            seen = start + np.flatnonzero(
                counts[:, start : start + _COUNT_BATCH_SIZE].any(axis=0)
            )
            clean, toxic = counts[:, seen].astype(np.int32)
            yield pa.record_batch({"ngram": seen, "clean": clean, "toxic": toxic})

    partial_counts = examples.select("label", "text").mapInArrow(
        count_ngrams, "ngram long, clean int, toxic int"
    )
    totals = partial_counts.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    clean, toxic = col("clean"), col("toxic")

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            zeroifnull(count * log(count / trials))
            for count in (successes, trials - successes)
        )

    per_label_ll = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    g_statistic = 2 * (per_label_ll - log_likelihood(clean + toxic, n))
    # Smooth with one pseudocount, split between the labels in proportion to their sizes.
    ratio = log((toxic / n_toxic + 1 / n) / (clean / n_clean + 1 / n))
    significant = totals.filter(
        g_statistic >= min(_G_TEST_CRITICAL_VALUE, 2 * min(n_toxic, n_clean))
    )
    return significant.select("ngram", ratio.alias("ratio"))
