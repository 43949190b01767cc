"""Shared training utilities for the text classifiers: bounded sampling and logistic regression."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, broadcast, col, xxhash64

from reelstats.llm.columns import to_valid_utf8
from reelstats.llm.minhash import shingle_hashes
from reelstats.sources.scratch import materialize

_ROW_BATCH_SIZE = 512
_ROWS_PER_TASK = 3000
_LBFGS_HISTORY_SIZE = 12
# Multiples of this step sum exactly as doubles, so totals do not depend on the partitioning.
_QUANTIZATION_STEP = 2.0**-30


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label as ``key``, ``label`` and full ``text``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other rows, and ids with conflicting
    labels, are ignored. Ids are sampled by hash and broadcast to avoid shuffling the corpus. An id
    with several texts uses the lexicographically smallest. Examples are deduplicated per label on
    ``key``, the minimum shingle hash, which exact duplicates and most near duplicates share.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched = labels_by_id.join(docs.select("doc_id").distinct(), "doc_id")
    negatives, positives = (
        matched.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    min_text = F.min("text").alias("text")
    label = col("label").cast("int").alias("label")
    texts = (
        sampled.withColumn("text", to_valid_utf8("text"))
        .groupBy("doc_id", label)
        .agg(min_text)
    )
    dedup_key = array_min(shingle_hashes("text")).alias("key")
    return materialize(texts.groupBy(dedup_key, "label").agg(min_text))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    signs: np.ndarray,
    scales: np.ndarray,
    l2_penalty: float,
    max_iter: int = 200,
) -> np.ndarray:
    """Return weights that minimize the logistic loss of ``features @ weights`` against ``signs``.

    Runs L-BFGS on ``features * scales``, with ``l2_penalty`` applied to the scaled features'
    weights. Rows are cast to doubles one batch at a time, so they can be stored as bytes.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty * weights @ weights / 2
        gradient = l2_penalty * weights
        for start in range(0, len(features), _ROW_BATCH_SIZE):
            batch = features[start : start + _ROW_BATCH_SIZE].astype(float)
            batch_signs = signs[start : start + _ROW_BATCH_SIZE]
            margins = batch_signs * (batch @ (weights * scales))
            loss += np.logaddexp(0, -margins).sum()
            gradient -= scales * ((batch_signs * sigmoid(-margins)) @ batch)
        return loss, gradient

    return _minimize_lbfgs(objective, len(scales), max_iter) * scales


def fit_sparse_logistic(
    df: DataFrame, scales: np.ndarray, l2_penalty: float, max_iter: int = 200
) -> np.ndarray:
    """Distributed version of ``fit_logistic`` for sparse count features kept on the executors.

    Each row has a ``sign`` and ``places``: packed 32-bit feature indices, each repeated once per
    occurrence. Each task returns only its partial loss and gradient.
    """
    df = materialize(df.select("sign", "places"))
    df = df.coalesce(1 + df.count() // _ROWS_PER_TASK)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        evaluate_partition = partial(_loss_and_gradient, weights * scales)
        partials = df.mapInArrow(
            evaluate_partition, "loss double, gradient binary"
        ).collect()
        loss = math.fsum(row.loss for row in partials)
        gradient = sum(np.frombuffer(row.gradient) for row in partials)
        return (
            loss + l2_penalty * weights @ weights / 2,
            scales * gradient + l2_penalty * weights,
        )

    return _minimize_lbfgs(objective, len(scales), max_iter) * scales


def _loss_and_gradient(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loss, gradient = 0.0, np.zeros(len(weights))
    for batch in batches:
        signs = batch["sign"].to_numpy()
        rows = [np.frombuffer(row.as_buffer(), np.int32) for row in batch["places"]]
        margins = signs * np.array([weights.take(row).sum() for row in rows])
        loss += _quantize(np.logaddexp(0, -margins)).sum()
        for row, residual in zip(rows, _quantize(signs * sigmoid(-margins))):
            np.subtract.at(gradient, row, residual)
    yield pa.record_batch({"loss": [loss], "gradient": [gradient.tobytes()]})


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _minimize_lbfgs(objective: Callable, n_features: int, max_iter: int) -> np.ndarray:
    """Minimize ``objective``, which maps weights to (loss, gradient), with L-BFGS from zero."""
    weights, history = np.zeros(n_features), []
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= 1e-7 * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) <= 0:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_diff)]
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: list) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
