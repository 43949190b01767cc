"""Holdout splits and evaluation of models against their baselines."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from reelstats.sources.outputs import publish_tables

# By default, ratings at or after this timestamp and ids with this suffix are excluded from training.
HOLDOUT_START = datetime(2023, 10, 1, tzinfo=timezone.utc)
HOLDOUT_SUFFIX = "7"

_log = logging.getLogger(__name__)


def split_by_time(ratings: DataFrame, start: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``start`` and rows at or after it, dropping null timestamps."""
    is_before = col("ts") < lit(start)
    return ratings.filter(is_before), ratings.filter(~is_before)


def evaluation_columns(
    metric: str, model: Column, baseline: Column, n_cases: Column
) -> list[Column]:
    """Return the columns of the single-row ``evaluation`` table that every model publishes."""
    return [
        lit(metric).alias("metric"),
        model.cast("double").alias("model"),
        baseline.cast("double").alias("baseline"),
        zeroifnull(n_cases).cast("bigint").alias("n_cases"),
    ]


def publish_with_evaluation(
    output_dir: str, name: str, df: DataFrame, evaluation: DataFrame
) -> DataFrame:
    """Publish the model output ``df`` as ``name`` with its ``evaluation``, and log the metrics."""
    published = publish_tables(output_dir, evaluation=evaluation, **{name: df})
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s is %s, baseline %s, over %d cases", *published["evaluation"].first()
        )
    return published[name]
