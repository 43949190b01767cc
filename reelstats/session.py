"""Helpers for creating a Spark session and sharing it between independent actions."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "reelstats",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for batch jobs. These settings do not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
