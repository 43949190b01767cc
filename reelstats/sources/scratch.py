"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts a long lineage and tells Spark its true size. Each
application works in a new subfolder, which it removes when it exits.
"""

import atexit
import tempfile
import threading
import uuid
from contextlib import suppress
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from reelstats.session import run_concurrently, is_local
from reelstats.sources.files import join_path, resolve_path

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside this application's scratch directory."""
    shared_dir = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = join_path(
                shared_dir, f"reelstats-{uuid.uuid4().hex}"
            )
            atexit.register(
                _remove_run_folder, *resolve_path(spark, _run_folders[run_key])
            )
        return join_path(_run_folders[run_key], f"{name}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory now. Unsaved results become unreadable."""
    with _lock:
        for run_key in [
            key for key in _run_folders if key[0] == spark.sparkContext.applicationId
        ]:
            _remove_run_folder(*resolve_path(spark, _run_folders.pop(run_key)))


def _remove_run_folder(store, path) -> None:
    """Delete ``path`` on a best-effort basis, so cleanup cannot fail a job that has published."""
    with suppress(Py4JError, ConnectionError):
        store.delete(path, True)
