"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

_COPY_BUFFER_BYTES = 1 << 20


def join_path(directory: str, *names: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([directory.rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if a file or directory exists at ``path``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; ask for overwrite to replace it")


def refuse_to_replace(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if ``source`` is the ``output`` directory or is nested under it."""
    source_uri, output_uri = (
        resolve_path(spark, path)[1].toString().rstrip("/") for path in (source, output)
    )
    if f"{source_uri}/".startswith(f"{output_uri}/"):
        raise ValueError(f"the output {output} would replace the input {source}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones that Spark's readers skip."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def supports_native_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` has native concat, like HDFS's zero-copy one."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


@contextmanager
def spliced(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a temporary directory for part files, then natively concatenate them to ``target``."""
    parts_dir = f"{target}-parts-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, parts_dir)
    try:
        yield parts_dir
        parts = (
            resolve_path(spark, join_path(parts_dir, name))[1]
            for name in list_names(spark, parts_dir)
        )
        non_empty_parts = [part for part in parts if fs.getFileStatus(part).getLen()]
        _, merged_path = resolve_path(spark, join_path(parts_dir, "whole"))
        fs.create(merged_path, False).close()
        if non_empty_parts:
            path_class = spark._jvm.org.apache.hadoop.fs.Path
            sources = spark.sparkContext._gateway.new_array(
                path_class, len(non_empty_parts)
            )
            sources[:] = non_empty_parts
            fs.concat(merged_path, sources)
        _move(fs, merged_path, resolve_path(spark, target)[1])
    finally:
        fs.delete(hadoop_path, True)


def concatenate(spark: SparkSession, directory: str, target: str) -> None:
    """Copy the bytes of a directory's files, in name order, into a single new file."""
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    fs, target_path = resolve_path(spark, target)
    with closing(fs.create(target_path, False)) as output_stream:
        for name in list_names(spark, directory):
            part_fs, part_path = resolve_path(spark, join_path(directory, name))
            with closing(part_fs.open(part_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


@contextmanager
def published(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    On failure, nothing is published and existing output is left unchanged. Each attempt uses a
    unique staging path, so files left by a killed run never affect the next one. Overwritten
    output is not deleted: it is backed up in a ``_replaced`` directory next to ``path``.
    """
    recover_interrupted_publish(spark, path)
    fs, target = resolve_path(spark, path)
    parent = target.getParent().toString()
    name = target.getName()
    attempt_id = (
        f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )
    _, staging_path = resolve_path(spark, join_path(parent, f"_pending-{attempt_id}"))
    _, backup_path = resolve_path(spark, join_path(parent, REPLACED_FOLDER, attempt_id))

    if not overwrite:
        raise_if_exists(spark, path)
    try:
        yield staging_path.toString()
        if not overwrite:
            raise_if_exists(spark, path)
        elif fs.exists(target):
            _move(fs, target, backup_path)
        _move(fs, staging_path, target)
    except BaseException:
        if fs.exists(backup_path) and not fs.exists(target):
            _move(fs, backup_path, target)
        fs.delete(staging_path, True)
        raise


def list_replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the backup paths of previous versions of ``path``, oldest first."""
    _, target = resolve_path(spark, path)
    backup_dir = join_path(target.getParent().toString(), REPLACED_FOLDER)
    attempt_pattern = re.compile(
        rf"{re.escape(target.getName())}-\d{{8}}T\d{{6}}-[0-9a-f]{{12}}"
    )
    fs, hadoop_path = resolve_path(spark, backup_dir)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = sorted(status.getPath().getName() for status in statuses)
    return [
        join_path(backup_dir, name) for name in names if attempt_pattern.fullmatch(name)
    ]


def recover_interrupted_publish(spark: SparkSession, path: str) -> None:
    """Complete a publish that was killed after moving the previous output to its backup path.

    The staged output is fully written by that point, so it is safe to rename it to ``path``.
    """
    fs, target = resolve_path(spark, path)
    for backup_path in (
        [] if fs.exists(target) else reversed(list_replaced_versions(spark, path))
    ):
        attempt_id = backup_path.rpartition("/")[2]
        _, staging_path = resolve_path(
            spark, join_path(target.getParent().toString(), f"_pending-{attempt_id}")
        )
        if fs.exists(staging_path):
            _move(fs, staging_path, target)
            return


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within the same file system."""
    _move(*resolve_path(spark, source), resolve_path(spark, destination)[1])


def _move(fs, source, destination) -> None:
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {source} to {destination}")
