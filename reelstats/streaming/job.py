"""Base classes for streaming jobs with checkpointing and exactly-once micro-batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.session import is_local
from reelstats.sources.files import join_path
from reelstats.sources.stored_table import AppendTable, KeyedTable

# There is no watermark, so state never expires and must be kept on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``folder``.

    On restart, Spark replays the last unfinished micro-batch with the same batch ID. The tables
    track committed batches, so restarting on the same directory neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
        )
        with _query_start_lock, _apply_state_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations, stateless or stateful, that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""

    def _keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, join_path(self.folder, name), schema, tuple(keys))

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, join_path(self.folder, name), schema)


class StatefulJob(StreamJob):
    """A job with a stateful ``transform`` that writes updated rows to a single ``table``."""

    table: KeyedTable | AppendTable

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write the batch, or if already committed, run it into a no-op sink to rebuild state."""
        if label in self.table.labels():
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, label)

    @abstractmethod
    def write(self, updates_df: DataFrame, label: str) -> None:
        """Write the state rows updated by one micro-batch."""


def drop_nearby_duplicates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so that a hot key cannot overload one stateful task."""

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(dedupe_batches, stream_df.schema)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # The default of 200 shuffle partitions would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
