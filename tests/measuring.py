"""Collect input and shuffle metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IoMetrics:
    """Input rows, shuffle write rows and bytes, and the maximum shuffle rows read by a single task."""

    rows: int = 0
    largest_task: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[IoMetrics]:
    """Yield an ``IoMetrics`` that is populated when the block exits."""
    scala_sc = spark.sparkContext._jsc.sc()
    io_metrics = IoMetrics()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    yield io_metrics
    scala_sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, scala_sc.dagScheduler().nextStageId()):
        if not spark.sparkContext.statusTracker().getStageInfo(stage_id):
            continue
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        io_metrics.rows += stage.inputRecords()
        io_metrics.shuffled_rows += stage.shuffleWriteRecords()
        io_metrics.shuffled_bytes += stage.shuffleWriteBytes()
        tasks = scala_sc.statusStore().taskList(stage_id, 0, 1000)
        for task_metrics in (tasks.apply(n).taskMetrics() for n in range(tasks.size())):
            if task_metrics.isDefined():
                shuffle_rows_read = (
                    task_metrics.get().shuffleReadMetrics().recordsRead()
                )
                io_metrics.largest_task = max(
                    io_metrics.largest_task, shuffle_rows_read
                )
