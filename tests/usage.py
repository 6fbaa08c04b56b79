"""Measure the shuffle, output and memory usage of a block of code from Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Collect shuffle and output totals, and peak task memory, for the jobs run in the block.

    The yielded `ResourceUsage` is only populated when the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.addJobTag(job_tag)
    try:
        yield usage
    finally:
        sc.removeJobTag(job_tag)

    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            not (stage_info := tracker.getStageInfo(stage_id))
            or not stage_info.numCompletedTasks
        ):
            continue
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.shuffled_bytes += stage.shuffleWriteBytes()
        usage.written_bytes += stage.outputBytes()
        if stage.peakExecutionMemory() > usage.task_memory:
            tasks = jvm_sc.statusStore().taskList(
                stage_id, stage.attemptId(), stage.numTasks()
            )
            memory_peaks = [
                task.taskMetrics().get().peakExecutionMemory()
                for task in as_java(tasks)
            ]
            usage.task_memory = max(usage.task_memory, *memory_peaks)
