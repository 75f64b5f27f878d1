"""Collect per-stage row counts from Spark's input, shuffle and output metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def measure_output_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the number of rows each stage shuffled or wrote."""
    return _collect_stage_metrics(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def measure_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the number of rows each stage read from files."""
    return _collect_stage_metrics(spark, lambda stage: stage.inputRecords())


@contextmanager
def _collect_stage_metrics(
    spark: SparkSession, count: Callable[..., int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Spark evicts skipped stages from the status store first, and those processed no rows.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    counts.extend(map(count, map(store.lastStageAttempt, stage_ids)))
