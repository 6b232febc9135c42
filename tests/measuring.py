"""Helpers for measuring the shuffle and input metrics of Spark jobs in tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by a local Spark session so far."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return jvm_sc.statusStore().executorList(True).head().totalShuffleWrite()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows that its jobs read from files."""
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
