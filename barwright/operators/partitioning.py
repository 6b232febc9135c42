"""Repartitioning helpers for stages that are expensive relative to their input size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    configured = spark.conf.get(SHUFFLE_SETTING)
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def count_scan_partitions(df: DataFrame) -> int:
    """Return the partition count of a DataFrame that has no shuffles, without running a job."""
    return df.rdd.getNumPartitions()


@contextmanager
def splitting_scans(spark: SparkSession, splits: int) -> Iterator[None]:
    """Temporarily have Spark target at least `splits` partitions per file scan."""
    configured = spark.conf.get(_SPLITS_SETTING, None)
    current_splits = int(configured or spark.sparkContext.defaultParallelism)
    spark.conf.set(_SPLITS_SETTING, max(current_splits, splits))
    try:
        yield
    finally:
        if configured is None:
            spark.conf.unset(_SPLITS_SETTING)
        else:
            spark.conf.set(_SPLITS_SETTING, configured)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by `keys` across all shuffle partitions.

    Adaptive query execution coalesces partitions by byte size, which hurts before a step that
    explodes rows or is expensive per row. An explicit partition count prevents coalescing.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions, else return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * count_scan_partitions(df) <= parallelism
        else df
    )
