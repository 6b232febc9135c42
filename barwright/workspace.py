"""Working folders under `spark.checkpoint.dir`, which every executor can reach."""

from __future__ import annotations

import functools
import tempfile
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barwright.files import HadoopFileSystem

# Dictionary-encoding numeric columns is not worth the write time for a short-lived copy.
FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#symbol": "true",
}

# For files that are written repeatedly or that hold an entire input.
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}

_materialized_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for results that outlive the call, such as a table that is read back."""
    return HadoopFileSystem(spark).new_folder(f"{get_checkpoint_folder(spark)}/{label}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and delete it on exit."""
    fs = HadoopFileSystem(spark)
    folder = fs.new_folder(f"{get_checkpoint_folder(spark)}/{label}")
    try:
        yield folder
    finally:
        fs.discard(folder)


def materialize(
    df: DataFrame, path: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to Parquet, by default in a new work folder, and read it back.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate
    sizes and column pruning downstream. In a micro-batch, pass the application's `spark`,
    because a streaming query's session may have adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    path = path or create_work_folder(spark, "rows")
    df.write.options(**FAST_WRITE_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` came directly from `materialize`, making another copy redundant."""
    return df in _materialized_dfs


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._files = HadoopFileSystem(spark)
        self._prefix = f"{get_checkpoint_folder(spark)}/step"
        self._newest: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which `df` may be derived from."""
        folder = self._files.new_folder(self._prefix)
        materialized_df = materialize(df, folder)
        self.discard()
        self._newest = folder
        return materialized_df

    def discard(self) -> None:
        """Delete the latest checkpoint. Call this only once nothing reads from it."""
        if self._newest:
            self._files.discard(self._newest)
            self._newest = None


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="barwright-")
