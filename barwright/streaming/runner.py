"""Run streaming jobs on file sources and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barwright.files import HadoopFileSystem
from barwright.operators.partitioning import SHUFFLE_SETTING, count_scan_partitions
from barwright.workspace import COMPACT_WRITE_OPTIONS, scratch_folder

# A streaming job takes an input stream and returns the writer for its output.
StreamJob = Callable[[DataFrame], DataStreamWriter]

# Number of arrival values that `replay` samples to choose its batch boundaries.
_BOUNDARY_SAMPLE_SIZE = 256

# Several jobs accept arbitrarily late rows and so never evict state. RocksDB keeps it off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_stream(
    stream: DataFrame,
    job: StreamJob,
    checkpoint_path: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a job from its checkpoint, either on the available data or indefinitely at an interval.

    State is stored in RocksDB unless the session configures another state store.

    Args:
        stream: The input streaming DataFrame.
        job: The streaming job to run on it.
        checkpoint_path: The shared folder for the job's offsets and state.
        every: A trigger interval such as "1 minute". If omitted, the job stops once caught up.
        state_partitions: The number of state partitions, by default the shuffle partition count.
            Each is saved in every micro-batch, and the number is fixed when the job first starts.
    """
    writer = job(stream)
    conf = stream.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_SETTING)
    unset_keys = [key for key in _STATE_STORE_CONFIG if conf.get(key, None) is None]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    try:
        # A query copies the session config at startup, so the overrides can then be reverted.
        conf.set(SHUFFLE_SETTING, state_partitions or original_partitions)
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONFIG[key])
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        conf.set(SHUFFLE_SETTING, original_partitions)
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(df: DataFrame, arrival: Column, job: StreamJob, batches: int = 3) -> None:
    """Replay stored rows through a job in numeric `arrival` order, for a backtest or backfill.

    The rows are written as files in `batches` batches of roughly equal size. The job restarts
    from its checkpoint for each batch, just as a scheduled run would.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    sample = sorted(
        row[0]
        for row in df.select(arrival).orderBy(F.rand(0)).take(_BOUNDARY_SAMPLE_SIZE)
    )
    boundaries = [
        sample[len(sample) * i // batches] for i in range(1, batches) if sample
    ]
    batch_col = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    with scratch_folder(spark, "replay") as scratch:
        writer = df.withColumn("delivery", batch_col).write.options(
            **COMPACT_WRITE_OPTIONS
        )
        writer.parquet(f"{scratch}/waiting", partitionBy="delivery")
        staged_df = spark.read.schema(df.schema).parquet(f"{scratch}/waiting")
        num_partitions = max(
            count_scan_partitions(staged_df) // batches,
            spark.sparkContext.defaultParallelism,
        )
        for batch_id in range(batches):
            if fs.exists(staged_path := f"{scratch}/waiting/delivery={batch_id}"):
                fs.move(staged_path, f"{scratch}/inbox/{batch_id}")
                stream = read_file_stream(spark, f"{scratch}/inbox", df.schema)
                run_stream(
                    stream, job, f"{scratch}/progress", state_partitions=num_partitions
                )
