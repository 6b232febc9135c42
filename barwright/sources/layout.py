"""Time-based partition layout for Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barwright import schemas
from barwright.files import HadoopFileSystem
from barwright.functions import clock
from barwright.operators.partitioning import get_shuffle_partitions
from barwright.workspace import COMPACT_WRITE_OPTIONS

# Spark config key for the partition granularity of new tables, and its allowed values.
PERIOD_CONFIG_KEY = "spark.barwright.partitionPeriod"
PERIODS = ("day", "week", "month", "quarter", "year")

# Matches a partition directory name, capturing the period and its start date.
PARTITION_NAME_PATTERN = re.compile(rf"({'|'.join(PERIODS)})=(\d{{4}}-\d\d-\d\d)")

# Scan column holding each row's source file path, relative to the table directory.
FILE_COLUMN = "stored_in"

# Scan column holding each row's index within its file, added by `PartitionLayout.numbered`.
ROW_INDEX_COLUMN = "stored_at"

# Each period is hashed into one symbol bucket per this many shuffle partitions.
_PARTITIONS_PER_BUCKET = 32

# Timestamps outside these bounds are clamped to the first or last partition, so corrupt
# values cannot fail a write or create an unbounded number of partitions.
_MIN_TIME_MS = clock.epoch_ms(datetime(1970, 1, 1, tzinfo=UTC))
_MAX_TIME_MS = clock.epoch_ms(datetime(2200, 1, 1, tzinfo=UTC))


class PartitionLayout:
    """Reads and writes folders of partitions such as `month=2024-01-01`, sorted by key.

    The period is the one that the table at `path` already uses, else the configured one.
    Without a time column the files lie directly in the folder and count as one period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time_column: str | None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.files = HadoopFileSystem(spark)
        self._keys = keys
        self._time_column = time_column
        partition_matches = filter(
            None, map(PARTITION_NAME_PATTERN.fullmatch, self.files.names(path))
        )
        configured_period = spark.conf.get(PERIOD_CONFIG_KEY, "month")
        self._period = next(
            (match[1] for match in partition_matches), configured_period
        )
        if self._period not in PERIODS:
            raise ValueError(
                f"{PERIOD_CONFIG_KEY} must be one of {PERIODS}, got {configured_period!r}"
            )
        self._row_period = self._period_of(time_column or 0)

    def is_partitioned(self, folder: str) -> bool:
        """Return whether there is a time column and the folder contains only partitions."""
        names = self.files.names(folder)
        return self._time_column is not None and all(
            map(PARTITION_NAME_PATTERN.fullmatch, names)
        )

    def file_names(self, folder: str, since: clock.TimeLike | None = None) -> list[str]:
        """List data file paths relative to `folder`, or `[""]` if it is itself a file."""
        if self.files.is_file(folder):
            return [""]
        names, min_period = [], ""
        if since is not None:
            (min_period,) = self.spark.range(1).select(self._period_of(since)).first()
        for name in self.files.names(folder):
            if not (match := PARTITION_NAME_PATTERN.fullmatch(name)):
                names.append(name)
            elif match[2] >= min_period:
                names += [
                    f"{name}/{file_name}"
                    for file_name in self.files.names(f"{folder}/{name}")
                ]
        return names

    def scan(self, folder: str, periods: Sequence[str] | None = None) -> DataFrame:
        """Read a folder with period and file columns, pruning the file listing to `periods`."""
        names = self.files.names(folder)
        if not all(map(PARTITION_NAME_PATTERN.fullmatch, names)):
            return self.scan_files(folder, [""])
        if periods is not None:
            names = [
                name
                for name in names
                if PARTITION_NAME_PATTERN.fullmatch(name)[2] in periods
            ]
        return self.scan_files(folder, names)

    def scan_files(self, folder: str, names: Sequence[str]) -> DataFrame:
        """Read the given files or partitions of a folder, adding period and file columns."""
        if not names:
            empty_df = schemas.create_empty_df(self.spark, self.schema)
            return self.with_period(empty_df).withColumn(FILE_COLUMN, F.lit(""))
        paths = [f"{folder}/{name}" for name in names]
        file_name = F.col("_metadata.file_name")
        if not PARTITION_NAME_PATTERN.match(names[0]):
            unpartitioned_df = self.spark.read.schema(self.schema).parquet(*paths)
            return self.with_period(unpartitioned_df.withColumn(FILE_COLUMN, file_name))
        read_schema = StructType(
            [*self.schema, StructField(self._period, schemas.STRING)]
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", folder)
            .parquet(*paths)
        )
        relative_path = F.concat(
            F.lit(f"{self._period}="), self._period, F.lit("/"), file_name
        )
        return df.withColumn(FILE_COLUMN, relative_path)

    def numbered(self, scan_df: DataFrame) -> DataFrame:
        """Add each row's index within its source file."""
        return scan_df.withColumn(
            ROW_INDEX_COLUMN,
            F.expr("_metadata.row_index" if scan_df.inputFiles() else "0L"),
        )

    def rows_of(self, scan_df: DataFrame) -> DataFrame:
        """Drop the period and file columns from a scan."""
        return scan_df.drop(self._period, FILE_COLUMN)

    def between(
        self,
        scan_df: DataFrame,
        since: clock.TimeLike | None,
        until: clock.TimeLike | None,
    ) -> DataFrame:
        """Filter a scan to the time range [`since`, `until`)."""
        if since is not None:
            scan_df = scan_df.filter(F.col(self._period) >= self._period_of(since))
            scan_df = scan_df.filter(
                F.col(self._time_column) >= clock.to_millis_column(since)
            )
        if until is not None:
            scan_df = scan_df.filter(F.col(self._period) <= self._period_of(until))
            scan_df = scan_df.filter(
                F.col(self._time_column) < clock.to_millis_column(until)
            )
        return self.rows_of(scan_df)

    def within(self, scan_df: DataFrame, periods: Sequence[str]) -> DataFrame:
        """Filter a scan to the given periods."""
        return self.rows_of(scan_df.filter(F.col(self._period).isin(list(periods))))

    def with_period(self, df: DataFrame) -> DataFrame:
        """Add the period column, in the same format as a scan."""
        return df.withColumn(self._period, self._row_period)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the sorted start dates of the distinct periods in `df`."""
        return sorted(
            row[0] for row in df.select(self._row_period).distinct().collect()
        )

    def sharing_period(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match `other_df` on symbol and period."""
        join_keys = ["symbol", self._period]
        keys_df = self.with_period(other_df).select(join_keys).distinct()
        return (
            self.with_period(df)
            .join(keys_df, join_keys, "left_semi")
            .drop(self._period)
        )

    def writer(self, df: DataFrame, copied: DataFrame | None = None) -> DataFrameWriter:
        """Build a writer for this layout. `copied` rows are already clustered and skip the shuffle."""
        df = self._gathered(schemas.conform_to_schema(df, self.schema))
        if copied is not None:
            df = df.unionByName(schemas.conform_to_schema(copied, self.schema))
        if self._time_column is None:
            return df.write.options(**COMPACT_WRITE_OPTIONS)
        sorted_df = self.with_period(df).sortWithinPartitions(self._period, *self._keys)
        return sorted_df.write.options(**COMPACT_WRITE_OPTIONS).partitionBy(
            self._period
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        if self._time_column is None:
            return df
        # Each (symbol, period) is written to one file, unless rebalancing splits its bucket.
        num_buckets = max(
            1, get_shuffle_partitions(self.spark) // _PARTITIONS_PER_BUCKET
        )
        return (
            self.with_period(df)
            .withColumn("bucket", F.pmod(F.xxhash64(self._keys[0]), num_buckets))
            .hint("rebalance", self._period, "bucket")
            .drop(self._period, "bucket")
        )

    def _period_of(self, time: clock.TimeLike) -> Column:
        clamped_ms = F.least(
            F.greatest(clock.to_millis_column(time), F.lit(_MIN_TIME_MS)),
            F.lit(_MAX_TIME_MS),
        )
        date = clock.utc_date(clamped_ms)
        return (date if self._period == "day" else F.trunc(date, self._period)).cast(
            "string"
        )
