"""A keyed, time-partitioned Parquet table whose writes are safe to interrupt and retry."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.functions import clock
from barwright.operators.audit import compute_symbol_extents
from barwright.operators.bars import filter_rows_since
from barwright.operators.merge import upsert_rows
from barwright.operators.partitioning import splitting_scans
from barwright.sources.file_index import FileIndex, select_latest_files, write_index
from barwright.sources.layout import (
    FILE_COLUMN,
    PARTITION_NAME_PATTERN,
    PartitionLayout,
)
from barwright.sources.row_marks import build_row_bitmaps, flag_marked_rows
from barwright.sources.staging import StagedWrite
from barwright.workspace import is_materialized, materialize, scratch_folder

logger = logging.getLogger(__name__)

# Takes the matched target rows and the source rows, and returns the rows to store for those keys.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Unmatched rows in files below this size are shuffled with the source to avoid tiny output files.
_SMALL_FILE_BYTES = 128 << 10

# Input size per copy task. Tasks sort their rows, which takes about 10x the file size in memory.
_COPY_TASK_BYTES = 32 << 20

# Maximum number of bitmasks to broadcast: about 50 MB, enough for any merge into 256 million
# stored rows. Above this, fall back to a shuffle join.
_BROADCAST_MASKS = 4_000_000


class ParquetTable:
    """A single-writer table of standard Parquet partitions with one row per key.

    A merge rewrites only the files containing matched keys, once each. Every write is staged
    first. A failure during staging leaves the table unchanged. After a later failure, readers
    use the staged files until the next write publishes them.

    Args:
        spark: The session to read and write with.
        path: The table directory. A missing path is treated as an empty table. Unpartitioned
            Parquet files are read as is, and partitioned by the first upsert.
        schema: The table schema. Columns missing from older files are read as null.
        keys: The primary key columns.
        time_column: The key column to partition by, in epoch milliseconds, or None for an
            unpartitioned table.
        indexed: Whether writes record per-file symbol statistics, which let `extents` and
            reads by symbol avoid a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = schemas.BAR_KEY,
        time_column: str | None = "open_time",
        indexed: bool = False,
    ) -> None:
        if time_column is not None and time_column not in keys:
            raise ValueError(
                f"{time_column} partitions the table, so it must be a key column"
            )
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._time_column = time_column
        self._indexed = indexed
        self._layout = PartitionLayout(spark, path, schema, keys, time_column)
        self._files = self._layout.files
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        """Return whether the table exists or has a pending write."""
        return self._files.exists(self.path) or bool(self._unfinished_writes())

    def read(
        self, since: clock.TimeLike | None = None, until: clock.TimeLike | None = None
    ) -> DataFrame:
        """Read the rows in [`since`, `until`). Both bounds are pushed down to the scan."""
        return self._layout.between(self._scan(), since, until)

    def read_around(self, times_df: DataFrame) -> DataFrame:
        """Read every partition that covers a value in the time column of `times_df`."""
        periods = self._layout.periods_of(times_df)
        return self._layout.within(self._scan(periods), periods)

    def read_beside(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `keys` on symbol and partition."""
        layout = self._layout

        def prune_files(files_df: DataFrame) -> DataFrame:
            return layout.sharing_period(
                files_df.withColumn(self._time_column, F.col("min_ts")), keys
            )

        return layout.within(self._scan_needed(prune_files), layout.periods_of(keys))

    def read_since(self, start_times_df: DataFrame) -> DataFrame:
        """Read each symbol in `start_times_df` (symbol, since) from its start time onward."""

        def prune_files(files_df: DataFrame) -> DataFrame:
            return files_df.join(
                start_times_df.select("symbol", "since"), "symbol"
            ).filter("max_ts >= since")

        (min_since,) = start_times_df.agg(F.min("since")).first()
        return filter_rows_since(
            self._layout.between(self._scan_needed(prune_files), min_since, None),
            start_times_df,
        )

    def read_newest(
        self, count: int, until: clock.TimeLike, symbol: str | None = None
    ) -> DataFrame:
        """Read a superset of the latest `count` rows before `until`, for one or every symbol."""

        def prune_files(files_df: DataFrame) -> DataFrame:
            if symbol is not None:
                files_df = files_df.filter(F.col("symbol") == symbol)
            return select_latest_files(files_df, count, clock.to_millis_column(until))

        return self._layout.between(self._scan_needed(prune_files), None, until)

    def read_with_lead(self, start_times_df: DataFrame, count: int) -> DataFrame:
        """Read a superset of the `read_since` rows plus `count` lookback rows per symbol."""

        def prune_files(files_df: DataFrame) -> DataFrame:
            files_df = files_df.join(start_times_df.select("symbol", "since"), "symbol")
            in_range_df = files_df.filter("max_ts >= since").select(FILE_COLUMN)
            return in_range_df.union(
                select_latest_files(files_df, count, F.col("since"))
            )

        return self._layout.rows_of(self._scan_needed(prune_files))

    def extents(self) -> DataFrame:
        """Return the minimum time, maximum time and row count for each symbol."""
        return self.digested_extents().drop("digest")

    def digested_extents(self) -> DataFrame:
        """Return `extents` with a `digest` of each symbol's rows, or null if the index has none."""
        if self._unfinished_writes():
            return compute_symbol_extents(self.read()).withColumn(
                "digest", F.lit(None).cast("long")
            )
        return FileIndex(self._layout, self.path).extents()

    def replace(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the table with `rows`.

        `shuffle` can be disabled for a file scan. Each task then writes one file per period it reads.
        """
        with self._writing() as write:
            if shuffle:
                self._replace(write, rows)
                return
            input_bytes = sum(
                self._files.size(unquote(uri)) for uri in rows.inputFiles()
            )
            with splitting_scans(self.spark, input_bytes // _COPY_TASK_BYTES):
                self._replace(write, rows.limit(0), copied=rows)

    def upsert(self, source_df: DataFrame) -> bool:
        """Insert rows with new keys and update the supplied columns of existing rows.

        `source_df` must have one row per key. Returns False without writing if it is empty.
        """
        has_all_columns = set(source_df.columns) == set(self.schema.names)

        def upsert_matched(target_df: DataFrame, rows: DataFrame) -> DataFrame:
            # Skip reading the target rows when the source overwrites every column.
            return upsert_rows(
                target_df.limit(0) if has_all_columns else target_df, rows, self.keys
            )

        if self._time_column is None or self.exists():
            return self.merge(source_df, upsert_matched)
        with self._writing() as write:
            return self._create(write, source_df, even_if_empty=False)

    def append_new(self, source_df: DataFrame) -> None:
        """Append the rows whose keys are not in the table, without rewriting existing files."""
        with self._writing() as write:
            if not self._files.exists(self.path):
                self._create(write, source_df, even_if_empty=False)
            elif self._is_laid_out():
                with self._staged(source_df) as source_df:
                    self._draft(
                        write,
                        source_df.join(
                            self.read_around(source_df), self.keys, "left_anti"
                        ),
                    )
                self._publish(write, superseded=[])
            else:
                raise ValueError(
                    f"{self.path} has plain files where partitions are expected"
                )

    def delete(self, keys: DataFrame) -> bool:
        """Delete the rows with the given keys. Returns False if `keys` is empty."""
        return self.apply_changes(keys, removed=F.lit(True))

    def apply_changes(self, changes_df: DataFrame, removed: Column) -> bool:
        """Delete the keys where `removed` is true and upsert the rest as full rows, in one write."""
        return self.merge(changes_df, lambda _, rows: rows.filter(~removed))

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: MergeFunction,
        version: Column | None = None,
    ) -> bool:
        """Stage `source_df`, then replace the rows matching its keys with the output of `merge_fn`.

        Unmatched rows in the affected files are copied, without a shuffle for large files.
        If `merge_fn` keeps the row with the highest `version`, pass `version` too: files whose
        matched rows all have a lower version than the source are then not read for `merge_fn`.
        Returns False without writing if `source_df` is empty.
        """
        with self._writing() as write:
            with self._staged(source_df) as source_df:
                if not (affected_periods := self._layout.periods_of(source_df)):
                    return False
                if not self._is_laid_out():
                    target_df = self.read()
                    merged_df = merge_fn(
                        target_df.join(source_df, self.keys, "left_semi"), source_df
                    )
                    unmatched_df = target_df.join(source_df, self.keys, "left_anti")
                    self._replace(write, self._united(merged_df, unmatched_df))
                    return True
                superseded_files = self._draft_merge(
                    write, source_df, merge_fn, affected_periods, version
                )
            self._publish(write, superseded_files)
            return True

    def compact(self, since: clock.TimeLike = 0) -> None:
        """Compact small files in the partition containing `since` and all later partitions."""
        with self._writing() as write:
            if self._layout.is_partitioned(self.path):
                if file_names := self._layout.file_names(self.path, since):
                    self._draft(write, self._layout.scan_files(self.path, file_names))
                    self._publish(write, file_names)

    def recover(self) -> None:
        """Finish publishing any interrupted writes. Runs at the start of every write."""
        for write in self._unfinished_writes():
            write.publish()
            logger.warning("Finished an interrupted write to %s", self.path)

    @contextmanager
    def _writing(self) -> Iterator[StagedWrite]:
        self.recover()
        write = StagedWrite.begin(self._layout, self.path)
        try:
            yield write
        finally:
            if write.is_pending():
                logger.error(
                    "A write failed while publishing; it is kept in %s", write.folder
                )
            else:
                self._files.discard(write.folder)

    def _unfinished_writes(self) -> list[StagedWrite]:
        return StagedWrite.unfinished(self._layout, self.path)

    def _scan(self, periods: Sequence[str] | None = None) -> DataFrame:
        scan_df = self._layout.scan(self.path, periods)
        for write in self._unfinished_writes():
            scan_df = write.applied_to(scan_df)
        return scan_df

    def _scan_needed(self, prune_files: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self._unfinished_writes():
            return self._scan()
        return FileIndex(self._layout, self.path).scan(prune_files)

    def _is_laid_out(self) -> bool:
        """Return whether the table is a directory in the expected layout, so files can be added."""
        if not self._files.exists(self.path) or self._files.is_file(self.path):
            return False
        return self._time_column is None or self._layout.is_partitioned(self.path)

    @contextmanager
    def _staged(self, source_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `source_df` so that repeated reads during a merge return the same rows."""
        with scratch_folder(self.spark, "load") as scratch_dir:
            yield (
                source_df
                if is_materialized(source_df)
                else materialize(source_df, scratch_dir, self.spark)
            )

    def _united(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        return schemas.conform_to_schema(rows, self.schema).union(
            schemas.conform_to_schema(other_df, self.schema)
        )

    def _draft(
        self, write: StagedWrite, rows: DataFrame, copied: DataFrame | None = None
    ) -> None:
        self._layout.writer(rows, copied).parquet(write.draft)
        if self._indexed:
            write_index(self._layout, write.draft)

    def _draft_merge(
        self,
        write: StagedWrite,
        source_df: DataFrame,
        merge_fn: MergeFunction,
        periods: Sequence[str],
        version: Column | None,
    ) -> list[str]:
        """Stage the merge output and return the names of the files it supersedes."""
        layout = self._layout
        with scratch_folder(self.spark, "marks") as scratch_dir:
            matched_df = self._met_rows(source_df, periods, version)
            bitmaps_df = materialize(
                build_row_bitmaps(matched_df), scratch_dir, self.spark
            )
            file_stats = (
                bitmaps_df.groupBy(FILE_COLUMN)
                .agg(F.sum(F.size("masks")), F.max("needed"))
                .collect()
            )
            mask_counts = {name: count for name, count, _ in file_stats}
            files_to_merge = [name for name, _, is_needed in file_stats if is_needed]
            file_sizes = {
                name: self._files.size(f"{self.path}/{name}") for name in mask_counts
            }
            large_files = set()
            if sum(mask_counts.values()) <= _BROADCAST_MASKS:
                bitmaps_df = F.broadcast(bitmaps_df)
                large_files = {
                    name
                    for name, size in file_sizes.items()
                    if size >= _SMALL_FILE_BYTES
                }

            def read_rows(file_names: Iterable[str], matched: bool) -> DataFrame:
                scan_df = layout.numbered(
                    layout.scan_files(self.path, sorted(file_names))
                )
                filtered_df = flag_marked_rows(scan_df, bitmaps_df).filter(
                    F.col("is_marked") == matched
                )
                return filtered_df.select(*self.schema.names)

            merged_df = merge_fn(read_rows(files_to_merge, matched=True), source_df)
            to_shuffle_df = self._united(
                merged_df, read_rows(file_sizes.keys() - large_files, matched=False)
            )
            with splitting_scans(
                self.spark, sum(file_sizes.values()) // _COPY_TASK_BYTES
            ):
                self._draft(write, to_shuffle_df, read_rows(large_files, matched=False))
        return list(file_sizes)

    def _met_rows(
        self, source_df: DataFrame, periods: Sequence[str], version: Column | None
    ) -> DataFrame:
        """Return the matched target rows, flagged `needed` unless the source version is higher."""
        target_df = self._layout.numbered(self._scan(periods))
        if version is None or not target_df.inputFiles():
            return target_df.join(source_df, self.keys, "left_semi").withColumn(
                "needed", F.lit(True)
            )
        # Shuffle an integer file ID, since the file name is wider than the key and version combined.
        file_names = self._layout.file_names(self.path)
        file_ids_df = self.spark.createDataFrame(
            pa.table({FILE_COLUMN: file_names, "file_no": range(len(file_names))})
        )
        return (
            target_df.join(F.broadcast(file_ids_df), FILE_COLUMN, "left")
            .drop(FILE_COLUMN)
            .join(source_df.select(*self.keys, version.alias("offered")), self.keys)
            .join(F.broadcast(file_ids_df), "file_no", "left")
            .withColumn("needed", F.coalesce(version >= F.col("offered"), F.lit(True)))
        )

    def _publish(self, write: StagedWrite, superseded: Sequence[str]) -> None:
        if superseded or self._files.names(write.draft):
            write.commit(superseded)
            write.publish()

    def _create(
        self,
        write: StagedWrite,
        rows: DataFrame,
        even_if_empty: bool,
        copied: DataFrame | None = None,
    ) -> bool:
        """Write a new table to the staging directory and move it into place with one rename."""
        self._draft(write, rows, copied)
        if created := even_if_empty or bool(self._files.names(write.draft)):
            self._files.move(write.draft, self.path)
        return created

    def _replace(
        self, write: StagedWrite, rows: DataFrame, copied: DataFrame | None = None
    ) -> None:
        if not self._files.exists(self.path):
            self._create(write, rows, even_if_empty=True, copied=copied)
            return
        self._files.check_replaceable(
            self.path, rf"{PARTITION_NAME_PATTERN.pattern}|.*\.parquet"
        )
        self._draft(write, rows, copied)
        self._publish(write, self._layout.file_names(self.path))
