"""Per-file, per-symbol statistics for data skipping, so jobs open only the files they need.

Data files are immutable, so each write indexes its own files under the write ID that Spark puts
in their names. Entries for superseded files are ignored. Unindexed files, such as those written
by another tool, are always scanned.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.bars import hash_bar_fields
from barwright.schemas import LONG, STRING, create_empty_df, build_schema
from barwright.sources.layout import FILE_COLUMN, PartitionLayout

INDEX_FOLDER = "_index"

_INDEX_SCHEMA = build_schema(
    **{FILE_COLUMN: STRING},
    symbol=STRING,
    min_ts=LONG,
    max_ts=LONG,
    total_rows=LONG,
    digest=LONG,
)
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def write_index(layout: PartitionLayout, folder: str) -> None:
    """Index the files that a single write has just created in a new directory."""
    if file_names := layout.file_names(folder):
        entries = _entries(layout.scan(folder))
        entries.write.parquet(
            f"{folder}/{INDEX_FOLDER}/{_parse_write_id(file_names[0])}"
        )


class FileIndex:
    """Index entries for the files currently in a table's directory."""

    def __init__(self, layout: PartitionLayout, folder: str) -> None:
        self._layout, self._folder = layout, folder
        indexed_write_ids = set(layout.files.names(f"{folder}/{INDEX_FOLDER}"))
        file_names = layout.file_names(folder)
        indexed_files = [
            name for name in file_names if _parse_write_id(name) in indexed_write_ids
        ]
        self._unknown = [
            name
            for name in file_names
            if _parse_write_id(name) not in indexed_write_ids
        ]
        self._entries = create_empty_df(layout.spark, _INDEX_SCHEMA)
        if paths := {
            f"{folder}/{INDEX_FOLDER}/{_parse_write_id(name)}" for name in indexed_files
        }:
            stored_entries = layout.spark.read.schema(_INDEX_SCHEMA).parquet(*paths)
            current_files = layout.spark.createDataFrame(
                pa.table({FILE_COLUMN: indexed_files})
            )
            self._entries = stored_entries.join(current_files, FILE_COLUMN, "left_semi")

    def extents(self) -> DataFrame:
        """Return each symbol's time range, row count and `digest` (null if any row is unindexed)."""
        unindexed_entries = _entries(
            self._layout.scan_files(self._folder, self._unknown)
        ).drop("digest")
        entries = self._entries.unionByName(unindexed_entries, allowMissingColumns=True)
        return entries.groupBy("symbol").agg(
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
            F.sum("total_rows").alias("total_rows"),
            F.expr("IF(every(digest IS NOT NULL), bit_xor(digest), NULL) AS digest"),
        )

    def scan(self, filter_entries: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Scan the files selected by `filter_entries`, plus all unindexed files."""
        file_names = [
            name
            for (name,) in filter_entries(self._entries)
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        ]
        return self._layout.scan_files(self._folder, file_names + self._unknown)


def select_latest_files(entries: DataFrame, count: int, until: Column) -> DataFrame:
    """Return the files that may contain any of a symbol's latest `count` rows before `until`.

    A file is pruned if each of its symbols has enough rows in files that are entirely newer.
    """
    # Sweep line: each file adds its row count at min_ts and checks the running total at max_ts.
    eligible_count = F.when(F.col("max_ts") < until, F.col("total_rows")).otherwise(0)
    candidates = entries.filter(F.col("min_ts") < until).withColumn(
        "offer", eligible_count
    )
    events = candidates.selectExpr(
        "symbol",
        f"stack(2, min_ts, offer, NULL, max_ts, 0L, {FILE_COLUMN}) AS (at, offer, {FILE_COLUMN})",
    )
    newer_count = F.sum("offer").over(
        Window.partitionBy("symbol").orderBy(
            F.desc("at"), F.asc_nulls_last(FILE_COLUMN)
        )
    )
    return (
        events.withColumn("newer", newer_count)
        .filter(F.col("newer") < count)
        .select(FILE_COLUMN)
        .dropna()
    )


def _entries(df: DataFrame) -> DataFrame:
    return df.groupBy(FILE_COLUMN, "symbol").agg(
        F.min("open_time").alias("min_ts"),
        F.max("open_time").alias("max_ts"),
        F.count("*").alias("total_rows"),
        F.bit_xor(hash_bar_fields(df)).alias("digest"),
    )


def _parse_write_id(file_name: str) -> str | None:
    return (match := _WRITE_ID_PATTERN.search(file_name)) and match[1]
