"""Streaming ingestion into bars tables.

Corrections can arrive for bars of any age, so these jobs use no watermark. The target table
serves as their state. Each batch rewrites only the files containing its keys, and batch writes
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.operators.bars import (
    filter_finished_bars,
    drop_null_keys,
    deduplicate_by_version,
    replace_nan_with_null,
)
from barwright.operators.merge import upsert_by_version
from barwright.operators.pages import (
    PAGE_KEY,
    bars_of,
    page_rows,
    page_version,
    winning_bars,
)
from barwright.schemas import BAR_KEY, PAGES_SCHEMA
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import open_bars_table
from barwright.workspace import materialize, scratch_folder


def upsert_newer_bars(
    table: ParquetTable, source_df: DataFrame, version: Column
) -> bool:
    """Upsert the bars that are newer than their stored version. Returns False for empty input."""
    return table.merge(
        source_df,
        lambda target_df, staged_df: upsert_by_version(
            target_df, staged_df, BAR_KEY, version
        ),
        version,
    )


def ingest_pages(
    pages: DataFrame, bars_path: str, rejects_path: str
) -> DataStreamWriter:
    """Upsert a stream of raw pages into a bars table, quarantining malformed pages.

    The highest version of each finished bar is kept, even if a lower version arrives later.
    """
    spark = pages.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        rejects_table = ParquetTable(
            spark, rejects_path, PAGES_SCHEMA, [*PAGE_KEY, "end_time"], "end_time"
        )
        with scratch_folder(spark, "pages") as scratch_dir:
            parsed_df = materialize(
                page_rows(batch_df).drop("cells"), f"{scratch_dir}/rows", spark
            )
            rejects_table.append_new(
                parsed_df.filter("NOT readable").select(*PAGES_SCHEMA.names).distinct()
            )
            latest_bars_df = winning_bars(filter_finished_bars(bars_of(parsed_df)))
            upsert_newer_bars(
                open_bars_table(spark, bars_path), latest_bars_df, page_version()
            )

    return pages.writeStream.foreachBatch(process_batch)


def first_deliveries(updates: DataFrame, output_path: str) -> DataStreamWriter:
    """Deduplicate finished bars, appending only the first version of each to the output table.

    Updates must arrive in `update_id` order across batches. Duplicates and corrections are
    dropped no matter how late they arrive.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        first_versions_df = deduplicate_by_version(
            batch_df, version=F.bitwise_not("update_id")
        )
        open_bars_table(spark, output_path).append_new(
            replace_nan_with_null(first_versions_df)
        )

    return filter_finished_bars(drop_null_keys(updates)).writeStream.foreachBatch(
        process_batch
    )
