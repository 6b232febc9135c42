"""Sliding-window feed health metrics, computed from a stream of raw feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions import clock
from barwright.operators.pages import PAGE_KEY, with_body_rows
from barwright.schemas import LONG, build_schema
from barwright.settings import HOUR
from barwright.sources.parquet_table import ParquetTable

_COUNT_EXPRS = {
    "page_count": "count(page)",
    "failed_pages": "count_if(page IS NOT NULL AND page.row_count IS NULL)",
    "throttled_pages": "count_if(page.http_status = 429)",
    "failed_symbols": "count_if(page IS NULL)",
    "empty_pages": "count_if(page.row_count = 0)",
    "rows_delivered": "coalesce(sum(page.row_count), 0)",
}


def open_health_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of page, failure and row counts per window."""
    schema = build_schema(window_start=LONG, **dict.fromkeys(_COUNT_EXPRS, LONG))
    return ParquetTable(spark, path, schema, ["window_start"], "window_start")


def maintain_feed_health(
    pages: DataFrame, health_path: str, window_hours: int = 6
) -> DataStreamWriter:
    """Maintain counts of failed, throttled and empty pages in windows that slide hourly.

    There is no watermark, so late pages always count and the state grows by a few bytes per
    page. `run_stream` stores that state on disk in RocksDB.
    """
    spark = pages.sparkSession
    lookback = f"IF(page IS NULL, 0, {(window_hours - 1) * HOUR}L)"
    window_counts_df = (
        _build_health_events(pages, window_hours)
        .dropDuplicates()
        .withColumn(
            "window_start",
            F.expr(f"explode(sequence(hour - {lookback}, hour, {HOUR}L))"),
        )
        .groupBy("window_start")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in _COUNT_EXPRS.items()))
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        open_health_table(spark, health_path).upsert(batch_df)

    return window_counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _build_health_events(pages: DataFrame, window_hours: int) -> DataFrame:
    """Expand pages into (symbol, hour, page) events, to be deduplicated and counted.

    Streaming aggregations cannot count distinct symbols. So in addition to its own event, a
    failed page emits one event with a null `page` per window, marking its symbol as failed there.
    """
    row_count = F.expr("IF(rows IS NULL, NULL, size(rows)) AS row_count")
    summary_df = with_body_rows(pages).select(
        "symbol",
        clock.floor_to(F.unix_millis("fetched_at"), HOUR).alias("hour"),
        F.struct(*PAGE_KEY, "http_status", row_count).alias("page"),
    )
    failed_windows = f"IF(page.row_count IS NULL, {window_hours}, 0)"
    return summary_df.selectExpr(
        "*", f"explode(sequence(0, {failed_windows})) AS fact"
    ).selectExpr(
        "symbol",
        f"hour - greatest(fact - 1, 0) * {HOUR}L AS hour",
        "IF(fact = 0, page, NULL) AS page",
    )
