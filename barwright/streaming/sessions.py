"""Streaming jobs that maintain closed sessions, current sessions and session statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.jobs.aggregate import repair_sessions
from barwright.operators.bars import (
    filter_finished_bars,
    get_latest_updates,
    deduplicate_by_version,
    update_version,
)
from barwright.operators.refresh import session_ends, touched_sessions
from barwright.operators.sessions import aggregate_daily_sessions, aggregate_ohlc
from barwright.schemas import BAR_KEY, DOUBLE, LONG, PRICE_COLUMNS, STRING, build_schema
from barwright.settings import DAY, DEFAULT_RULES, METRIC_PREFIXES, SessionRules
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import open_bars_table
from barwright.streaming.bars import upsert_newer_bars
from barwright.workspace import materialize, scratch_folder

COUNTED_SESSIONS_SCHEMA = build_schema(
    symbol=STRING,
    open_time=LONG,
    **dict.fromkeys([*PRICE_COLUMNS, *METRIC_PREFIXES], DOUBLE),
    bars=LONG,
)

# A watermark starts at 1970 and would drop older rows, so event times are measured from year 1.
_EVENT_TIME_OFFSET_MS = 719_162 * DAY


def emit_closed_sessions(
    bars: DataFrame,
    output_path: str,
    lateness: str = "0 seconds",
    rules: SessionRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append each session to `output_path` once, after the watermark passes its end.

    Bars must arrive in `open_time` order, within `lateness`. The watermark is shared by all
    symbols and limits the state to open sessions.
    """
    day_window = F.window(
        "event_time", "24 hours", startTime=f"{rules.opening} milliseconds"
    )
    events_df = bars.withColumn(
        "event_time", F.timestamp_millis(F.col("open_time") + _EVENT_TIME_OFFSET_MS)
    )
    events_df = events_df.withWatermark("event_time", lateness)
    sessions_df = aggregate_ohlc(events_df, ["symbol", day_window], bars=F.count("*"))
    closed_df = sessions_df.withColumn(
        "open_time", F.unix_millis("window.start") - _EVENT_TIME_OFFSET_MS
    )
    writer = closed_df.select(*COUNTED_SESSIONS_SCHEMA.names).writeStream
    return writer.format("parquet").option("path", output_path)


def maintain_sessions(
    updates: DataFrame,
    bars_path: str,
    sessions_path: str,
    rules: SessionRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain the bars and sessions tables, including statistics, from a stream of updates.

    After every micro-batch the sessions match a full rebuild from the stored bars, however old
    the corrected bars are. A session that a correction leaves without a price is deleted.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_folder(spark, "updates") as scratch:
            updates_df = materialize(
                get_latest_updates(batch_df), f"{scratch}/load", spark
            )
            if upsert_newer_bars(
                open_bars_table(spark, bars_path), updates_df, update_version()
            ):
                repair_sessions(
                    spark,
                    bars_path,
                    sessions_path,
                    updates_df,
                    rules,
                    f"{scratch}/changes",
                )

    return filter_finished_bars(updates).writeStream.foreachBatch(process_batch)


def open_current_sessions_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table that holds the latest session for each symbol."""
    return ParquetTable(
        spark, path, COUNTED_SESSIONS_SCHEMA, keys=["symbol"], time_column=None
    )


def maintain_current_sessions(
    updates: DataFrame,
    versions_path: str,
    current_path: str,
    rules: SessionRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain each symbol's latest session from a stream of snapshots and corrections.

    A correction can lower a high, so a session is re-aggregated from the latest version of
    each of its bars. Those versions are stored in the table at `versions_path`.
    """
    spark = updates.sparkSession
    key_columns = list(BAR_KEY)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        versions_table = open_bars_table(spark, versions_path)
        current_table = open_current_sessions_table(spark, current_path)
        current_table.recover()
        current_df = current_table.read()
        with scratch_folder(spark, "updates") as scratch:
            updates_df = materialize(
                get_latest_updates(batch_df), f"{scratch}/load", spark
            )
            if not upsert_newer_bars(versions_table, updates_df, update_version()):
                return
            affected_df = (
                touched_sessions(updates_df, rules)
                .join(
                    current_df.selectExpr("symbol", "open_time AS mark"),
                    "symbol",
                    "left",
                )
                .filter("mark IS NULL OR open_time >= mark")
            )
            bars_df = versions_table.read_beside(session_ends(affected_df))
            rebuilt_df = affected_df.join(
                aggregate_daily_sessions(bars_df, rules, bars=F.count("*")),
                key_columns,
                "left",
            )
            rebuilt_df = materialize(rebuilt_df, f"{scratch}/rebuilt")
            candidates_df = current_df.join(
                rebuilt_df, key_columns, "left_anti"
            ).unionByName(rebuilt_df.filter("bars IS NOT NULL").drop("mark"))
            # Older bars are only needed for symbols whose current session is now missing a price.
            invalidated_df = rebuilt_df.filter("bars IS NULL AND open_time = mark")
            if not invalidated_df.isEmpty():
                history_df = versions_table.read().join(
                    invalidated_df, "symbol", "left_semi"
                )
                candidates_df = candidates_df.unionByName(
                    aggregate_daily_sessions(history_df, rules, bars=F.count("*"))
                )
            latest_df = deduplicate_by_version(
                candidates_df, F.col("open_time"), ["symbol"]
            )
            changes_df = (
                rebuilt_df.select("symbol").distinct().join(latest_df, "symbol", "left")
            )
            current_table.apply_changes(changes_df, removed=F.col("open_time").isNull())

    return updates.select(
        *key_columns, "fetched_at", "update_id", *PRICE_COLUMNS
    ).writeStream.foreachBatch(process_batch)
