"""Queries that replay an input table through a streaming job and return the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.files import HadoopFileSystem
from barwright.jobs.aggregate import build_sessions
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.plans.loading import stored_bars_copy
from barwright.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, create_empty_df
from barwright.sources.inputs import DataFolder
from barwright.sources.stores import open_bars_table, open_sessions_table
from barwright.streaming import alerts, bars, health, sessions
from barwright.streaming.runner import replay
from barwright.workspace import materialize, create_work_folder


def _read_stream_output(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    if not HadoopFileSystem(spark).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived pages and return the bars with their source `fetch_id`."""
    work_dir = create_work_folder(spark, "tables")
    replay(
        DataFolder(spark, data_dir).pages(),
        F.unix_micros("fetched_at"),
        lambda pages: bars.ingest_pages(
            pages, f"{work_dir}/bars", f"{work_dir}/rejects"
        ),
    )
    return (
        open_bars_table(spark, f"{work_dir}/bars")
        .read()
        .select(*BAR_COLUMNS, "fetch_id")
    )


def stream_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivered version of each finished bar."""
    path = f"{create_work_folder(spark, 'tables')}/bars"
    replay(
        DataFolder(spark, data_dir).updates(),
        F.col("update_id"),
        lambda updates: bars.first_deliveries(updates, path),
    )
    return open_bars_table(spark, path).read().select(*BAR_COLUMNS, "update_id")


def stream_session_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored bars and return the OHLC of each closed session."""
    path = create_work_folder(spark, "sessions")
    replay(
        DataFolder(spark, data_dir).bars().select(*BAR_KEY, *PRICE_COLUMNS),
        F.col("open_time"),
        lambda stream: sessions.emit_closed_sessions(stream, path),
    )
    return _read_stream_output(spark, path, sessions.COUNTED_SESSIONS_SCHEMA)


def stream_live_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session per symbol after applying all snapshots and corrections."""
    work_dir = create_work_folder(spark, "tables")
    replay(
        DataFolder(spark, data_dir).updates(),
        F.col("update_id"),
        lambda updates: sessions.maintain_current_sessions(
            updates, f"{work_dir}/versions", f"{work_dir}/current"
        ),
    )
    return sessions.open_current_sessions_table(spark, f"{work_dir}/current").read()


def stream_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions table after applying all finished updates to the stored bars."""
    inputs = DataFolder(spark, data_dir)
    bars_path = stored_bars_copy(inputs).path
    sessions_path = f"{create_work_folder(spark, 'tables')}/sessions"
    build_sessions(spark, bars_path, sessions_path)
    replay(
        inputs.updates(),
        F.col("update_id"),
        lambda updates: sessions.maintain_sessions(updates, bars_path, sessions_path),
    )
    return open_sessions_table(spark, sessions_path).read()


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bars in load order and return missing-hour alerts with raised and resolved times."""
    path = f"{create_work_folder(spark, 'tables')}/alerts"
    replay(
        DataFolder(spark, data_dir).bars().select(*BAR_KEY, "loaded_at"),
        F.unix_micros("loaded_at"),
        lambda stream: alerts.maintain_gap_alerts(stream, path),
    )
    time_exprs = (
        "unix_millis(raised_at) AS raised_time",
        "unix_millis(resolved_at) AS resolved_time",
    )
    return (
        alerts.open_gap_alerts_table(spark, path)
        .read()
        .selectExpr(*BAR_KEY, *time_exprs)
    )


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates at which a session's range first exceeds the stored sessions' p90."""
    inputs = DataFolder(spark, data_dir)
    path = f"{create_work_folder(spark, 'tables')}/alerts"
    stored_sessions = materialize(aggregate_daily_sessions(inputs.bars()))
    replay(
        inputs.updates().select(*BAR_KEY, "update_id", "high_price", "low_price"),
        F.col("update_id"),
        lambda updates: alerts.emit_breakout_alerts(updates, stored_sessions, path),
    )
    return alerts.open_breakout_alerts_table(spark, path).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, throttled and empty feed responses over sliding six-hour windows."""
    path = f"{create_work_folder(spark, 'tables')}/health"
    replay(
        DataFolder(spark, data_dir).pages(),
        F.unix_micros("fetched_at"),
        lambda pages: health.maintain_feed_health(pages, path),
    )
    return health.open_health_table(spark, path).read()
