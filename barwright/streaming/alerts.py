"""Stateful streaming alerts for missing hourly bars and range breakouts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barwright.analytics.bands import BAND_SESSIONS
from barwright.functions import clock
from barwright.functions.numbers import exceeds_with_tolerance
from barwright.functions.quantiles import array_quantile
from barwright.operators.bars import (
    drop_null_keys,
    deduplicate_by_version,
    filter_hour_aligned_bars,
)
from barwright.operators.gaps import build_hourly_grid
from barwright.operators.rolling import build_long_format_windows, session_window_spec
from barwright.schemas import BAR_KEY, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import Location, open_sessions_table
from barwright.workspace import materialize, scratch_folder

GAP_ALERTS_SCHEMA = build_schema(
    symbol=STRING, open_time=LONG, raised_at=TIMESTAMP, resolved_at=TIMESTAMP
)
BREAKOUT_ALERTS_SCHEMA = build_schema(
    symbol=STRING,
    session_start=LONG,
    update_id=LONG,
    running_range=DOUBLE,
    threshold=DOUBLE,
)

# Load times are epoch microseconds here. The sentinel means null or "loaded in an earlier batch".
_NULL_TIME_SENTINEL = np.iinfo(np.int64).min
_GAP_EVENTS_SCHEMA = build_schema(
    symbol=STRING, start_time=LONG, end_time=LONG, raised=LONG, resolved=LONG
)
_SESSION_KEY = ["symbol", "session_start"]
_EXTREMES_SCHEMA = build_schema(
    symbol=STRING, session_start=LONG, high_price=DOUBLE, low_price=DOUBLE
)


def open_gap_alerts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of missing hours, with when each was detected and, if filled, resolved."""
    return ParquetTable(spark, path, GAP_ALERTS_SCHEMA)


def maintain_gap_alerts(bars: DataFrame, alerts_path: str) -> DataStreamWriter:
    """Raise an alert for each missing hourly bar, and resolve it when the bar arrives.

    Bars must arrive in `loaded_at` order across batches. An hour counts as missing once bars
    on both sides of it are loaded, so the only state per symbol is its first and last hour.
    Each batch must contain at most one hour-aligned bar per symbol and hour.
    """
    spark = bars.sparkSession

    def merge_alerts(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        grouped_alerts = target_df.unionByName(changes_df).groupBy(*BAR_KEY)
        return grouped_alerts.agg(
            F.min("raised_at").alias("raised_at"),
            F.min("resolved_at").alias("resolved_at"),
        ).where(
            "raised_at IS NOT NULL AND (resolved_at IS NULL OR resolved_at > raised_at)"
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        timestamp_cols = {
            f"{name}_at": F.timestamp_micros(
                F.nullif(name, F.lit(int(_NULL_TIME_SENTINEL)))
            )
            for name in ("raised", "resolved")
        }
        changes_df = (
            build_hourly_grid(batch_df)
            .withColumns(timestamp_cols)
            .select(*GAP_ALERTS_SCHEMA.names)
        )
        open_gap_alerts_table(spark, alerts_path).merge(changes_df, merge_alerts)

    events_df = (
        filter_hour_aligned_bars(bars)
        .select(*BAR_KEY, F.unix_micros("loaded_at").alias("loaded"))
        .groupBy("symbol")
        .applyInPandasWithState(
            _detect_gap_events,
            _GAP_EVENTS_SCHEMA,
            "first long, last long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return events_df.writeStream.foreachBatch(process_batch)


def _detect_gap_events(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the hour ranges whose alerts are raised or resolved by one symbol's micro-batch."""
    bars = np.concatenate(
        [batch[["open_time", "loaded"]].to_numpy() for batch in batches]
    )
    backfilled_bars = bars[:0]
    if state.exists:
        first_hour, last_hour = state.get
        in_range = (bars[:, 0] >= first_hour) & (bars[:, 0] <= last_hour)
        backfilled_bars = bars[in_range]
        bars = np.concatenate(
            [
                bars[~in_range],
                [[first_hour, _NULL_TIME_SENTINEL], [last_hour, _NULL_TIME_SENTINEL]],
            ]
        )
    hours, load_times = bars[np.argsort(bars[:, 0])].T
    state.update((int(hours[0]), int(hours[-1])))

    # Earliest load time among the bars at or before (prefix) and at or after (suffix) each hour.
    prefix_min = np.minimum.accumulate(load_times)
    suffix_min = np.minimum.accumulate(load_times[::-1])[::-1]
    detected_at = np.maximum(prefix_min[:-1], suffix_min[1:])
    gaps = _stack_columns(
        hours[:-1] + HOUR, hours[1:] - HOUR, detected_at, _NULL_TIME_SENTINEL
    )
    late_arrivals = _stack_columns(
        hours, hours, np.maximum(prefix_min, suffix_min), load_times
    )
    events = np.concatenate(
        [
            gaps[(gaps[:, 0] <= gaps[:, 1]) & (gaps[:, 2] != _NULL_TIME_SENTINEL)],
            late_arrivals[late_arrivals[:, 3] > late_arrivals[:, 2]],
            _stack_columns(
                backfilled_bars[:, 0],
                backfilled_bars[:, 0],
                _NULL_TIME_SENTINEL,
                backfilled_bars[:, 1],
            ),
        ]
    )
    if len(events):
        yield pd.DataFrame(dict(zip(_GAP_EVENTS_SCHEMA.names, (key[0], *events.T))))


def _stack_columns(*columns: np.ndarray | int) -> np.ndarray:
    return np.column_stack(np.broadcast_arrays(*columns))


def compute_breakout_thresholds(
    sessions_df: DataFrame, lookback: int = BAND_SESSIONS
) -> DataFrame:
    """Compute the rolling 90th percentile of session ranges over `lookback` sessions.

    Each threshold applies to sessions that open in (`since`, `until`]. `until` is null for a
    symbol's latest window.
    """
    windows_df = build_long_format_windows(
        sessions_df.withColumn(
            "until", F.lead("open_time").over(session_window_spec())
        ),
        ["range"],
        [lookback],
    )
    threshold = array_quantile("ordered", 0.9, lookback).alias("threshold")
    return windows_df.select(
        "symbol", F.col("open_time").alias("since"), "until", threshold
    )


def open_breakout_alerts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table recording the first update per session whose range exceeded the threshold."""
    return ParquetTable(
        spark, path, BREAKOUT_ALERTS_SCHEMA, _SESSION_KEY, "session_start"
    )


def _open_extremes_table(spark: SparkSession, alerts_path: str) -> ParquetTable:
    """Open the state table of running session highs and lows, hidden in the alerts directory."""
    return ParquetTable(
        spark,
        f"{alerts_path}/_extremes",
        _EXTREMES_SCHEMA,
        _SESSION_KEY,
        "session_start",
    )


def emit_breakout_alerts(
    updates: DataFrame,
    sessions_location: Location | DataFrame,
    output_path: str,
    rules: SessionRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Alert when a session's range first exceeds the 90th percentile of the stored sessions.

    Updates must arrive in `update_id` order across batches. Only a new high or low can trigger
    an alert, so other updates are dropped before the shuffle, which limits skew from frequently
    polled symbols. State is kept in a table of each session's high and low.
    Sessions are reloaded for every batch, so thresholds reflect the daily refresh.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sessions_df = sessions_location
        if not isinstance(sessions_df, DataFrame):
            sessions_df = open_sessions_table(spark, sessions_location, rules).read()
        extremes_table = _open_extremes_table(spark, output_path)
        with scratch_folder(spark, "widenings") as scratch_dir:
            staged_df = materialize(batch_df, f"{scratch_dir}/setters", spark)
            ranges_df = _compute_running_ranges(
                staged_df, extremes_table.read_around(staged_df)
            )
            ranges_df = materialize(ranges_df, f"{scratch_dir}/ranges")
            range_increases_df = ranges_df.where("widens").select(
                *BREAKOUT_ALERTS_SCHEMA.names[:-1]
            )
            symbols_df = materialize(
                range_increases_df.select("symbol").distinct(), f"{scratch_dir}/symbols"
            )
            thresholds_df = compute_breakout_thresholds(
                sessions_df.join(symbols_df, "symbol", "left_semi")
            )
            candidates_df = _join_thresholds(range_increases_df, thresholds_df)
            breakouts_df = candidates_df.where(
                exceeds_with_tolerance(F.col("running_range"), F.col("threshold"))
            )
            first_breakouts_df = deduplicate_by_version(
                breakouts_df, F.bitwise_not("update_id"), _SESSION_KEY
            )
            open_breakout_alerts_table(spark, output_path).append_new(
                first_breakouts_df
            )
            # Update the state last: once it is stored, a replayed batch detects no range increases.
            extremes_table.upsert(
                ranges_df.where("is_last").select(*_EXTREMES_SCHEMA.names)
            )

    prices_df = drop_null_keys(updates).select(
        "symbol",
        clock.session_start("open_time", rules).alias("session_start"),
        "update_id",
        "high_price",
        "low_price",
    )
    prices_df = prices_df.fillna({"high_price": -np.inf, "low_price": np.inf})
    new_extremes_df = prices_df.mapInPandas(
        lambda batches: map(_find_new_extremes, batches), prices_df.schema
    )
    return new_extremes_df.writeStream.foreachBatch(process_batch)


def _join_thresholds(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Attach each row's session threshold, using two many-to-one joins to avoid fan-out."""
    session_starts_expr = (
        f"explode(sequence(since + {DAY}, until, {DAY}L)) AS session_start"
    )
    historical_df = thresholds_df.where("until IS NOT NULL").selectExpr(
        "symbol", session_starts_expr, "threshold"
    )
    latest_df = thresholds_df.where("until IS NULL").drop("until")
    latest_matches_df = (
        df.join(latest_df, "symbol").where("session_start > since").drop("since")
    )
    return df.join(historical_df, _SESSION_KEY).unionByName(latest_matches_df)


def _find_new_extremes(updates: pd.DataFrame) -> pd.DataFrame:
    """Return the updates that set a new session high or low, with the running high and low."""
    updates = updates.sort_values("update_id")
    by_session = updates.groupby(["symbol", "session_start"], sort=False)
    running_extremes = updates.assign(
        high_price=by_session["high_price"].cummax(),
        low_price=by_session["low_price"].cummin(),
    )
    return running_extremes.drop_duplicates(
        ["symbol", "session_start", "high_price", "low_price"]
    )


def _compute_running_ranges(
    updates: DataFrame, prior_extremes_df: DataFrame
) -> DataFrame:
    """Compute each session's running high, low and range.

    Returns only updates that increase the range (`widens`) or are the session's latest
    (`is_last`). `prior_extremes_df` holds each session's high and low before these updates.
    """
    combined_df = prior_extremes_df.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    arrival_window = Window.partitionBy(*_SESSION_KEY).orderBy(
        "is_new", F.asc_nulls_last("update_id")
    )
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    high = F.max("high_price").over(cumulative_window)
    low = F.min("low_price").over(cumulative_window)
    is_last = F.lead("is_new").over(arrival_window).isNull()
    previous_range = F.lag("running_range", default=-np.inf).over(arrival_window)
    return (
        combined_df.withColumns(
            {"high_price": high, "low_price": low, "is_last": is_last}
        )
        .withColumn("running_range", F.expr("high_price - low_price"))
        .withColumn("widens", F.col("running_range") > previous_range)
        .where("is_new AND (widens OR is_last)")
        .drop("is_new")
    )
