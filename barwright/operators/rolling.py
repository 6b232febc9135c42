"""Exact rolling means, medians and percentiles over sessions.

Windows are partitioned by symbol. The input has one row per symbol and day, so each
partition has at most 366 rows per year, regardless of skew in the underlying bars.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.quantiles import array_mean, array_quantile, sorted_tail
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.settings import DAY, DEFAULT_RULES, METRIC_PREFIXES, SessionRules


def session_window_spec() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending `open_time`."""
    return Window.partitionBy("symbol").orderBy("open_time")


def trailing_values(metric: str, size: int) -> Column:
    """Collect `metric` over the last `size` sessions, including the current one, oldest first."""
    return F.collect_list(metric).over(session_window_spec().rowsBetween(1 - size, 0))


def previous_values(metric: str, size: int) -> Column:
    """Collect `metric` over the `size` sessions before the current one, oldest first."""
    return F.collect_list(metric).over(session_window_spec().rowsBetween(-size, -1))


def with_rolling_statistics(
    sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Add the rolling columns `{vol,ran}_{ma,median,pK}_N` to sessions.

    Each window covers the symbol's last N sessions, including the current one, and yields null
    until it is full. Frames are row-based, so they span days without a session. Only the longest
    window of each metric is collected; shorter windows are sliced from the end of that array.
    """
    trailing_cols, window_cols, stat_cols = {}, {}, {}
    for metric, prefix in METRIC_PREFIXES.items():
        trailing_cols[f"{prefix}_trail"] = trailing_values(metric, max(rules.windows))
        for size in rules.windows:
            window_name = f"{prefix}_window_{size}"
            window_cols[window_name] = sorted_tail(f"{prefix}_trail", size)
            stat_cols[f"{prefix}_ma_{size}"] = array_mean(window_name)
            for name, quantile in rules.quantiles.items():
                stat_cols[f"{prefix}_{name}_{size}"] = array_quantile(
                    window_name, quantile, size
                )
    windowed_df = sessions.withColumns(trailing_cols).withColumns(window_cols)
    return windowed_df.withColumns(stat_cols).drop(*trailing_cols, *window_cols)


def compute_session_statistics(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build the sessions table from bars: OHLC prices, move, range and rolling statistics."""
    return with_rolling_statistics(aggregate_daily_sessions(bars, rules), rules)


def build_long_format_windows(
    sessions: DataFrame,
    metrics: Sequence[str],
    sizes: Sequence[int],
    include_current: bool = True,
) -> DataFrame:
    """Return one row per session, metric and window size, dropping incomplete windows.

    Adds `metric`, `metric_value`, `window_size` and `ordered`, the window's sorted values.
    The window ends at the current session if `include_current` is set, else at the previous one.
    """
    if not metrics or not sizes or min(sizes) < 1:
        raise ValueError("at least one metric and one positive window size are needed")
    collect_values = trailing_values if include_current else previous_values
    trailing_cols = {
        f"{metric}_trail": collect_values(metric, max(sizes)) for metric in metrics
    }
    window_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("metric_value"),
            F.lit(size).alias("window_size"),
            sorted_tail(f"{metric}_trail", size).alias("ordered"),
        )
        for metric in metrics
        for size in sizes
    ]
    long_df = sessions.withColumns(trailing_cols).select(
        *sessions.columns, F.inline(F.array(*window_structs))
    )
    return long_df.filter("ordered IS NOT NULL")


def compute_long_format_statistics(
    sessions: DataFrame,
    metrics: Sequence[str],
    sizes: Sequence[int],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute rolling means and percentiles, with one row per session, metric and window size."""
    return build_long_format_windows(sessions, metrics, sizes).select(
        "symbol",
        "open_time",
        "metric",
        "window_size",
        array_mean("ordered").alias("mean_value"),
        *(array_quantile("ordered", k / 100).alias(f"p{k:02d}") for k in percentiles),
    )


def compute_calendar_day_statistics(
    sessions: DataFrame, window_days: Sequence[int], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute statistics over the last N calendar days, with one row per session and N.

    Unlike a row-based frame, this range-based frame never extends months back for a sparsely
    traded symbol. It contains fewer sessions instead; the `sessions` column gives the count.
    """
    trailing_cols, window_structs = {}, []
    for days in window_days:
        window_spec = session_window_spec().rangeBetween(1 - days * DAY, 0)
        fields = [F.lit(days).alias("window_days")]
        for metric, prefix in METRIC_PREFIXES.items():
            trailing_cols[f"{prefix}_{days}"] = F.collect_list(metric).over(window_spec)
            fields.append(F.sort_array(f"{prefix}_{days}").alias(prefix))
        window_structs.append(F.struct(*fields))
    stat_cols = []
    for prefix in METRIC_PREFIXES.values():
        stat_cols.append(array_mean(prefix).alias(f"{prefix}_ma"))
        for name, quantile in quantiles.items():
            stat_cols.append(array_quantile(prefix, quantile).alias(f"{prefix}_{name}"))
    session_count = F.size("vol").cast("long").alias("sessions")
    return (
        sessions.withColumns(trailing_cols)
        .select("symbol", "open_time", F.inline(F.array(*window_structs)))
        .select("symbol", "open_time", "window_days", session_count, *stat_cols)
    )
