"""Session aggregation in named time zones, accounting for daylight saving time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.sessions import aggregate_ohlc
from barwright.schemas import PRICE_COLUMNS
from barwright.settings import HOUR, METRIC_PREFIXES


def aggregate_calendar_sessions(
    bars: DataFrame, calendars: DataFrame, window: int = 7
) -> DataFrame:
    """Aggregate sessions per calendar, with `window`-session moving averages of move and range.

    A bar's `session_date` is the date of its local time in the calendar's zone, minus the
    opening hour, so a session that spans a DST transition has 23 or 25 hours.

    The distinct (zone, hour) pairs, at most 24 per IANA zone, are inlined in the query plan
    as literals, so bars are scanned once and labelled for all calendars without a join.
    """
    boundaries = calendars.select("time_zone", "open_hour").distinct().collect()
    boundaries = sorted(map(tuple, boundaries)) or [("UTC", 0)]
    open_ts = F.timestamp_millis("open_time")
    session_dates = [
        clock.utc_date(F.unix_millis(F.from_utc_timestamp(open_ts, zone)) - hour * HOUR)
        for zone, hour in boundaries
    ]
    labelled_bars = bars.select(
        "symbol",
        "open_time",
        *PRICE_COLUMNS,
        F.posexplode(F.array(*session_dates)).alias("cut", "session_date"),
    )
    sessions = aggregate_ohlc(
        labelled_bars, ["cut", "symbol", "session_date"], bars=F.count("*")
    )

    window_spec = (
        Window.partitionBy("cut", "symbol")
        .orderBy("session_date")
        .rowsBetween(1 - window, 0)
    )
    is_full_window = F.count("*").over(window_spec) == window
    moving_averages = {
        f"{prefix}_ma_{window}": F.when(is_full_window, F.avg(metric).over(window_spec))
        for metric, prefix in METRIC_PREFIXES.items()
    }
    boundary_keys = F.lit([f"{zone} {hour}" for zone, hour in boundaries])
    boundary_idx = (
        F.array_position(boundary_keys, F.concat_ws(" ", "time_zone", "open_hour")) - 1
    )
    calendar_lookup = calendars.select(
        "calendar_name", boundary_idx.cast("int").alias("cut")
    )
    return (
        sessions.withColumns(moving_averages)
        .join(calendar_lookup, "cut")
        .select(
            "calendar_name",
            "symbol",
            "session_date",
            "bars",
            *PRICE_COLUMNS,
            *METRIC_PREFIXES,
            *moving_averages,
        )
    )
