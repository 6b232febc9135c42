"""Session queries: recent history and the live session."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.rolling import session_window_spec, with_rolling_statistics
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.settings import (
    DEFAULT_HISTORY_DAYS,
    DEFAULT_RULES,
    MAX_HISTORY_DAYS,
    SessionRules,
)


def validate_history_days(days: int) -> None:
    """Raise ValueError unless `days` is an integer from 1 to 365."""
    if (
        isinstance(days, bool)
        or not isinstance(days, int)
        or not 1 <= days <= MAX_HISTORY_DAYS
    ):
        raise ValueError(
            f"days must be a whole number from 1 to {MAX_HISTORY_DAYS}, got {days!r}"
        )


def filter_closed_sessions(
    sessions: DataFrame, as_of: datetime, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sessions that opened before the one in progress at `as_of`."""
    return sessions.filter(F.col("open_time") < clock.session_start(as_of, rules))


def get_recent_sessions(
    sessions: DataFrame,
    as_of: datetime,
    days: int = DEFAULT_HISTORY_DAYS,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each symbol's latest `days` closed sessions, ranked by `recency` (1 is the latest).

    `days` counts rows rather than calendar days. Spark applies the per-symbol limit within
    each task before the shuffle.
    """
    validate_history_days(days)
    closed_sessions = filter_closed_sessions(sessions, as_of, rules)
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("open_time"))
    ranked = closed_sessions.withColumn("recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("recency") <= days)


def filter_live_bars(
    bars: DataFrame, as_of: datetime, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the bars in the live lookback period up to `as_of`, including the current hour."""
    bars = bars.filter(F.col("open_time") <= clock.to_millis_column(as_of))
    if rules.context_days is None:
        return bars
    return bars.filter(F.col("open_time") >= clock.live_context_start(as_of, rules))


def get_live_sessions(
    bars: DataFrame, as_of: datetime, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each symbol's latest session at `as_of` with all statistics, even if it is stale."""
    sessions = aggregate_daily_sessions(filter_live_bars(bars, as_of, rules), rules)
    flagged = sessions.withColumn(
        "is_last", F.lead("open_time").over(session_window_spec()).isNull()
    )
    return with_rolling_statistics(flagged, rules).filter("is_last").drop("is_last")
