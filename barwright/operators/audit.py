"""Completeness checks on stored histories, and planning of full and incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules


def compute_expected_ranges(
    instruments: DataFrame, as_of: datetime, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the time range that each listed symbol should cover at `as_of`.

    Returns (symbol, start_time, end_time), both inclusive: from the symbol's configured or
    default history start through the last completed hour. The start may be after the end.
    """
    start = F.coalesce("history_start", clock.default_history_start(as_of, rules))
    end = clock.last_completed_hour(as_of)
    return instruments.select(
        "symbol", start.alias("start_time"), end.alias("end_time")
    )


def compute_symbol_extents(df: DataFrame) -> DataFrame:
    """Return each symbol's earliest and latest `open_time` (min_ts, max_ts) and total_rows."""
    return df.groupBy("symbol").agg(
        F.min("open_time").alias("min_ts"),
        F.max("open_time").alias("max_ts"),
        F.count("*").alias("total_rows"),
    )


def audit_histories(
    ranges: DataFrame, extents: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each symbol's stored extent against its expected range.

    `verdict` is the first that applies: "empty"; "wrong_start" if the first bar is not on
    the local date of the expected start; "count_mismatch" if the row count differs from the
    number of hours spanned; else "ok". Only counts are compared, so a bar that is not
    hour-aligned can hide a gap that `barwright.operators.gaps` would find.
    """
    first_day = clock.floor_to("min_ts", DAY, -rules.utc_offset)
    expected_day = clock.floor_to("start_time", DAY, -rules.utc_offset)
    expected_rows = clock.hour_count("min_ts", "max_ts")
    verdict = (
        F.when(F.col("total_rows").isNull(), "empty")
        .when(first_day != expected_day, "wrong_start")
        .when(F.col("total_rows") != expected_rows, "count_mismatch")
        .otherwise("ok")
    )
    return ranges.join(extents, "symbol", "left").withColumns(
        {
            "total_rows": F.coalesce("total_rows", F.lit(0)),
            "expected_rows": expected_rows,
            "verdict": verdict,
        }
    )


def plan_loads(audit_df: DataFrame) -> DataFrame:
    """Return the load mode and inclusive time range to load for each audited symbol.

    A valid history is loaded incrementally after its last bar ("delta"); any other is reloaded
    from its start ("full"). The mode is "up_to_date" if there is no completed hour to load.
    """
    is_valid = F.col("verdict") == "ok"
    start = F.when(is_valid, F.col("max_ts") + HOUR).otherwise(F.col("start_time"))
    mode = (
        F.when(start > F.col("end_time"), "up_to_date")
        .when(is_valid, "delta")
        .otherwise("full")
    )
    return audit_df.select(
        "symbol",
        mode.alias("load_mode"),
        start.alias("start_time"),
        "end_time",
        clock.hour_count(start, "end_time").alias("hours_to_load"),
    )
