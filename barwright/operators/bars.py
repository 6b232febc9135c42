"""Row-level cleaning, filtering and deduplication of bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.functions.numbers import nan_to_null
from barwright.schemas import BAR_FIELDS, BAR_KEY, DOUBLE
from barwright.settings import HOUR


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in every double-typed bar field present in `bars`."""
    double_columns = [name for name in bars.columns if BAR_FIELDS.get(name) == DOUBLE]
    return bars.withColumns({name: nan_to_null(name) for name in double_columns})


def drop_null_keys(bars: DataFrame) -> DataFrame:
    """Drop bars with a null symbol or open time."""
    return bars.filter("symbol IS NOT NULL AND open_time IS NOT NULL")


def filter_finished_bars(bars: DataFrame) -> DataFrame:
    """Keep bar versions fetched after their hour ended, dropping in-progress snapshots."""
    return bars.filter(F.col("open_time") <= F.unix_millis("fetched_at") - HOUR)


def filter_hour_aligned_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that open exactly on the hour."""
    return bars.filter(clock.is_whole_hour("open_time"))


def filter_valid_ohlc(bars: DataFrame) -> DataFrame:
    """Keep bars with four positive prices whose open and close lie between low and high."""
    return replace_nan_with_null(bars).filter(
        "low_price > 0 AND open_price BETWEEN low_price AND high_price"
        " AND close_price BETWEEN low_price AND high_price"
    )


def filter_bars_in_ranges(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep bars that open in their symbol's inclusive range (symbol, start_time, end_time)."""
    bounds = ranges.selectExpr(
        "symbol AS ranged", "start_time AS earliest", "end_time AS latest"
    )
    join_condition = F.expr(
        "symbol = ranged AND open_time >= earliest AND open_time <= latest"
    )
    return bars.join(bounds, join_condition, "left_semi")


def filter_rows_since(df: DataFrame, start_times: DataFrame) -> DataFrame:
    """Keep rows of the symbols in `start_times` (symbol, since) that open at or after `since`."""
    bounds = start_times.selectExpr("symbol AS wanted", "since AS earliest")
    return df.join(
        bounds, F.expr("symbol = wanted AND open_time >= earliest"), "left_semi"
    )


def hash_bar_fields(bars: DataFrame) -> Column:
    """Hash a row's bar fields. XOR the hashes of a set of bars to detect a change in any bar."""
    fields = [F.col(name) for name in BAR_FIELDS if name in bars.columns]
    return F.xxhash64(*fields, *map(F.isnull, fields))


def deduplicate_by_version(
    df: DataFrame, version: Column, keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Keep the whole row with the highest `version` for each key, preserving its nulls.

    This uses an aggregate, so heavily duplicated keys are reduced by partial aggregation
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), version).alias("newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")


def update_version() -> Column:
    """Return the sort key for a bar's updates: fetch time, with ties broken by delivery order."""
    return F.struct("fetched_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each bar, dropping updates with a null key."""
    return replace_nan_with_null(
        deduplicate_by_version(drop_null_keys(updates), update_version())
    )
