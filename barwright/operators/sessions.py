"""Aggregate bars into daily sessions and other periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.bars import replace_nan_with_null
from barwright.schemas import PRICE_COLUMNS
from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules

# 5 January 1970 was the first Monday after the epoch.
_FIRST_MONDAY = 4 * DAY


def price_aggregates() -> dict[str, Column]:
    """Return OHLC aggregates (first open, max high, min low, last close), each ignoring nulls.

    They work in both grouped and window aggregations. NaN must already be replaced with null.
    """
    return {
        "open_price": F.expr(
            "min_by(open_price, IF(open_price IS NULL, NULL, open_time))"
        ),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "close_price": F.expr(
            "max_by(close_price, IF(close_price IS NULL, NULL, open_time))"
        ),
    }


def with_move_and_range(df: DataFrame) -> DataFrame:
    """Add `volatility`, the absolute open-to-close move, and `range`, both in price units."""
    return df.selectExpr(
        "*",
        "abs(open_price - close_price) AS volatility",
        "high_price - low_price AS range",
    )


def aggregate_ohlc(
    bars: DataFrame, /, keys: Sequence[Column | str], **extras: Column
) -> DataFrame:
    """Aggregate bars by `keys` into OHLC prices, move and range, followed by `extras` aggregates.

    Groups with a null in any aggregated price are dropped; groups that only lack bars are kept.
    """
    aggregates = price_aggregates() | extras
    grouped = replace_nan_with_null(bars).groupBy(*keys)
    ohlc_df = grouped.agg(*(column.alias(name) for name, column in aggregates.items()))
    ohlc_df = with_move_and_range(ohlc_df.dropna(subset=list(PRICE_COLUMNS)))
    return ohlc_df.select(
        *(name for name in ohlc_df.columns if name not in extras), *extras
    )


def session_keys(
    rules: SessionRules = DEFAULT_RULES, start_alias: str = "open_time"
) -> list[Column]:
    """Return the session grouping keys: symbol and session start, aliased as `start_alias`."""
    return [F.col("symbol"), clock.session_start("open_time", rules).alias(start_alias)]


def aggregate_daily_sessions(
    bars: DataFrame, /, rules: SessionRules = DEFAULT_RULES, **extras: Column
) -> DataFrame:
    """Aggregate bars to one row per symbol and session, with the session start as `open_time`.

    Bars are partially aggregated within each task before the shuffle. The output has at most
    one row per symbol and day regardless of the bar count, which bounds the partition size
    of all downstream per-symbol windows over sessions.
    """
    return aggregate_ohlc(bars, session_keys(rules), **extras)


def aggregate_sessions_with_extremes(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate sessions, adding the bar count and the times the high and low first occurred."""
    high_sort_key = F.when(
        F.col("high_price").isNotNull(), F.struct(-F.col("high_price"), "open_time")
    )
    low_sort_key = F.when(
        F.col("low_price").isNotNull(), F.struct("low_price", "open_time")
    )
    return aggregate_daily_sessions(
        bars,
        rules,
        bars=F.count("*"),
        high_time=F.min(high_sort_key)["open_time"],
        low_time=F.min(low_sort_key)["open_time"],
    )


def normalize_sessions_by_open(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a positive open and add move and range as fractions of the open."""
    return sessions.filter("open_price > 0").selectExpr(
        "*",
        "volatility / open_price AS relative_volatility",
        "range / open_price AS relative_range",
    )


def compute_log_ranges(sessions: DataFrame) -> DataFrame:
    """Return (symbol, open_time, log_range) for sessions with a positive open and range."""
    valid_df = sessions.filter("open_price > 0 AND high_price > low_price")
    # Both range / open and the range itself (for prices with opposite signs) can overflow.
    log_range_expr = "IF(range < double('inf'), ln(range), ln(high_price / 2 - low_price / 2) + ln(2))"
    return valid_df.selectExpr(
        "symbol", "open_time", f"{log_range_expr} - ln(open_price) AS log_range"
    )


def resample_bars(bars: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Resample to four-hour, weekly and monthly bars aligned to session open, in one shuffle."""
    session_date_offset = rules.utc_offset - rules.open_hour * HOUR
    session_date = clock.utc_date(F.col("open_time") + session_date_offset)
    period_starts = {
        "4h": clock.floor_to("open_time", 4 * HOUR, rules.opening),
        "week": clock.floor_to(
            "open_time", 7 * DAY, _FIRST_MONDAY - session_date_offset
        ),
        "month": clock.date_start(F.trunc(session_date, "month")) - session_date_offset,
    }
    unpivoted_df = bars.withColumns(period_starts).unpivot(
        ["symbol", "open_time", *PRICE_COLUMNS, "volume"],
        list(period_starts),
        "bar_size",
        "period_start",
    )
    keys = ["bar_size", "symbol", F.col("period_start").alias("open_time")]
    return aggregate_ohlc(unpivoted_df, keys, volume=F.sum("volume"), bars=F.count("*"))


def compute_volume_flow(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute volume, trade count, VWAP and taker buy share per symbol and session.

    Missing and negative values are excluded. Each ratio's numerator and denominator are
    summed over the same bars, so a single invalid value cannot bias it.
    """
    volume = F.col("volume")
    trades = F.col("number_of_trades")
    quote_volume = F.col("quote_asset_volume")
    taker_buy_volume = F.col("taker_buy_base_asset_volume")

    def ratio_to_volume(numerator: Column, is_valid: Column) -> Column:
        is_included = (volume > 0) & is_valid
        return F.sum(F.when(is_included, numerator)) / F.sum(
            F.when(is_included, volume)
        )

    return (
        replace_nan_with_null(bars)
        .groupBy(*session_keys(rules))
        .agg(
            F.sum(F.when(volume >= 0, volume)).alias("volume"),
            F.sum(F.when(trades >= 0, trades)).alias("number_of_trades"),
            ratio_to_volume(quote_volume, quote_volume >= 0).alias("vwap"),
            ratio_to_volume(
                taker_buy_volume, taker_buy_volume.between(0, volume)
            ).alias("taker_share"),
        )
    )
