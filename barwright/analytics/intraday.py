"""Intraday analytics computed from hourly bars.

No window here spans a symbol's full bar history. Each is partitioned by day or by a
block of days, so a symbol with a very long history is distributed across many tasks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.functions.quantiles import array_quantile, quantile_position, sorted_tail
from barwright.operators.bars import (
    filter_valid_ohlc,
    filter_hour_aligned_bars,
    replace_nan_with_null,
)
from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.rolling import previous_values
from barwright.operators.sessions import (
    aggregate_daily_sessions,
    price_aggregates,
    aggregate_ohlc,
    session_keys,
    with_move_and_range,
)
from barwright.schemas import BAR_KEY, PRICE_COLUMNS
from barwright.settings import DAY, DEFAULT_RULES, HOUR, METRIC_PREFIXES, SessionRules

_BLOCK_MS = 32 * DAY


def relative_bar_range() -> Column:
    """Return a valid bar's high-low range as a fraction of its open."""
    return F.expr("(high_price - low_price) / open_price")


def _assign_time_blocks(bars: DataFrame) -> DataFrame:
    """Add each bar's `block` start time, replicating a block's last day into the next block."""
    current_block = clock.floor_to("open_time", _BLOCK_MS)
    next_day_block = clock.floor_to(F.col("open_time") + DAY, _BLOCK_MS)
    blocks = F.when(current_block == next_day_block, F.array(current_block)).otherwise(
        F.array(current_block, next_day_block)
    )
    return replace_nan_with_null(bars).select(
        *BAR_KEY, *PRICE_COLUMNS, F.explode(blocks).alias("block")
    )


def _cumulative_session_window() -> WindowSpec:
    session_window = Window.partitionBy("symbol", "session_start").orderBy("open_time")
    return session_window.rowsBetween(Window.unboundedPreceding, 0)


def compute_trailing_24h_stats(bars: DataFrame) -> DataFrame:
    """Compute OHLC prices, move and range over the 24 hours ending with each bar.

    The window covers the bar's calendar day so far plus the rest of the previous day. Each bar
    is therefore duplicated one day later, and both parts become running aggregates within a
    day: ascending over the original bars, descending over the shifted copies. Unlike a sliding
    frame, the cost per bar does not grow with bar density.
    """
    day_window = Window.partitionBy("symbol", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = day_window.orderBy("time")
    desc_window = day_window.orderBy(F.desc("time"), "delay")
    first, last = (
        functools.partial(func, ignorenulls=True) for func in (F.first, F.last)
    )

    def agg_current_day(aggregate: Callable[[Column], Column], name: str) -> Column:
        return aggregate(F.expr(f"IF(delay = 0, {name}, NULL)")).over(asc_window)

    def agg_previous_day(aggregate: Callable[[Column], Column], name: str) -> Column:
        return aggregate(F.expr(f"IF(delay > 0, {name}, NULL)")).over(desc_window)

    aggregates = {
        "open_price": F.coalesce(
            agg_previous_day(last, "open_price"), agg_current_day(first, "open_price")
        ),
        "high_price": F.greatest(
            agg_previous_day(F.max, "high_price"), agg_current_day(F.max, "high_price")
        ),
        "low_price": F.least(
            agg_previous_day(F.min, "low_price"), agg_current_day(F.min, "low_price")
        ),
        "close_price": F.coalesce(
            agg_current_day(last, "close_price"), agg_previous_day(first, "close_price")
        ),
        "bars": agg_previous_day(F.count, "time") + agg_current_day(F.count, "time"),
    }
    windows = (
        replace_nan_with_null(bars)
        .withColumn("delay", F.explode(F.lit([0, DAY])))
        .withColumn("time", F.col("open_time") + F.col("delay"))
        .withColumn("day", clock.floor_to("time", DAY))
        .withColumns(aggregates)
        .filter("delay = 0")
    )
    return with_move_and_range(windows).select(
        *BAR_KEY, *PRICE_COLUMNS, *METRIC_PREFIXES, "bars"
    )


def compute_running_statistics(
    bars: DataFrame,
    sizes: Sequence[int],
    quantiles: Mapping[str, float],
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the rolling statistics that a live request would have returned after each bar.

    Each window holds the bar's in-progress session and the final values of prior sessions,
    which are sorted once per session. The k-th smallest value in the window is then the
    running value clamped between two adjacent prior values, which avoids a sort per bar.
    """
    if min(sizes) < 2:
        raise ValueError(f"a window must hold an earlier session too, got {sizes}")
    history_cols = {}
    window_cols = {}
    summary_exprs = {}
    stat_exprs = []
    for metric, prefix in METRIC_PREFIXES.items():
        history_cols[f"{prefix}_trail"] = previous_values(metric, max(sizes) - 1)
        for size in sizes:
            window = f"{prefix}_{size}"
            window_cols[window] = sorted_tail(f"{prefix}_trail", size - 1)
            summary_exprs[f"{window}_sum"] = f"aggregate({window}, 0D, (s, x) -> s + x)"
            stat_exprs.append(
                f"({window}_sum + {metric}) / {size} AS {prefix}_ma_{size}"
            )
            for name, fraction in quantiles.items():
                lower, upper, weight = quantile_position(size, fraction)
                for rank in range(lower, upper + 2):
                    summary_exprs[f"{window}_before_{rank}"] = (
                        f"get({window}, {rank - 1})"
                    )
                lower_value, upper_value = (
                    f"least(greatest({metric}, {window}_before_{k}), {window}_before_{k + 1})"
                    for k in (lower, upper)
                )
                stat_exprs.append(
                    f"IF({window}_sum IS NULL, NULL, {lower_value} + ({upper_value} - {lower_value}) * {weight!r}D)"
                    f" AS {prefix}_{name}_{size}"
                )
    prior_summaries = (
        aggregate_daily_sessions(bars, rules)
        .withColumns(history_cols)
        .withColumns(window_cols)
        .selectExpr(
            "symbol",
            "open_time AS session_start",
            *(f"{expr} AS {name}" for name, expr in summary_exprs.items()),
        )
    )
    cumulative_window = _cumulative_session_window()
    running_ohlc = (
        replace_nan_with_null(bars)
        .withColumn("session_start", clock.session_start("open_time", rules))
        .withColumns(
            {
                name: price.over(cumulative_window)
                for name, price in price_aggregates().items()
            }
        )
        .dropna(subset=list(PRICE_COLUMNS))
    )
    return (
        with_move_and_range(running_ohlc)
        .join(prior_summaries, ["symbol", "session_start"])
        .selectExpr(*BAR_KEY, "session_start", *METRIC_PREFIXES, *stat_exprs)
    )


def compare_opening_hours(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each symbol's sessions under each of the 24 possible local opening hours.

    Each bar belongs to 24 such sessions. Bars are repartitioned by block first and then
    exploded in the task that aggregates them, so the copies are never shuffled.
    """
    end_offsets = F.array(*(F.lit(hours * HOUR) for hours in range(24)))
    exploded = (
        repartition_by_keys(_assign_time_blocks(bars), "symbol", "block")
        .withColumn("ahead", F.explode(end_offsets))
        .withColumn("last_hour", clock.floor_to("open_time", HOUR) + F.col("ahead"))
        .filter((F.col("last_hour") - F.col("block")).between(0, _BLOCK_MS - 1))
    )
    open_hour = clock.local_hour(F.col("last_hour") + HOUR, rules)
    return (
        aggregate_ohlc(exploded, ["symbol", "block", "last_hour"])
        .groupBy("symbol", open_hour.alias("open_hour"))
        .agg(
            F.count("*").alias("sessions"),
            F.avg("volatility").alias("mean_volatility"),
            F.avg("range").alias("mean_range"),
            F.sort_array(F.collect_list("range")).alias("daily_ranges"),
        )
        .withColumn("median_range", array_quantile("daily_ranges", 0.5))
        .withColumn("max_range", F.array_max("daily_ranges"))
        .drop("daily_ranges")
    )


def compute_weekly_profile(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each symbol's mean relative bar range by local weekday and hour, with subtotals.

    Monday is 1, and -1 means all days or all hours. `intensity` is a row's mean divided by the
    symbol's overall mean. Subtotals are rolled up from the 168 weekday-hour groups, not the bars.
    """
    weekday = F.weekday(clock.local_date("open_time", rules)) + 1
    hour = clock.local_hour("open_time", rules)
    hourly_totals = (
        filter_valid_ohlc(bars)
        .groupBy("symbol", weekday.alias("day_of_week"), hour.alias("hour_of_day"))
        .agg(F.count("*").alias("bars"), F.sum(relative_bar_range()).alias("total"))
    )
    dimensions = ["day_of_week", "hour_of_day"]
    grouping_sets = [
        ["symbol", *cols] for cols in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    profile = (
        hourly_totals.repartition("symbol")
        .groupingSets(grouping_sets, "symbol", *dimensions)
        .agg(
            F.sum("bars").alias("bars"),
            (F.sum("total") / F.sum("bars")).alias("mean_value"),
        )
        .fillna(-1, dimensions)
    )
    overall_mean = F.expr(
        "max(IF(day_of_week = -1 AND hour_of_day = -1, mean_value, NULL))"
    )
    intensity = F.try_divide(
        "mean_value", overall_mean.over(Window.partitionBy("symbol"))
    )
    return profile.withColumn("intensity", intensity)


def compute_cumulative_range_profile(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of a session's final range reached after each of its 24 hours.

    Only sessions with 24 valid, hour-aligned bars and a positive range are included, so that
    every hour is measured on the same sessions.
    """
    cumulative_window = _cumulative_session_window()
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_extremes = (
        filter_valid_ohlc(filter_hour_aligned_bars(bars))
        .withColumn("session_start", clock.session_start("open_time", rules))
        .select(
            "symbol",
            F.row_number().over(cumulative_window).alias("hours_elapsed"),
            F.count("*").over(full_window).alias("hours"),
            F.max("high_price").over(cumulative_window).alias("high"),
            F.min("low_price").over(cumulative_window).alias("low"),
            F.max("high_price").over(full_window).alias("final_high"),
            F.min("low_price").over(full_window).alias("final_low"),
        )
        .filter("hours = 24 AND final_high > final_low")
    )
    share = F.expr("(high - low) / (final_high - final_low)")
    return running_extremes.groupBy("symbol", "hours_elapsed").agg(
        F.count("*").alias("sessions"),
        F.avg(share).alias("mean_share"),
        F.median(share).alias("median_share"),
        F.expr("count_if(high = final_high) AS high_in_place"),
        F.expr("count_if(low = final_low) AS low_in_place"),
    )


def compute_realized_volatility(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute session volatility from valid bars, capturing moves that reverse before the close.

    `realized` and `downside` come from squared log returns, `range_based` is Parkinson's
    estimator, and `largest_share` is the largest single bar's share of the variance.
    """
    log_return = "ln(close_price / open_price)"
    squared_return = f"{log_return} * {log_return}"
    return (
        filter_valid_ohlc(bars)
        .groupBy(*session_keys(rules))
        .agg(
            F.count("*").alias("bars"),
            F.expr(f"sqrt(sum({squared_return})) AS realized"),
            F.expr(f"sqrt(sum(IF({log_return} < 0, {squared_return}, 0))) AS downside"),
            F.sqrt(
                F.expr("sum(pow(ln(high_price / low_price), 2))") / (4 * math.log(2))
            ).alias("range_based"),
            F.expr(
                f"try_divide(max({squared_return}), sum({squared_return})) AS largest_share"
            ),
        )
    )
