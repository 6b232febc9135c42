"""Approximate percentiles and distinct counts using fixed-size sketches.

Sketches are built within each task and merged after the shuffle, so neither memory use nor
shuffle size grows with the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.analytics.intraday import relative_bar_range
from barwright.functions import clock
from barwright.operators.bars import drop_null_keys, filter_valid_ohlc
from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.quality import AGGREGATION_WAIT
from barwright.operators.rolling import session_window_spec
from barwright.operators.sessions import session_keys
from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules

# A KLL sketch of size k has a normalised rank error of about 2.5 / k at 99% confidence.
MONTH_SKETCH_SIZE = 1_000
BAND_SKETCH_SIZE = 400

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _with_percentiles(sketches: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Replace the KLL `sketch` column with its count, `bars`, and one column per percentile."""
    fractions = F.lit([k / 100 for k in percentiles])
    estimates = sketches.withColumns(
        {
            "bars": F.kll_sketch_get_n_double("sketch"),
            "answers": F.kll_sketch_get_quantile_double("sketch", fractions),
        }
    )
    percentile_cols = {
        f"p{k}": F.col("answers")[index] for index, k in enumerate(percentiles)
    }
    return estimates.withColumns(percentile_cols).drop("sketch", "answers")


def build_monthly_range_sketches(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one KLL `sketch` of valid bars' relative ranges per quote asset and UTC month.

    Bars are pre-aggregated per symbol, so the join with the instruments shuffles no raw bars.
    """
    month = F.trunc(clock.utc_date("open_time"), "month").alias("month")
    return (
        filter_valid_ohlc(bars)
        .groupBy("symbol", month)
        .agg(
            F.kll_sketch_agg_double(relative_bar_range(), MONTH_SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .join(instruments.select("symbol", "quote_asset"), "symbol")
        .groupBy("quote_asset", F.expr("left(string(month), 7) AS period_name"))
        .agg(F.kll_merge_agg_double("sketch", MONTH_SKETCH_SIZE).alias("sketch"))
    )


def compute_range_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate monthly and all-time ("all") percentiles per quote asset from monthly sketches."""
    all_time = sketches.groupBy("quote_asset").agg(
        F.lit("all").alias("period_name"),
        F.kll_merge_agg_double("sketch", MONTH_SKETCH_SIZE).alias("sketch"),
    )
    return _with_percentiles(sketches.unionByName(all_time), percentiles)


def compute_trailing_range_bands(
    bars: DataFrame,
    days: int = 90,
    percentiles: Sequence[int] = (10, 50, 90),
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of valid bars' ranges over the trailing `days`, per symbol and session.

    One sketch is built per day, and the window merges sketches instead of rescanning bars.
    """
    bar_range = F.col("high_price") - F.col("low_price")
    daily = (
        filter_valid_ohlc(bars)
        .groupBy(*session_keys(rules))
        .agg(F.kll_sketch_agg_double(bar_range, BAND_SKETCH_SIZE).alias("sketch"))
    )
    trailing_window = session_window_spec().rangeBetween((1 - days) * DAY, 0)
    merged = F.kll_merge_agg_double("sketch", BAND_SKETCH_SIZE).over(trailing_window)
    return _with_percentiles(
        repartition_by_keys(daily, "symbol").withColumn("sketch", merged), percentiles
    )


def count_daily_deliveries(updates: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct symbols and bars per UTC fetch date.

    `week_bars` merges the sketches of the date and the six before it, so a bar delivered on
    several of those dates is counted once.
    """
    daily = (
        drop_null_keys(updates)
        .groupBy(clock.utc_date(F.unix_millis("fetched_at")).alias("date"))
        .agg(
            F.count("*").alias("deliveries"),
            # The sketch would skip an empty string, so symbols are hashed too.
            F.hll_sketch_agg(F.xxhash64("symbol"), DISTINCT_SKETCH_BITS).alias(
                "symbols"
            ),
            F.hll_sketch_agg(
                F.xxhash64("symbol", "open_time"), DISTINCT_SKETCH_BITS
            ).alias("bars"),
        )
    )
    return (
        daily.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("date", "age").alias("fetch_date"))
        .agg(
            F.expr("max(IF(age = 0, deliveries, NULL)) AS deliveries"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(symbols), NULL)) AS symbols"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(bars), NULL)) AS bars"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("week_bars"),
        )
        .filter("deliveries IS NOT NULL")
    )


def compute_load_latency(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise load latency per session, in seconds from the end of a bar's hour to `loaded_at`.

    `slow_bars` counts the bars whose latency exceeds the daily aggregation's wait time.
    """
    delay = F.expr(f"(unix_micros(loaded_at) - (open_time + {HOUR}) * 1000) / 1e6")
    percentiles = (50, 90, 99)
    days = (
        bars.withColumns(
            {"session_start": clock.session_start("open_time", rules), "delay": delay}
        )
        .groupBy("session_start")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("delay") > AGGREGATION_WAIT / 1_000).alias("slow_bars"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx("delay", [k / 100 for k in percentiles], 2_000).alias(
                "answers"
            ),
        )
    )
    percentile_cols = {
        f"p{k}": F.col("answers")[index] for index, k in enumerate(percentiles)
    }
    return days.withColumns(percentile_cols).drop("answers")
