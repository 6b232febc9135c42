"""Data quality checks on bars: validation, spikes, session completeness and reconciliation."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.functions.numbers import is_close, exceeds_with_tolerance, nan_to_null
from barwright.functions.quantiles import array_quantile
from barwright.operators.bars import replace_nan_with_null
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.operators.rolling import session_window_spec
from barwright.operators.sessions import session_keys
from barwright.schemas import BAR_KEY, PRICE_COLUMNS
from barwright.settings import DAY, DEFAULT_RULES, HOUR, MINUTE, SessionRules

# Grace period after a session ends during which the daily aggregation waits for its bars.
AGGREGATION_WAIT = 5 * MINUTE


def validate_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the rules a bar violates, and a `valid` flag.

    Input columns are unchanged. A comparison with a missing value does not count as a
    violation, so each problem is reported only once.
    """
    prices = [nan_to_null(name) for name in PRICE_COLUMNS]
    _, high, low, _ = prices
    volume = nan_to_null("volume")
    rules = {
        "missing_key": F.expr("symbol IS NULL OR open_time IS NULL"),
        "unknown_symbol": F.expr("symbol IS NOT NULL AND listed IS NULL"),
        "off_hour": ~clock.is_whole_hour("open_time"),
        "bad_close_time": F.col("close_time")
        != F.try_add("open_time", F.lit(HOUR - 1)),
        "missing_price": functools.reduce(operator.or_, map(F.isnull, prices)),
        "non_positive_price": F.least(*prices) <= 0,
        "price_order": (high < F.greatest(*prices)) | (low > F.least(*prices)),
        "bad_volume": (volume < 0)
        | (volume < nan_to_null("taker_buy_base_asset_volume")),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    listed_symbols = instruments.select("symbol", F.lit(True).alias("listed"))
    validated = bars.join(listed_symbols, "symbol", "left").select(
        *bars.columns, reasons.alias("reasons")
    )
    return validated.withColumn("valid", F.col("reasons") == "")


def find_spikes(bars: DataFrame, lookback: int = 48, factor: float = 10.0) -> DataFrame:
    """Return the bars whose price spread exceeds `factor` times the rolling median spread.

    A bar's spread is the maximum of its four prices minus the minimum, so zero prices and
    outlier closes are also detected. The baseline is the median spread of the symbol's previous
    `lookback` bars that have all four prices. A bar with less history, or with a baseline of
    zero, is never a spike.
    """

    def detect_spikes(spreads: DataFrame, window_ops: WindowOps) -> DataFrame:
        recent_spreads = F.collect_list("spread").over(
            window_ops.window.rowsBetween(-lookback, -1)
        )
        spread = F.col("spread")
        baseline = F.col("baseline")
        return (
            window_ops.sliding(spreads, before=lookback, recent=recent_spreads)
            .filter(F.size("recent") == lookback)
            # The median is at least the minimum, so this prefilter skips the sort for most bars.
            .filter(spread > F.array_min("recent") * factor)
            .withColumn("ordered", F.explode(F.array(F.sort_array("recent"))))
            .withColumn("baseline", array_quantile("ordered", 0.5, lookback))
            .filter((baseline > 0) & exceeds_with_tolerance(spread, baseline * factor))
            .select(*BAR_KEY, "spread", "baseline", (spread / baseline).alias("ratio"))
        )

    price_spread = F.greatest(*PRICE_COLUMNS) - F.least(*PRICE_COLUMNS)
    bar_spreads = bars.dropna(subset=list(PRICE_COLUMNS)).select(
        *BAR_KEY, price_spread.alias("spread")
    )
    return apply_skew_aware_window(
        bar_spreads, ["symbol"], ["open_time"], detect_spikes
    )


def classify_session_completeness(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Classify the completeness of each session from a symbol's first bar through its last.

    `session_state` is "empty" if there are no bars, "dropped" if a price column is missing in
    every bar, "complete" if 24 hour-aligned bars have all four prices, and "partial" otherwise.
    `late_bars` counts the bars loaded after the daily aggregation ran.
    """
    has_all_prices = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS)
    )
    deadline = clock.session_start("open_time", rules) + (DAY + AGGREGATION_WAIT)
    sessions = (
        replace_nan_with_null(bars)
        .groupBy(*session_keys(rules))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(has_all_prices & clock.is_whole_hour("open_time")).alias(
                "good_hours"
            ),
            F.count_if(F.col("loaded_at") > F.timestamp_millis(deadline)).alias(
                "late_bars"
            ),
            (F.least(*map(F.count, PRICE_COLUMNS)) == 0).alias("dropped"),
        )
    )
    # Each non-empty session also generates rows for the empty sessions that follow it.
    last_empty = F.coalesce(
        F.lead("open_time").over(session_window_spec()) - DAY, "open_time"
    )
    session_starts = F.sequence("open_time", "last_empty", F.lit(DAY).cast("long"))
    is_empty = F.col("session_start") > F.col("open_time")
    state = (
        F.when(is_empty, "empty")
        .when(F.col("dropped"), "dropped")
        .when(F.col("good_hours") == 24, "complete")
        .otherwise("partial")
    )
    counts = [
        F.when(is_empty, 0).otherwise(F.col(name)).alias(name)
        for name in ("bars", "good_hours", "late_bars")
    ]
    return (
        sessions.withColumn("last_empty", last_empty)
        .withColumn("session_start", F.explode(session_starts))
        .select("symbol", "session_start", *counts, state.alias("session_state"))
    )


def reconcile_bars(
    feed_bars: DataFrame, stored_bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count matching, differing, feed-only and store-only bars per symbol and session."""

    def select_prices(bars: DataFrame, alias: str) -> DataFrame:
        return replace_nan_with_null(bars).select(
            *BAR_KEY, F.struct(*PRICE_COLUMNS).alias(alias)
        )

    feed, store = F.col("feed"), F.col("store")
    in_both = feed.isNotNull() & store.isNotNull()
    prices_match = functools.reduce(
        operator.and_, (is_close(feed[name], store[name]) for name in PRICE_COLUMNS)
    )
    return (
        select_prices(feed_bars, "feed")
        .join(select_prices(stored_bars, "store"), list(BAR_KEY), "full")
        .groupBy(*session_keys(rules, "session_start"))
        .agg(
            F.count_if(in_both & prices_match).alias("same_bars"),
            F.count_if(in_both & ~prices_match).alias("different_bars"),
            F.count_if(store.isNull()).alias("feed_only"),
            F.count_if(feed.isNull()).alias("store_only"),
        )
    )
