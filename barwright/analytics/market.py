"""Cross-symbol summaries: daily top symbols, market breadth and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.analytics.bands import BAND_SESSIONS
from barwright.functions import clock
from barwright.functions.numbers import exceeds_with_tolerance
from barwright.functions.quantiles import array_quantile, sorted_tail
from barwright.operators.percentiles import compute_exact_percentiles
from barwright.operators.rolling import previous_values
from barwright.operators.sessions import normalize_sessions_by_open
from barwright.schemas import BAR_KEY
from barwright.settings import DAY
from barwright.workspace import materialize


def rank_daily_top_symbols(sessions: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's `top` symbols by range relative to the open, with their previous-day rank.

    This avoids ranking every symbol. Spark keeps each task's top rows before the shuffle, and
    the previous rank is computed by counting the symbols that ranked at or above each top symbol.
    """
    relative_metrics = materialize(
        normalize_sessions_by_open(sessions).selectExpr(
            *BAR_KEY,
            "relative_range",
            "(close_price - open_price) / open_price AS relative_move",
        )
    )
    rank_window = Window.partitionBy("open_time").orderBy(
        F.desc("relative_range"), "symbol"
    )
    ranked = relative_metrics.withColumn("position", F.row_number().over(rank_window))
    top_symbols = ranked.filter(F.col("position") <= top)

    previous_day = relative_metrics.selectExpr(
        "symbol", f"open_time + {DAY} AS open_time", "relative_range AS previous_range"
    )
    top_symbols = top_symbols.join(previous_day, list(BAR_KEY), "left")
    top_symbols = materialize(top_symbols)
    candidates = previous_day.toDF("rival", "open_time", "rival_range")
    ranks_at_or_above = F.expr(
        "rival_range > previous_range OR (rival_range = previous_range AND rival <= symbol)"
    )
    previous_ranks = (
        candidates.join(top_symbols, "open_time")
        .filter(ranks_at_or_above)
        .groupBy(*BAR_KEY)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_symbols.join(previous_ranks, list(BAR_KEY), "left").select(
        "open_time",
        "position",
        "symbol",
        "relative_range",
        "relative_move",
        "previous_position",
    )


def compute_market_breadth(sessions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute rising, falling and breakout counts and range percentiles per quote asset and day.

    A breakout is a range above the 90th percentile of the symbol's previous 30 sessions.
    """
    group_keys = ["quote_asset", "open_time"]
    breakout_threshold = array_quantile("ordered", 0.9, BAND_SESSIONS)
    flagged = materialize(
        sessions.join(instruments.select("symbol", "quote_asset"), "symbol")
        .withColumn("earlier", previous_values("range", BAND_SESSIONS))
        .withColumn("ordered", sorted_tail("earlier", BAND_SESSIONS))
        .select(
            *group_keys,
            F.expr("close_price > open_price AS rose"),
            F.expr("close_price < open_price AS fell"),
            exceeds_with_tolerance(F.col("range"), breakout_threshold).alias(
                "broke_out"
            ),
            F.expr("IF(open_price > 0, range / open_price, NULL) AS relative_range"),
        )
    )
    counts = flagged.groupBy(*group_keys).agg(
        F.count("*").alias("symbols"),
        F.count_if("rose").alias("rising"),
        F.count_if("fell").alias("falling"),
        F.count_if("broke_out").alias("breakouts"),
    )
    fractions = {"median_relative_range": 0.5, "p90_relative_range": 0.9}
    return counts.join(
        compute_exact_percentiles(flagged, group_keys, "relative_range", fractions),
        group_keys,
        "left",
    )


def build_monthly_report(sessions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Summarise relative session ranges by UTC month at symbol, sector and market level.

    Every statistic is computed over the group's sessions, not over subgroup means or percentiles.
    """
    group_keys = ["group_kind", "group_name", "month_start"]
    fractions = {"median_value": 0.5, "p90_value": 0.9}
    month = F.trunc(clock.utc_date("open_time"), "month").alias("month_start")
    # collect_list is bounded: a symbol has at most 31 sessions a month.
    monthly = materialize(
        normalize_sessions_by_open(sessions)
        .groupBy("symbol", month)
        .agg(
            F.sort_array(F.collect_list("relative_range")).alias("ordered"),
            F.count("*").alias("sessions"),
            F.sum("relative_range").alias("total"),
            F.max("relative_range").alias("max_value"),
        )
        .join(instruments.select("symbol", "sector"), "symbol", "left")
    )
    per_symbol = monthly.withColumns(
        {
            "group_kind": F.lit("symbol"),
            "group_name": F.col("symbol"),
            "symbols": F.lit(1).cast("long"),
            **{
                name: array_quantile("ordered", fraction)
                for name, fraction in fractions.items()
            },
        }
    )
    members = monthly.selectExpr(
        "*", "stack(2, 'sector', sector, 'market', 'all') AS (group_kind, group_name)"
    ).filter("group_name IS NOT NULL")
    values = members.select(*group_keys, F.explode("ordered").alias("value"))
    rollups = (
        members.groupBy(*group_keys)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("symbols"),
            F.sum("total").alias("total"),
            F.max("max_value").alias("max_value"),
        )
        .join(
            compute_exact_percentiles(values, group_keys, "value", fractions),
            group_keys,
        )
    )
    mean_expr = "total / sessions AS mean_value"
    columns = [*group_keys, "sessions", "symbols", mean_expr, *fractions, "max_value"]
    return per_symbol.selectExpr(*columns).unionByName(rollups.selectExpr(*columns))
