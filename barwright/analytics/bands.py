"""Rolling percentile bands, volatility regimes and percentile calibration for sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numbers import exceeds_with_tolerance
from barwright.functions.quantiles import array_quantile
from barwright.operators.rolling import build_long_format_windows, session_window_spec
from barwright.schemas import BAR_KEY
from barwright.settings import DEFAULT_RULES, METRIC_PREFIXES, SessionRules

# Default lookback window, in sessions.
BAND_SESSIONS = 30

REGIMES = ("low", "normal", "high")


def classify_percentile_bands(
    sessions: DataFrame, lookback: int = BAND_SESSIONS
) -> DataFrame:
    """Classify each session's move and range against the percentiles of prior sessions.

    `band` runs from "quiet" (below p10) through "low", "normal" and "high" to "extreme"
    (above p90). `exceeded` counts the sessions in the lookback window with a lower value.
    """
    value = F.col("metric_value")
    bounds = {
        f"p{k}": array_quantile("ordered", k / 100, lookback) for k in (10, 25, 75, 90)
    }
    band = (
        F.when(exceeds_with_tolerance(value, F.col("p90")), "extreme")
        .when(exceeds_with_tolerance(value, F.col("p75")), "high")
        .when(exceeds_with_tolerance(F.col("p10"), value), "quiet")
        .when(exceeds_with_tolerance(F.col("p25"), value), "low")
        .otherwise("normal")
    )
    exceeded_count = F.size(
        F.filter("ordered", lambda prior: exceeds_with_tolerance(value, prior))
    )
    return (
        build_long_format_windows(
            sessions, list(METRIC_PREFIXES), [lookback], include_current=False
        )
        .withColumns(bounds)
        .withColumns({"band": band, "exceeded": exceeded_count})
        .select(*BAR_KEY, "metric", "metric_value", *bounds, "band", "exceeded")
    )


def with_volatility_regimes(
    sessions: DataFrame, lookback: int = BAND_SESSIONS
) -> DataFrame:
    """Label each session with a full lookback window as "low", "normal" or "high" by its range.

    A range between p25 and p75 of the prior sessions' ranges is normal.
    """
    regime = (
        F.when(
            exceeds_with_tolerance(
                F.col("range"), array_quantile("ordered", 0.75, lookback)
            ),
            "high",
        )
        .when(
            exceeds_with_tolerance(
                array_quantile("ordered", 0.25, lookback), F.col("range")
            ),
            "low",
        )
        .otherwise("normal")
    )
    windows = build_long_format_windows(
        sessions, ["range"], [lookback], include_current=False
    )
    return windows.select(*BAR_KEY, "range", regime.alias("regime"))


def find_regime_streaks(regimes: DataFrame) -> DataFrame:
    """Return each symbol's runs of consecutive sessions in one regime, with the next regime."""
    window_spec = session_window_spec()
    is_streak_start = ~F.col("regime").eqNullSafe(F.lag("regime").over(window_spec))
    return (
        regimes.withColumn("begins", is_streak_start)
        .withColumn("streak", F.count_if("begins").over(window_spec))
        .groupBy("symbol", "streak", "regime")
        .agg(
            F.min("open_time").alias("open_time"),
            F.max("open_time").alias("end_time"),
            F.count("*").alias("sessions"),
            F.max("range").alias("max_range"),
        )
        .select(
            "symbol",
            F.col("open_time").alias("start_time"),
            "end_time",
            "regime",
            "sessions",
            "max_range",
            F.lead("regime").over(window_spec).alias("next_regime"),
        )
    )


def compute_transition_probabilities(
    regimes: DataFrame, horizons: Sequence[int] = (1, 5)
) -> DataFrame:
    """Compute regime transition probabilities across all symbols for each horizon, in sessions."""
    lead_cols = {
        str(horizon): F.lead("regime", horizon).over(session_window_spec())
        for horizon in horizons
    }
    counts = (
        regimes.withColumns(lead_cols)
        .unpivot("regime", list(lead_cols), "horizon", "to_regime")
        .selectExpr("int(horizon) AS horizon", "regime AS from_regime", "to_regime")
        .groupBy("horizon", "from_regime", "to_regime")
        .agg(F.count("*").alias("pairs"))
    )
    all_counts = _fill_missing_combinations(
        counts, horizon=horizons, from_regime=REGIMES, to_regime=REGIMES
    )
    from_regime_total = F.sum("pairs").over(
        Window.partitionBy("horizon", "from_regime")
    )
    return all_counts.fillna(0, ["pairs"]).withColumn(
        "probability", F.try_divide("pairs", from_regime_total)
    )


def evaluate_percentile_calibration(
    sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Score each rolling percentile as a forecast of the next session, across all symbols.

    `coverage` is the share of sessions at or below the percentile, ideally the percentile
    itself. `mean_loss` is the pinball loss, normalised by the open to make symbols comparable.
    """
    percentiles = sorted({50, *rules.percentiles})
    forecasts = [
        F.struct(
            F.lit(k).alias("percentile"),
            array_quantile("ordered", k / 100).alias("forecast"),
        )
        for k in percentiles
    ]
    actual = F.col("metric_value")
    forecast = F.col("forecast")
    fraction = F.col("percentile") / 100
    error = actual - forecast
    loss = F.greatest(fraction * error, (fraction - 1) * error) / F.col("open_price")
    metrics = list(METRIC_PREFIXES)
    scores = (
        build_long_format_windows(
            sessions, metrics, rules.windows, include_current=False
        )
        .filter("open_price > 0")
        .select(
            "metric", "window_size", actual, "open_price", F.inline(F.array(*forecasts))
        )
        .groupBy("metric", "window_size", "percentile")
        .agg(
            F.count("*").alias("cases"),
            F.avg((~exceeds_with_tolerance(actual, forecast)).cast("double")).alias(
                "coverage"
            ),
            F.avg(loss).alias("mean_loss"),
        )
    )
    all_scores = _fill_missing_combinations(
        scores, metric=metrics, window_size=rules.windows, percentile=percentiles
    )
    return all_scores.fillna(0, ["cases"])


def _fill_missing_combinations(summary: DataFrame, **dimensions: Sequence) -> DataFrame:
    """Return one row per combination of dimension values, with nulls where `summary` has no match."""
    combinations = summary.sparkSession.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        combinations = combinations.withColumn(name, F.explode(F.lit(list(values))))
    return combinations.join(summary, list(dimensions), "left")
