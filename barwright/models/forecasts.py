"""Forecasts of a session's relative range, trained on all symbols and tested on later days.

Every feature is a recent range normalized by the symbol's own level, the mean of its previous
14 sessions, so one model covers both low- and high-volatility symbols.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.analytics.intraday import relative_bar_range
from barwright.functions import clock
from barwright.functions.numbers import exceeds_with_tolerance
from barwright.functions.quantiles import array_mean, array_quantile
from barwright.operators.bars import filter_valid_ohlc
from barwright.operators.percentiles import compute_exact_percentiles
from barwright.operators.rolling import previous_values, session_window_spec
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.schemas import BAR_KEY
from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules
from barwright.workspace import materialize

logger = logging.getLogger(__name__)

HISTORY_SESSIONS = 14
EARLY_HOURS = 6
BAND_FRACTIONS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Added to a ratio before taking its log, so that a zero-range session gives a finite value.
_LOG_RATIO_OFFSET = 0.05
_MAX_SCORE = 20.0

# Added to the dispersion estimate, because a small value from only 14 sessions is unreliable.
_BASELINE_STDDEV = 0.5

_HISTORY_FEATURES = (
    "last_1",
    "last_3",
    "last_7",
    "typical",
    "hourly",
    "closing",
    "weekend",
    "rested",
)
_EARLY_FEATURES = ("early_gap", "early_hourly", "early_bars", "hurdle")


@dataclass(frozen=True)
class HoldOut:
    """The hold-out test period. Training uses only sessions that had ended by its start."""

    start: datetime
    end: datetime

    def training(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("open_time") <= clock.epoch_ms(self.start) - DAY)

    def testing(self, df: DataFrame) -> DataFrame:
        start_ms = clock.epoch_ms(self.start)
        end_ms = clock.epoch_ms(self.end)
        return df.filter(F.col("open_time").between(start_ms, end_ms - 1))


@dataclass(frozen=True)
class ForecastResult:
    """Test-period predictions, with evaluation metrics for the model and its baseline."""

    predictions: DataFrame
    scores: dict[str, float | None]

    def report(self, path: str) -> None:
        """Write the metrics to a new directory as a single Parquet row, and log them."""
        columns = (
            F.lit(value).cast("double").alias(name)
            for name, value in self.scores.items()
        )
        self.predictions.sparkSession.range(1, numPartitions=1).select(
            *columns
        ).write.parquet(path)
        logger.warning("Test scores, stored in %s: %s", path, self.scores)


def forecast_ranges(
    bars: DataFrame, hold_out: HoldOut, rules: SessionRules = DEFAULT_RULES
) -> ForecastResult:
    """Forecast each test session's relative range. The baseline is the previous session's."""
    features_df = materialize(build_session_features(bars, rules))
    predicted = _score_to_range(_fit_range_model(hold_out.training(features_df))).alias(
        "predicted"
    )
    predictions = hold_out.testing(features_df).select(
        *BAR_KEY, "actual", "baseline", predicted
    )
    metrics = predictions.selectExpr(
        "count(*) AS cases",
        "avg(abs(predicted - actual)) AS mean_absolute_error",
        "avg(abs(baseline - actual)) AS baseline_mean_absolute_error",
    )
    return ForecastResult(predictions, metrics.first().asDict())


def forecast_bands(
    bars: DataFrame, hold_out: HoldOut, rules: SessionRules = DEFAULT_RULES
) -> ForecastResult:
    """Forecast the 10th, 50th and 90th percentile of each test session's relative range.

    Each band is the range forecast shifted by a percentile of the training residuals. Residuals
    are scaled by the dispersion of the symbol's recent ranges, so an erratic symbol gets a
    wider band. The baseline is the rolling percentiles, which are also the fallback when there
    is no training data.
    """
    features_df = materialize(build_session_features(bars, rules))
    train_df = hold_out.training(features_df)
    score = _fit_range_model(train_df)
    dispersion = F.col("scatter")
    residuals = train_df.withColumns(
        {"model": F.lit(0), "error": (F.col("target") - score) / dispersion}
    )
    residual_quantiles = compute_exact_percentiles(
        residuals, ["model"], "error", BAND_FRACTIONS
    ).first()
    baseline_bands = {
        name: array_quantile("ordered", p) for name, p in BAND_FRACTIONS.items()
    }
    model_bands = baseline_bands
    if residual_quantiles is not None:
        model_bands = {
            name: _score_to_range(score + dispersion * residual_quantiles[name])
            for name in BAND_FRACTIONS
        }

    def build_band_metrics(bands: dict[str, Column], prefix: str) -> list[Column]:
        actual = F.col("actual")
        errors = {p: actual - bands[name] for name, p in BAND_FRACTIONS.items()}
        pinball_loss = sum(
            F.greatest(p * error, (p - 1) * error) for p, error in errors.items()
        )
        covered = actual.between(bands["p10"], bands["p90"]).cast("double")
        return [
            F.avg(covered).alias(f"{prefix}coverage"),
            F.sum(pinball_loss).alias(f"{prefix}loss"),
        ]

    test_df = hold_out.testing(features_df)
    metric_columns = [
        *build_band_metrics(model_bands, ""),
        *build_band_metrics(baseline_bands, "baseline_"),
    ]
    metrics = test_df.agg(F.count("*").alias("cases"), *metric_columns)
    predictions = test_df.withColumns(model_bands).select(
        *BAR_KEY, "actual", *model_bands
    )
    return ForecastResult(predictions, metrics.first().asDict())


def forecast_breakouts(
    bars: DataFrame, hold_out: HoldOut, rules: SessionRules = DEFAULT_RULES
) -> ForecastResult:
    """Forecast the probability that a session's range exceeds its recent 75th percentile.

    The forecast is made six hours into the session. Sessions already above the threshold get
    probability 1, and the model is trained on the rest. The baseline always predicts the
    breakout rate of the training set.
    """
    features_df = materialize(
        build_session_features(bars, rules).filter("early_range IS NOT NULL")
    )
    features_df = features_df.withColumn(
        "breakout", exceeds_with_tolerance(F.col("actual"), F.col("threshold"))
    )
    label = F.col("breakout").cast("double")
    is_early_breakout = exceeds_with_tolerance(F.col("early_range"), F.col("threshold"))
    train_df = hold_out.training(features_df)
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial")
    score = _fit_linear_model(
        estimator,
        train_df.filter(~is_early_breakout),
        label,
        _HISTORY_FEATURES + _EARLY_FEATURES,
    )
    probability = (
        F.when(is_early_breakout, 1.0)
        .otherwise(1 / (1 + F.exp(-score)))
        .alias("probability")
    )
    predictions = hold_out.testing(features_df).select(
        *BAR_KEY, "breakout", probability
    )

    base_rate = train_df.agg(F.avg(label)).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("cases"),
        F.avg((F.col("probability") - label) ** 2).alias("mean_squared_error"),
        F.avg((F.lit(base_rate).cast("double") - label) ** 2).alias(
            "baseline_mean_squared_error"
        ),
    ).first()
    labelled_df = predictions.withColumn("label", label)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return ForecastResult(predictions, metrics.asDict() | {"area_under_roc": auc})


def build_session_features(
    bars: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build the target and features for each session that has 14 preceding sessions.

    Sessions are aggregated from valid bars only. History features use only earlier sessions;
    early features also use the first six hours of the current one.
    """
    elapsed = F.col("open_time") - clock.session_start("open_time", rules)
    is_early = elapsed < EARLY_HOURS * HOUR
    is_late = elapsed >= DAY - EARLY_HOURS * HOUR
    sessions = aggregate_daily_sessions(
        filter_valid_ohlc(bars),
        rules,
        bar_range=F.avg(relative_bar_range()),
        late_bar_range=F.avg(F.when(is_late, relative_bar_range())),
        early_bar_range=F.avg(F.when(is_early, relative_bar_range())),
        early_high=F.max(F.when(is_early, F.col("high_price"))),
        early_low=F.min(F.when(is_early, F.col("low_price"))),
        early_count=F.count_if(is_early),
    ).withColumn("actual", F.expr("range / open_price"))

    window_spec = session_window_spec()
    lookback_columns = {
        "earlier": previous_values("actual", HISTORY_SESSIONS),
        "baseline": F.lag("actual").over(window_spec),
        "mean_3": F.avg("actual").over(window_spec.rowsBetween(-3, -1)),
        "mean_7": F.avg("actual").over(window_spec.rowsBetween(-7, -1)),
        "bar_level": F.avg("bar_range").over(
            window_spec.rowsBetween(-HISTORY_SESSIONS, -1)
        ),
        "last_bar_range": F.lag("bar_range").over(window_spec),
        "last_late_range": F.lag(F.coalesce("late_bar_range", "bar_range")).over(
            window_spec
        ),
    }
    weekday = F.weekday(clock.utc_date("open_time"))
    features = {
        "last_1": _log_ratio("baseline", "level"),
        "last_3": _log_ratio("mean_3", "level"),
        "last_7": _log_ratio("mean_7", "level"),
        "typical": _log_ratio("median", "level"),
        "hourly": _log_ratio("last_bar_range", "bar_level"),
        "closing": _log_ratio("last_late_range", "bar_level"),
        "weekend": (weekday >= 5).cast("double"),
        "rested": weekday.isin(6, 0).cast("double"),
        "early_gap": _log_ratio("early_range", "threshold"),
        "early_hourly": _log_ratio("early_bar_range", "bar_level"),
        "early_bars": F.ln(F.col("early_count") + 1),
        "hurdle": _log_ratio("threshold", "level"),
        "scatter": _BASELINE_STDDEV
        + _log_ratio("wild", "level")
        - _log_ratio("calm", "level"),
    }
    return (
        sessions.withColumns(lookback_columns)
        .filter(F.size("earlier") == HISTORY_SESSIONS)
        .withColumn("ordered", F.sort_array("earlier"))
        .withColumns(
            {
                "level": array_mean("ordered"),
                "calm": array_quantile("ordered", 0.1, HISTORY_SESSIONS),
                "wild": array_quantile("ordered", 0.9, HISTORY_SESSIONS),
                "median": array_quantile("ordered", 0.5, HISTORY_SESSIONS),
                "threshold": array_quantile("ordered", 0.75, HISTORY_SESSIONS),
                "early_range": F.expr("(early_high - early_low) / open_price"),
            }
        )
        .select(
            *BAR_KEY,
            "actual",
            "baseline",
            "level",
            "ordered",
            "threshold",
            "early_range",
            F.when(F.col("level") > 0, _log_ratio("actual", "level")).alias("target"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )


def _log_ratio(value: str, scale: str) -> Column:
    """Return the smoothed log of `value / scale`; zero if they are equal or it is undefined."""
    return F.expr(
        f"ln((coalesce(try_divide({value}, {scale}), 1D) + {_LOG_RATIO_OFFSET}D) / {1 + _LOG_RATIO_OFFSET}D)"
    )


def _score_to_range(score: Column) -> Column:
    """Invert the `target` transform to convert a model score to a relative range."""
    return F.col("level") * F.greatest(
        F.exp(score) * (1 + _LOG_RATIO_OFFSET) - _LOG_RATIO_OFFSET, F.lit(0.0)
    )


def _fit_range_model(train_df: DataFrame) -> Column:
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    return _fit_linear_model(
        estimator,
        train_df.filter("target IS NOT NULL"),
        F.col("target"),
        _HISTORY_FEATURES,
    )


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, label: Column, features: Sequence[str]
) -> Column:
    """Fit a linear model and return its score as an expression; zero if `train_df` is empty.

    Weights are rounded to eight decimals to mask floating-point differences caused by the
    order in which task results are summed.
    """
    if train_df.isEmpty():
        return F.lit(0.0)
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(train_df.select(feature_vector, label.alias("label")))
    intercept = min(max(model.intercept, -_MAX_SCORE), _MAX_SCORE)
    weights = zip(model.coefficients.toArray(), features)
    terms = (f"{weight:.8f}D * {name}" for weight, name in weights)
    score_sql = " + ".join([f"{intercept:.8f}D", *terms])
    return F.expr(f"least(greatest({score_sql}, {-_MAX_SCORE}D), {_MAX_SCORE}D)")
