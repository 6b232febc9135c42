"""Queries that fit models to the stored bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.models import (
    analogs,
    change_points,
    clusters,
    factors,
    forecasts,
    garch,
    states,
)
from barwright.operators.reads import filter_closed_sessions
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.plans.snapshot import AS_OF, TEST_PERIOD
from barwright.sources.inputs import DataFolder
from barwright.workspace import create_work_folder


def analog_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the five sequences from other symbols most similar to each symbol's last ten ranges."""
    sessions = aggregate_daily_sessions(DataFolder(spark, data_dir).bars())
    return analogs.find_analogs(filter_closed_sessions(sessions, as_of))


def range_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history at change points into segments with a stable range level."""
    return change_points.segment_ranges(
        aggregate_daily_sessions(DataFolder(spark, data_dir).bars())
    )


def garch_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast the next hour's volatility."""
    return garch.fit_garch(DataFolder(spark, data_dir).bars())


def range_forecast(
    spark: SparkSession,
    data_dir: str,
    hold_out: forecasts.HoldOut = TEST_PERIOD,
    scores_path: str | None = None,
) -> DataFrame:
    """Forecast each test session's relative range, alongside the previous session's value.

    Model and baseline test scores are written to `scores_path`, which must be a new
    directory and defaults to a work folder.
    """
    forecast = forecasts.forecast_ranges(DataFolder(spark, data_dir).bars(), hold_out)
    forecast.report(scores_path or create_work_folder(spark, "range_forecast_scores"))
    return forecast.predictions


def range_band_forecast(
    spark: SparkSession,
    data_dir: str,
    hold_out: forecasts.HoldOut = TEST_PERIOD,
    scores_path: str | None = None,
) -> DataFrame:
    """Forecast percentile bands for the test sessions' relative ranges.

    Model and baseline test scores are written to `scores_path`, which must be a new
    directory and defaults to a work folder.
    """
    forecast = forecasts.forecast_bands(DataFolder(spark, data_dir).bars(), hold_out)
    forecast.report(
        scores_path or create_work_folder(spark, "range_band_forecast_scores")
    )
    return forecast.predictions


def breakout_classifier(
    spark: SparkSession,
    data_dir: str,
    hold_out: forecasts.HoldOut = TEST_PERIOD,
    scores_path: str | None = None,
) -> DataFrame:
    """Predict each test session's breakout probability as of six hours after it opens.

    Model and baseline test scores are written to `scores_path`, which must be a new
    directory and defaults to a work folder.
    """
    forecast = forecasts.forecast_breakouts(
        DataFolder(spark, data_dir).bars(), hold_out
    )
    forecast.report(
        scores_path or create_work_folder(spark, "breakout_classifier_scores")
    )
    return forecast.predictions


def intraday_clusters(
    spark: SparkSession, data_dir: str, clusters_path: str | None = None
) -> DataFrame:
    """Cluster symbols by their hourly range profile.

    Each cluster's size and mean profile are written to `clusters_path`, which must be a new
    directory and defaults to a work folder.
    """
    clustering = clusters.cluster_profiles(
        clusters.compute_hourly_profiles(DataFolder(spark, data_dir).bars())
    )
    clustering.clusters.write.parquet(
        clusters_path or create_work_folder(spark, "clusters")
    )
    return clustering.members


def volatility_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of daily ranges across symbols."""
    return factors.compute_pca_factors(
        aggregate_daily_sessions(DataFolder(spark, data_dir).bars())
    )


def hidden_volatility_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an HMM and return per-session calm/turbulent probabilities and transition probabilities."""
    _, sessions = states.fit_hmm(
        aggregate_daily_sessions(DataFolder(spark, data_dir).bars())
    )
    return sessions
