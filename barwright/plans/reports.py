"""Reporting queries over sessions, the market and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import (
    bands,
    correlation,
    intraday,
    market,
    requests,
    sketches,
    smoothing,
)
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.sources.inputs import DataFolder
from barwright.workspace import materialize, create_work_folder


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).bars()


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_sessions(_read_bars(spark, data_dir))


def _read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).instruments()


def clock_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Moscow timestamp, date, and load and read time bounds of each logged request."""
    bounds_df = requests.with_request_time_bounds(
        DataFolder(spark, data_dir).requests()
    )
    return bounds_df.withColumnsRenamed(
        {"local_iso": "moscow_iso", "local_date": "moscow_date"}
    )


def statistics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged history request and compute its response as of the request time."""
    data = DataFolder(spark, data_dir)
    return requests.answer_history_requests(
        data.requests(), aggregate_daily_sessions(data.bars())
    )


def live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged live request's response from feed updates as of the request time."""
    data = DataFolder(spark, data_dir)
    return requests.answer_live_requests(data.requests(), data.updates())


def trailing_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour move and range for every bar."""
    return intraday.compute_trailing_24h_stats(_read_bars(spark, data_dir))


def live_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live session statistics as of each stored bar."""
    return intraday.compute_running_statistics(
        _read_bars(spark, data_dir), (7, 30), {"median": 0.5, "p90": 0.9}
    )


def opening_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's typical session statistics across session opening hours."""
    return intraday.compare_opening_hours(_read_bars(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's hourly range by Moscow weekday and hour, with subtotals."""
    return intraday.compute_weekly_profile(_read_bars(spark, data_dir))


def range_build_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical fraction of a session's final range reached after each hour."""
    return intraday.compute_cumulative_range_profile(_read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's realized volatility from its hourly bars."""
    return intraday.compute_realized_volatility(_read_bars(spark, data_dir))


def session_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's move and range into percentile bands of the previous 30 sessions."""
    return bands.classify_percentile_bands(_load_sessions(spark, data_dir))


def regime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive calm, normal or turbulent sessions."""
    return bands.find_regime_streaks(
        bands.with_volatility_regimes(_load_sessions(spark, data_dir))
    )


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regime transition probabilities at horizons of one and five sessions."""
    return bands.compute_transition_probabilities(
        bands.with_volatility_regimes(_load_sessions(spark, data_dir))
    )


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of each published rolling percentile against the next session."""
    return bands.evaluate_percentile_calibration(_load_sessions(spark, data_dir))


def smoothed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed move, range and true range."""
    return smoothing.smooth_sessions(_load_sessions(spark, data_dir))


def volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols per day by range relative to the open."""
    return market.rank_daily_top_symbols(_load_sessions(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols that rose, fell or exceeded their typical range, per quote asset and day."""
    return market.compute_market_breadth(
        _load_sessions(spark, data_dir), _read_instruments(spark, data_dir)
    )


def monthly_volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative ranges by month at the symbol, sector and market levels."""
    return market.build_monthly_report(
        _load_sessions(spark, data_dir), _read_instruments(spark, data_dir)
    )


def sector_range_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily ranges between symbols in the same sector."""
    return correlation.compute_range_correlations(
        _load_sessions(spark, data_dir), _read_instruments(spark, data_dir)
    )


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols connected by strongly correlated hourly moves."""
    return correlation.find_correlated_groups(
        _read_bars(spark, data_dir), _read_instruments(spark, data_dir)
    )


def approx_range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly relative range percentiles per quote asset from stored monthly sketches."""
    sketches_df = sketches.build_monthly_range_sketches(
        _read_bars(spark, data_dir), _read_instruments(spark, data_dir)
    )
    return sketches.compute_range_percentiles(
        materialize(sketches_df, create_work_folder(spark, "sketches"))
    )


def approx_long_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentile bands of hourly ranges over a trailing 90-day window."""
    return sketches.compute_trailing_range_bands(_read_bars(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars and symbols delivered per day and per trailing week."""
    return sketches.count_daily_deliveries(DataFolder(spark, data_dir).updates())


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the load latency of stored bars per day."""
    return sketches.compute_load_latency(_read_bars(spark, data_dir))
