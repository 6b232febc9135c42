"""Data quality queries over the stored bars and the archived pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import gaps, quality
from barwright.operators.audit import (
    audit_histories,
    compute_expected_ranges,
    plan_loads,
    compute_symbol_extents,
)
from barwright.operators.bars import filter_finished_bars
from barwright.operators.page_quality import count_parse_failures, audit_pagination
from barwright.operators.pages import page_bars, winning_prices
from barwright.plans.snapshot import AS_OF
from barwright.sources.inputs import DataFolder


def _audit_stored_bars(data: DataFolder, as_of: datetime) -> DataFrame:
    return audit_histories(
        compute_expected_ranges(data.instruments(), as_of),
        compute_symbol_extents(data.bars()),
    )


def _find_stored_gaps(data: DataFolder, as_of: datetime) -> DataFrame:
    return gaps.find_gaps(
        data.bars(), compute_expected_ranges(data.instruments(), as_of)
    )


def integrity_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit each listed symbol's stored history and return its status and supporting metrics."""
    return _audit_stored_bars(DataFolder(spark, data_dir), as_of).drop(
        "start_time", "end_time"
    )


def backfill_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the load mode and time range of the next load for each listed symbol."""
    return plan_loads(_audit_stored_bars(DataFolder(spark, data_dir), as_of))


def missing_bars(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every expected hour that has no stored bar."""
    return gaps.missing_hours(_find_stored_gaps(DataFolder(spark, data_dir), as_of))


def gap_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise missing hours and gaps, with one row per listed symbol."""
    data = DataFolder(spark, data_dir)
    return gaps.summarise_gaps(
        _find_stored_gaps(data, as_of),
        compute_expected_ranges(data.instruments(), as_of),
    )


def gap_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each gap with the number of hours that can be backfilled from archived pages."""
    data = DataFolder(spark, data_dir)
    return gaps.with_repairable_hours(
        _find_stored_gaps(data, as_of), page_bars(data.pages())
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan the minimum number of feed requests needed to fetch all missing hours."""
    return gaps.plan_requests(_find_stored_gaps(DataFolder(spark, data_dir), as_of))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular hourly series per symbol, forward-filling gaps with the last close."""
    return gaps.fill_gaps(DataFolder(spark, data_dir).bars())


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active symbols missing a bar each hour, to distinguish outages from isolated gaps."""
    return gaps.compute_hourly_coverage(DataFolder(spark, data_dir).bars())


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sessions as complete, partial, dropped or empty, and count late-arriving bars."""
    return quality.classify_session_completeness(DataFolder(spark, data_dir).bars())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier bars whose price spread far exceeds the symbol's rolling baseline."""
    return quality.find_spikes(DataFolder(spark, data_dir).bars())


def feed_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored bars against the latest finished version of each bar in the feed."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_bars(
        winning_prices(filter_finished_bars(page_bars(data.pages()))), data.bars()
    )


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that fail numeric parsing, per symbol and field."""
    return count_parse_failures(DataFolder(spark, data_dir).pages())


def fetch_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archived fetches for failures, incomplete pagination and duplicate bars."""
    return audit_pagination(DataFolder(spark, data_dir).pages())
