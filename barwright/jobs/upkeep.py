"""Maintenance jobs for the bars table: data retention and small-file compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barwright.operators.audit import compute_expected_ranges
from barwright.settings import DEFAULT_RULES, SessionRules
from barwright.sources.inputs import read_instruments
from barwright.sources.stores import open_bars_table
from barwright.workspace import materialize, scratch_folder


def retire_old_bars(
    spark: SparkSession,
    instruments_path: str,
    bars_path: str,
    archive_path: str,
    as_of: datetime,
    rules: SessionRules = DEFAULT_RULES,
) -> bool:
    """Archive and then delete bars older than each listed symbol's history start.

    The default start advances at the beginning of each year, and any older bars would fail the
    audit and force a full reload on every run. Expired bars are upserted into the archive by key
    before they are deleted, so an interruption can neither lose a bar nor archive it twice.
    Returns False if no bars have expired.
    """
    bars_table = open_bars_table(spark, bars_path)
    bars_table.recover()
    cutoffs = compute_expected_ranges(
        read_instruments(spark, instruments_path), as_of, rules
    )
    latest_cutoff = cutoffs.agg(F.max("start_time")).first()[0]
    if latest_cutoff is None:
        return False
    candidates = bars_table.read(until=latest_cutoff)
    expired = (
        candidates.join(cutoffs, "symbol")
        .filter("open_time < start_time")
        .select(*candidates.columns)
    )
    with scratch_folder(spark, "retention") as scratch_dir:
        expired = materialize(expired, f"{scratch_dir}/expired")
        return open_bars_table(spark, archive_path).upsert(
            expired
        ) and bars_table.delete(expired)


def compact_bars(spark: SparkSession, bars_path: str, since: datetime) -> None:
    """Compact the small files written by hourly loads in partitions from `since` onward."""
    open_bars_table(spark, bars_path).compact(since)
