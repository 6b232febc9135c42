"""End-to-end daily pipeline that ingests, aggregates and reads with a single as-of time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs.aggregate import refresh_sessions
from barwright.jobs.ingest import ingest_bars
from barwright.jobs.replies import read_history
from barwright.operators.reads import validate_history_days
from barwright.settings import DEFAULT_HISTORY_DAYS, DEFAULT_RULES, SessionRules
from barwright.sources.feed import DEFAULT_RATE_LIMIT, RateLimit
from barwright.sources.http_feed import Feed
from barwright.sources.stores import Location


def run_cycle(
    spark: SparkSession,
    instruments_path: str,
    pages_path: str,
    bars_location: Location,
    sessions_location: Location,
    as_of: datetime,
    *,
    days: int = DEFAULT_HISTORY_DAYS,
    feed: Feed | None = None,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest bars, refresh the sessions table and return the recent session history.

    Missing tables are created. A failed stage raises, so downstream stages never see a partial
    load. Every stage resumes from the stored tables, so the cycle can be restarted at any point.
    """
    validate_history_days(days)
    ingest_bars(
        spark,
        instruments_path,
        pages_path,
        bars_location,
        as_of,
        feed=feed,
        pacing=pacing,
        only_changes=True,
        rules=rules,
    )
    refresh_sessions(spark, bars_location, sessions_location, rules)
    return read_history(spark, sessions_location, as_of, days, rules)
