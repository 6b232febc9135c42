"""Historical and live session queries, returned as DataFrames or published as JSON documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.pages import page_bars, winning_prices
from barwright.operators.reads import (
    validate_history_days,
    filter_live_bars,
    get_live_sessions,
    get_recent_sessions,
)
from barwright.settings import (
    DEFAULT_HISTORY_DAYS,
    DEFAULT_RULES,
    MAX_HISTORY_DAYS,
    SessionRules,
)
from barwright.sources.documents import (
    build_history_documents,
    build_live_documents,
    write_documents,
)
from barwright.sources.feed import DEFAULT_RATE_LIMIT, RateLimit, read_bar_ranges
from barwright.sources.http_feed import Feed
from barwright.sources.inputs import read_instruments, read_pages
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import Location, open_sessions_table


def read_history(
    spark: SparkSession,
    sessions_location: Location | DataFrame,
    as_of: datetime,
    days: int = DEFAULT_HISTORY_DAYS,
    rules: SessionRules = DEFAULT_RULES,
    symbol: str | None = None,
) -> DataFrame:
    """Return the latest `days` stored sessions closed by `as_of`, for one symbol or for each.

    For a Parquet table, only the files containing those sessions are scanned, regardless of age.

    Raises:
        ValueError: If `days` is not between 1 and 365.
    """
    validate_history_days(days)
    if isinstance(sessions_location, DataFrame):
        sessions = sessions_location
    elif isinstance(
        table := open_sessions_table(spark, sessions_location, rules), ParquetTable
    ):
        sessions = table.read_newest(days, clock.session_start(as_of, rules), symbol)
    else:
        sessions = table.read()
    return get_recent_sessions(_filter_by_symbol(sessions, symbol), as_of, days, rules)


def publish_history(
    spark: SparkSession,
    sessions_location: Location | DataFrame,
    output_path: str,
    as_of: datetime,
    days: int = MAX_HISTORY_DAYS,
    rules: SessionRules = DEFAULT_RULES,
) -> None:
    """Write each symbol's session history as a JSON document, overwriting any previous export."""
    recent_sessions = read_history(spark, sessions_location, as_of, days, rules)
    write_documents(build_history_documents(recent_sessions, rules), output_path)


def read_live(
    spark: SparkSession,
    pages_path: str,
    as_of: datetime,
    rules: SessionRules = DEFAULT_RULES,
    symbol: str | None = None,
) -> DataFrame:
    """Compute the open session for one or all symbols from raw pages rather than stored tables."""
    since = (
        None if rules.context_days is None else clock.live_context_start(as_of, rules)
    )
    pages = _filter_by_symbol(read_pages(spark, pages_path, since), symbol)
    bar_versions = filter_live_bars(page_bars(pages), as_of, rules)
    return get_live_sessions(winning_prices(bar_versions), as_of, rules)


def fetch_live(
    symbols: DataFrame,
    feed: Feed,
    as_of: datetime,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch the open session for each of `symbols` directly from the feed, without storing it."""
    if rules.context_days is None:
        raise ValueError("a live read from the feed needs rules with context_days")
    ranges = symbols.select(
        "symbol",
        clock.live_context_start(as_of, rules).alias("start_time"),
        clock.to_millis_column(as_of).alias("end_time"),
    )
    return get_live_sessions(read_bar_ranges(ranges, feed, pacing), as_of, rules)


def fetch_listed_live(
    spark: SparkSession,
    instruments_path: str,
    feed: Feed,
    as_of: datetime,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
    rules: SessionRules = DEFAULT_RULES,
    symbol: str | None = None,
) -> DataFrame:
    """Fetch the open session for one or all listed symbols directly from the feed."""
    instruments = _filter_by_symbol(read_instruments(spark, instruments_path), symbol)
    return fetch_live(instruments, feed, as_of, pacing, rules)


def publish_live(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    as_of: datetime,
    rules: SessionRules = DEFAULT_RULES,
) -> None:
    """Write each symbol's open session as a JSON document, overwriting any previous export."""
    write_documents(
        build_live_documents(read_live(spark, pages_path, as_of, rules), rules),
        output_path,
    )


def _filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    return df if symbol is None else df.filter(F.col("symbol") == symbol)
