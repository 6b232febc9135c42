"""Jobs that download raw feed pages to the archive and decode them into bars."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.files import HadoopFileSystem
from barwright.jobs.issues import IssueReport, report_issues
from barwright.operators.audit import compute_expected_ranges
from barwright.operators.bars import deduplicate_by_version
from barwright.operators.page_quality import inspect_page_rows
from barwright.operators.pages import bars_of, mark_first_copies
from barwright.settings import DEFAULT_RULES, SessionRules
from barwright.sources.feed import (
    DEFAULT_RATE_LIMIT,
    RateLimit,
    TableFeed,
    advance_cursors,
    fetch_pages,
    follow_cursors,
    assign_cursor_batches,
)
from barwright.sources.http_feed import Feed
from barwright.sources.inputs import read_instruments, read_pages
from barwright.workspace import IterationCheckpointer, materialize, scratch_folder

logger = logging.getLogger(__name__)

_MAX_REPORTED_FAILURES = 20


def archive_ranges(
    ranges: DataFrame,
    feed: Feed,
    pages_path: str,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Fetch ranges, append all responses to the archive under a new fetch ID, and return them."""
    spark = ranges.sparkSession
    fetch_id = _next_fetch_id(spark, pages_path)
    fetch_pages(ranges, feed, fetch_id, pacing).write.parquet(pages_path, mode="append")
    return read_pages(spark, pages_path).filter(F.col("fetch_id") == fetch_id)


def download_histories(
    spark: SparkSession,
    instruments_path: str,
    feed: Feed | TableFeed,
    pages_path: str,
    as_of: datetime,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
    rules: SessionRules = DEFAULT_RULES,
    commit_pages: int = 500,
) -> DataFrame:
    """Download every listed symbol's history to the archive and return the full attempt log.

    Each commit writes at most `commit_pages` pages per connection. The archive is the only record
    of progress, so a restart or a later run requests only the remaining pages. Symbols are
    processed in batches of roughly one commit, so a commit does no work for symbols still queued.
    A permanent page failure stops that symbol's download and is logged; earlier pages are kept.
    """
    ranges = compute_expected_ranges(
        read_instruments(spark, instruments_path), as_of, rules
    )
    cursors = ranges.withColumn("history_page", F.lit(0).cast("long"))
    attempts = _read_history_pages(spark, pages_path)
    fetch_id = _next_fetch_id(spark, pages_path)
    checkpointer = IterationCheckpointer(spark)
    max_pages = max(1, commit_pages)
    with scratch_folder(spark, "cursors") as scratch_dir:
        pending = materialize(
            advance_cursors(cursors, attempts), f"{scratch_dir}/waiting"
        )
        queue = materialize(
            assign_cursor_batches(pending, pacing.connections, max_pages),
            f"{scratch_dir}/queue",
        )
        for (batch_id,) in sorted(queue.select("turn").distinct().collect()):
            cursors = checkpointer.advance(
                queue.filter(F.col("turn") == batch_id).drop("turn")
            )
            while not cursors.isEmpty():
                fetched_pages = follow_cursors(
                    cursors, feed, fetch_id, pacing, max_pages
                )
                fetched_pages.write.parquet(pages_path, mode="append")
                attempts = _read_history_pages(spark, pages_path).filter(
                    F.col("fetch_id") == fetch_id
                )
                cursors = checkpointer.advance(advance_cursors(cursors, attempts))
                fetch_id += 1
    checkpointer.discard()
    failures = failed_downloads(spark, pages_path)
    if sample_symbols := [
        row.symbol for row in failures.orderBy("symbol").take(_MAX_REPORTED_FAILURES)
    ]:
        logger.warning(
            "%d downloads failed, among them those of %s",
            failures.count(),
            sample_symbols,
        )
    return _to_attempt_log(_read_history_pages(spark, pages_path))


def failed_downloads(spark: SparkSession, pages_path: str) -> DataFrame:
    """Return the last attempt for each symbol whose download ended in failure."""
    attempt_log = _to_attempt_log(_read_history_pages(spark, pages_path))
    return deduplicate_by_version(
        attempt_log, F.struct("page_no", "attempt"), ["symbol"]
    ).filter("bars IS NULL")


def decode_archive(
    spark: SparkSession, pages_path: str, report_path: str | None = None
) -> tuple[DataFrame, IssueReport]:
    """Return all archived bars with duplicates flagged, and a report of decoding issues."""
    page_rows = materialize(inspect_page_rows(read_pages(spark, pages_path)))
    bars = mark_first_copies(bars_of(page_rows).drop("fetched_at"))
    return bars, report_issues(page_rows, path=report_path)


def _read_archived_pages(spark: SparkSession, pages_path: str) -> DataFrame:
    if not HadoopFileSystem(spark).exists(pages_path):
        return schemas.create_empty_df(spark, schemas.ARCHIVED_PAGES_SCHEMA)
    return spark.read.schema(schemas.ARCHIVED_PAGES_SCHEMA).parquet(pages_path)


def _next_fetch_id(spark: SparkSession, pages_path: str) -> int:
    return (
        _read_archived_pages(spark, pages_path).agg(F.max("fetch_id")).first()[0] or 0
    ) + 1


def _read_history_pages(spark: SparkSession, pages_path: str) -> DataFrame:
    return _read_archived_pages(spark, pages_path).filter("history_page IS NOT NULL")


def _to_attempt_log(attempts: DataFrame) -> DataFrame:
    attempt_cols = (
        "attempt",
        "start_time",
        "http_status",
        "bars",
        "last_open_time",
        "wait_ms",
    )
    return attempts.selectExpr("symbol", "history_page AS page_no", *attempt_cols)
