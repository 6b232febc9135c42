"""Parallel, rate-limited fetching of time ranges for many symbols from a paginated bar feed."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barwright import schemas
from barwright.operators.gaps import split_ranges
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.operators.pages import bars_of, page_rows, winning_bars
from barwright.settings import HOUR, BARS_PER_PAGE
from barwright.sources.http_feed import Feed, FeedResponse
from barwright.workspace import materialize

# One hour less than a full page, so a complete chunk is not mistaken for a truncated response.
CHUNK_HOURS = BARS_PER_PAGE - 1

# Client errors are permanent, except for 408 (timeout) and 429 (throttled).
_NON_RETRYABLE_STATUSES = frozenset(range(400, 500)) - {408, 429}

_BATCH_BYTES = 8 << 20
_INTEGER_PATTERN = re.compile(r" *([+-]?)0*([0-9]{1,19}) *")


class FeedError(RuntimeError):
    """Raised when some requests get no valid response, leaving the fetched range incomplete."""


@dataclass(frozen=True)
class RateLimit:
    """Rate limit and retry policy: at most `connections / pause_seconds` requests per second.

    Attributes:
        connections: Number of tasks that send requests concurrently.
        pause_seconds: Delay after each request, extended if Retry-After is longer.
        attempts: Maximum attempts per page on throttling, server errors, and malformed or
            missing responses.
        backoff: Multiplier applied to the delay with each failed attempt.
        sleep: Function called to wait for a given number of seconds.
    """

    connections: int = 1
    pause_seconds: float = 0.5
    attempts: int = 3
    backoff: float = 1.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.connections < 1 or self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                f"{self} needs a connection, an attempt and no negative pause"
            )


DEFAULT_RATE_LIMIT = RateLimit()


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by tables, for example to replay an archive.

    Attributes:
        attach: Adds a `source` column to each range with the rows its requests may need.
        open: Builds the feed for one range from its `source`, in the task that reads the range.
    """

    attach: Callable[[DataFrame], DataFrame]
    open: Callable[[pa.Scalar], Feed]


_WorkItems = Iterator[tuple[Feed, dict]]


def fetch_pages(
    ranges: DataFrame,
    feed: Feed | TableFeed,
    fetch_id: int,
    pacing: RateLimit = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Fetch time ranges and return one row per request attempt, with its raw response.

    Each range is split into page-sized chunks that are fetched independently, so a long history
    is distributed across all connections and an empty or failed page does not stop the fetch.
    Page numbers are unique within the fetch, but not consecutive.

    Requests are sent every time the result is evaluated, so materialize it before use.

    Args:
        ranges: The inclusive ranges to fetch, as (symbol, start_time, end_time).
        feed: The feed to send requests to.
        fetch_id: Identifies this fetch. Must be greater than all previous fetch IDs.
        pacing: The rate limit and retry policy.
    """

    def fetch_chunks(work_items: _WorkItems) -> Iterator[dict]:
        for client, chunk in work_items:
            yield from _fetch_chunk(client, pacing, **chunk)

    chunks = split_ranges(
        ranges.select("symbol", "start_time", "end_time"), CHUNK_HOURS
    )
    return _fetch_in_parallel(chunks, feed, fetch_chunks, fetch_id, pacing)


def follow_cursors(
    cursors: DataFrame,
    feed: Feed | TableFeed,
    fetch_id: int,
    pacing: RateLimit,
    pages: int,
) -> DataFrame:
    """Fetch up to `pages` pages per connection and return the attempts, as in `fetch_pages`.

    Each cursor (symbol, start_time, end_time, history_page) is paginated sequentially. It moves
    to one hour after the last bar, or skips one page's worth of hours after an empty page, and
    stops early if a page fails permanently.
    """

    def paginate(work_items: _WorkItems) -> Iterator[dict]:
        pages_left = pages
        for client, cursor in work_items:
            symbol, start_time, end_time, page_no = cursor.values()
            while pages_left and start_time <= end_time:
                attempts = list(
                    _fetch_page_with_retries(
                        client, pacing, symbol, start_time, end_time
                    )
                )
                yield from (attempt | {"history_page": page_no} for attempt in attempts)
                pages_left, page_no, last_ts = (
                    pages_left - 1,
                    page_no + 1,
                    attempts[-1]["last_open_time"],
                )
                if attempts[-1]["bars"] is None:
                    break
                has_new_bars = last_ts is not None and last_ts >= start_time
                start_time = (
                    last_ts + HOUR
                    if has_new_bars
                    else start_time + BARS_PER_PAGE * HOUR
                )

    work_df = cursors.select("symbol", "start_time", "end_time", "history_page")
    return _fetch_in_parallel(work_df, feed, paginate, fetch_id, pacing)


def advance_cursors(cursors: DataFrame, attempts: DataFrame) -> DataFrame:
    """Advance cursors past the attempts from `follow_cursors` and return those still open.

    A permanently failed page is retried only if the cursor now has a later `end_time`.
    """
    attempt_cols = (
        "history_page",
        "attempt",
        "start_time",
        "end_time",
        "bars",
        "last_open_time",
    )
    latest_attempts = attempts.groupBy("symbol").agg(
        F.max(F.struct(*attempt_cols)).alias("last")
    )
    next_start_expr = f"""CASE
        WHEN last.bars IS NULL THEN last.start_time
        WHEN last.last_open_time >= last.start_time THEN last.last_open_time + {HOUR}
        ELSE least(last.start_time + {BARS_PER_PAGE * HOUR}, last.end_time + 1) END"""
    return (
        cursors.join(latest_attempts, "symbol", "left")
        .where("last IS NULL OR last.bars IS NOT NULL OR last.end_time < end_time")
        .selectExpr(
            "symbol",
            f"coalesce({next_start_expr}, start_time) AS start_time",
            "end_time",
            "coalesce(last.history_page + 1, history_page) AS history_page",
        )
        .where("start_time <= end_time")
    )


def assign_cursor_batches(
    cursors: DataFrame, connections: int, pages: int
) -> DataFrame:
    """Batch cursors in symbol order, about `pages` pages per connection, adding the ID as `turn`.

    All cursors must have the same `end_time`. Page counts are estimated from each time range;
    the estimate only affects how balanced the batches are, not the results.
    """
    estimated_pages = F.expr(
        f"least(try_subtract(end_time, start_time) DIV {BARS_PER_PAGE * HOUR} + 1, {pages})"
    )

    def add_batch_id(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        batch_expr = f"(due - 1) DIV {connections * pages} AS turn"
        return window_ops.running(df, due=(F.sum, estimated_pages)).selectExpr(
            *cursors.columns, batch_expr
        )

    return apply_skew_aware_window(cursors, ["end_time"], ["symbol"], add_batch_id)


def read_bar_ranges(
    ranges: DataFrame, feed: Feed | TableFeed, pacing: RateLimit = DEFAULT_RATE_LIMIT
) -> DataFrame:
    """Fetch and deduplicate all bars within the given ranges.

    Raises:
        FeedError: If a request exhausts its retries or fails with a non-retryable status.
    """
    attempts = materialize(fetch_pages(ranges, feed, 0, pacing))
    is_final = (F.col("attempt") == pacing.attempts) | F.col("http_status").isin(
        *_NON_RETRYABLE_STATUSES
    )
    failure_count, example = (
        attempts.where(F.col("bars").isNull() & is_final)
        .agg(
            F.count("*"),
            F.min(F.struct("symbol", "start_time", "end_time", "http_status")),
        )
        .first()
    )
    if failure_count:
        raise FeedError(
            f"{failure_count} requests failed, among them {example.asDict()}"
        )
    bars = bars_of(
        page_rows(attempts).where("open_time BETWEEN start_time AND end_time")
    )
    return winning_bars(bars).select(*schemas.BAR_COLUMNS)


def _fetch_in_parallel(
    work_df: DataFrame,
    feed: Feed | TableFeed,
    fetch_fn: Callable[[_WorkItems], Iterator[dict]],
    fetch_id: int,
    pacing: RateLimit,
) -> DataFrame:
    """Run `fetch_fn` over `work_df` with one partition per connection and return the attempts."""
    arrow_schema = to_arrow_schema(schemas.ARCHIVED_PAGES_SCHEMA)
    if isinstance(feed, TableFeed):
        work_df, open_feed = feed.attach(work_df), feed.open
    else:
        work_df, open_feed = work_df.withColumn("source", F.lit(0)), lambda source: feed

    def iter_work_items(batches: Iterator[pa.RecordBatch]) -> _WorkItems:
        for batch in batches:
            rows = batch.drop_columns("source").to_pylist()
            yield from zip(map(open_feed, batch["source"]), rows, strict=True)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffer_size = [], 0
        for page in fetch_fn(iter_work_items(batches)):
            pages.append(page)
            buffer_size += len(page["body"] or "")
            if buffer_size >= _BATCH_BYTES or len(pages) >= BARS_PER_PAGE:
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                pages, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    return (
        work_df.repartition(pacing.connections, "symbol", "start_time")
        .sortWithinPartitions("symbol", "start_time")
        .mapInArrow(fetch_partition, schemas.ARCHIVED_PAGES_SCHEMA)
        .withColumns(
            {
                "fetch_id": F.lit(fetch_id).cast("long"),
                "page_no": F.monotonically_increasing_id(),
            }
        )
    )


def _fetch_chunk(
    feed: Feed, pacing: RateLimit, symbol: str, start_time: int, end_time: int
) -> Iterator[dict]:
    """Paginate one chunk until a page has no bars in range or a partial page reaches the end."""
    while start_time <= end_time:
        yield from (
            attempts := list(
                _fetch_page_with_retries(feed, pacing, symbol, start_time, end_time)
            )
        )
        open_times = attempts[-1]["open_times"] or []
        last_ts = max(
            (ts for ts in open_times if start_time <= ts <= end_time), default=None
        )
        if last_ts is None or (
            len(open_times) < BARS_PER_PAGE and last_ts + HOUR > end_time
        ):
            return
        start_time = last_ts + 1


def _fetch_page_with_retries(
    feed: Feed, pacing: RateLimit, symbol: str, start_time: int, end_time: int
) -> Iterator[dict]:
    """Yield each attempt to fetch one page, after its delay. `bars` is None if it failed."""
    for attempt in range(1, pacing.attempts + 1):
        fetched_at = datetime.now(UTC)
        response = feed.request(symbol, start_time, end_time, BARS_PER_PAGE)
        open_times = _parse_open_times(response)
        backoff_factor = pacing.backoff**attempt if open_times is None else 1
        delay = max(pacing.pause_seconds * backoff_factor, response.retry_after)
        pacing.sleep(delay)
        yield {
            "symbol": symbol,
            "start_time": start_time,
            "end_time": end_time,
            "fetched_at": fetched_at,
            "http_status": response.status,
            "body": response.body,
            "attempt": attempt,
            "open_times": open_times,
            "bars": None if open_times is None else len(open_times),
            "last_open_time": max(open_times) if open_times else None,
            "wait_ms": round(1_000 * delay),
        }
        if open_times is not None or response.status in _NON_RETRYABLE_STATUSES:
            return


def _parse_open_times(response: FeedResponse) -> list[int] | None:
    """Return the open times of the bars in a response, or None if it failed or is malformed."""
    try:
        rows = json.loads(response.body) if response.status == 200 else None
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(rows, list) or not all(isinstance(row, list) for row in rows):
        return None
    raw_times = (str(row[0]) for row in rows if len(row) == schemas.FEED_ROW_CELLS)
    open_times = (
        int("".join(match.groups()))
        for match in map(_INTEGER_PATTERN.fullmatch, raw_times)
        if match
    )
    return [ts for ts in open_times if -(2**63) <= ts < 2**63]
