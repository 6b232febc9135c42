"""Tests for the paginated feed source. No test opens a connection; the URL below is fake."""

import io
import urllib.error
import urllib.parse
from itertools import pairwise

import pytest

from barwright import schemas
from barwright.jobs import archive
from barwright.jobs.replies import fetch_live
from barwright.settings import DAY, HOUR, MINUTE
from barwright.sources.feed import FeedError, RateLimit, TableFeed, read_bar_ranges
from barwright.sources.http_feed import HttpFeed, FeedResponse
from tests.building import (
    START,
    SimulatedCrash,
    bar,
    cells,
    make_df,
    instrument,
    ms_to_datetime,
    make_time_range_df,
    values,
    write_rows,
)
from tests.feeds import NO_PAUSE_RATE_LIMIT, ListFeed


def make_feed(open_times, folder, **feed_options):
    return ListFeed(
        {"A": [cells(bar(open_time)) for open_time in open_times]},
        folder,
        **feed_options,
    )


def test_pagination_continues_after_empty_page(spark, tmp_path):
    open_times = [
        START + hour * HOUR for hour in (-1, *range(900), 2_500, 3_000, 3_001)
    ]
    feed = make_feed(open_times, tmp_path)
    bars_df = read_bar_ranges(
        make_time_range_df(spark, START, START + 3_000 * HOUR),
        feed,
        NO_PAUSE_RATE_LIMIT,
    )
    assert values(bars_df, "open_time") == open_times[1:-1]
    assert [limit for *_, limit in feed.requests()] == [1_000] * 6


def test_pagination_continues_when_off_hour_bars_fill_page(spark, tmp_path):
    open_times = [START + step * 20 * MINUTE for step in range(2_300)]
    bars_df = read_bar_ranges(
        make_time_range_df(spark, START, open_times[-1]),
        make_feed(open_times, tmp_path),
        NO_PAUSE_RATE_LIMIT,
    )
    assert values(bars_df, "open_time") == open_times


def test_empty_range_sends_no_requests_and_preserves_schema(spark, tmp_path):
    feed = make_feed([START], tmp_path)
    bars_df = read_bar_ranges(
        make_time_range_df(spark, START + 1, START), feed, NO_PAUSE_RATE_LIMIT
    )
    assert bars_df.dtypes == make_df(spark, [], schemas.BARS_SCHEMA).dtypes
    assert bars_df.isEmpty() and not feed.requests()


def test_transient_failures_are_retried_with_exponential_backoff(spark, tmp_path):
    feed = make_feed([START], tmp_path, first_statuses=(429, None, 503))
    rate_limit = RateLimit(1, 0.02, attempts=4, backoff=2)
    assert (
        read_bar_ranges(
            make_time_range_df(spark, START, START), feed, rate_limit
        ).count()
        == 1
    )
    delays = [later[0] - earlier[0] for earlier, later in pairwise(feed.requests())]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, (0.04, 0.08, 0.16), strict=True)
    )


def test_bad_request_raises_without_retry(spark, tmp_path):
    feed = make_feed([START], tmp_path, first_statuses=(400,))
    with pytest.raises(FeedError, match="'http_status': 400"):
        read_bar_ranges(
            make_time_range_df(spark, START, START), feed, NO_PAUSE_RATE_LIMIT
        )
    assert len(feed.requests()) == 1


@pytest.fixture
def download(spark, tmp_path):
    instruments_path = write_rows(
        tmp_path / "listed.parquet", [instrument("A")], schemas.INSTRUMENTS_SCHEMA
    )

    def run_download(feed, hours, rate_limit=NO_PAUSE_RATE_LIMIT, **options):
        pages_path = str(tmp_path / "pages")
        as_of = ms_to_datetime(START + hours * HOUR)
        return archive.download_histories(
            spark, instruments_path, feed, pages_path, as_of, rate_limit, **options
        )

    return run_download


def test_download_is_rate_limited_and_resumes_from_last_commit(
    download, tmp_path, monkeypatch
):
    feed = make_feed([START, START + 2_000 * HOUR], tmp_path)
    original_follow_cursors = archive.follow_cursors

    def crash_after_two_commits(cursors, feed, fetch_id, *args):
        if fetch_id > 2:
            raise SimulatedCrash
        return original_follow_cursors(cursors, feed, fetch_id, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(archive, "follow_cursors", crash_after_two_commits)
        download(feed, 4_500, RateLimit(1, 0.05), commit_pages=1)
    start_times = [START + hour * HOUR for hour in (0, 2_001, 3_001, 4_001)]
    for _ in range(2):
        log_df = download(feed, 4_500, RateLimit(1, 0.05))
        pages = values(log_df, "page_no", "start_time", "bars")
        assert pages == [*zip(range(4), start_times, (2, 0, 0, 0))]
        assert [request[2] for request in feed.requests()] == start_times
    assert all(
        later[0] - earlier[0] >= 0.05 for earlier, later in pairwise(feed.requests())
    )


def test_each_commit_attaches_source_rows_only_for_its_own_symbols(spark, tmp_path):
    symbols, attached_batches = list("ABCDEF"), []
    instruments_path = write_rows(
        tmp_path / "listed.parquet",
        map(instrument, symbols),
        schemas.INSTRUMENTS_SCHEMA,
    )
    stub_feed = ListFeed({symbol: [cells(bar(START))] for symbol in symbols}, tmp_path)

    def attach_source(ranges_df):
        attached_batches.append(values(ranges_df, "symbol"))
        return ranges_df.selectExpr("*", "0 AS source")

    feed = TableFeed(attach_source, lambda source: stub_feed)
    rate_limit = RateLimit(1, 0)
    pages_path = str(tmp_path / "pages")
    as_of = ms_to_datetime(START + HOUR)
    log_df = archive.download_histories(
        spark, instruments_path, feed, pages_path, as_of, rate_limit, commit_pages=2
    )
    assert values(log_df, "symbol", "bars") == [(symbol, 1) for symbol in symbols]
    assert attached_batches == [["A", "B"], ["C", "D"], ["E", "F"]]


def test_download_respects_retry_after_and_stops_after_three_attempts(
    spark, download, tmp_path
):
    def open_url(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "", {"Retry-After": "7"}, io.BytesIO(b"slower")
        )

    def record_sleep(seconds):
        with (tmp_path / "pauses").open("a") as sleep_log:
            print(seconds, file=sleep_log)

    log_df = download(
        HttpFeed("https://feed.invalid/bars", 5, open_url),
        9,
        RateLimit(sleep=record_sleep),
    )
    assert values(log_df, "attempt", "http_status", "wait_ms") == [
        (attempt, 429, 7_000) for attempt in (1, 2, 3)
    ]
    assert (tmp_path / "pauses").read_text().split() == ["7"] * 3
    pages_path = str(tmp_path / "pages")
    assert (
        values(spark.read.parquet(pages_path), "fetch_id", "body")
        == [(1, "slower")] * 3
    )
    assert values(archive.failed_downloads(spark, pages_path), "symbol") == ["A"]

    download(make_feed([START + 9 * HOUR], tmp_path), 10)
    assert values(spark.read.parquet(pages_path).filter("bars = 1"), "fetch_id") == [2]
    assert archive.failed_downloads(spark, pages_path).isEmpty()


def test_fetch_live_reads_directly_from_feed(spark, tmp_path):
    feed = make_feed([START + day * DAY for day in range(60)], tmp_path)
    live_df = fetch_live(
        make_time_range_df(spark, 0, 0),
        feed,
        ms_to_datetime(START + 50 * DAY + MINUTE),
        NO_PAUSE_RATE_LIMIT,
    )
    assert values(live_df, "open_time", "ran_ma_30") == [(START + 50 * DAY, 20)]
    assert len(feed.requests()) == 1


class FakeResponse(io.BytesIO):
    status = 200
    headers = {}


def test_http_request_includes_symbol_time_bounds_and_limit():
    calls = []

    def open_url(url, timeout):
        calls.append((urllib.parse.parse_qs(urllib.parse.urlsplit(url).query), timeout))
        return FakeResponse(b"[]")

    feed = HttpFeed("https://feed.invalid/bars", 5, open_url)
    assert feed.request("A&B ", 1, 2, 1_000) == FeedResponse(200, "[]")
    expected_params = {
        "symbol": "A&B ",
        "interval": "1h",
        "limit": "1000",
        "startTime": "1",
        "endTime": "2",
    }
    assert calls == [({name: [value] for name, value in expected_params.items()}, 5)]


def make_rate_limit_error(retry_after):
    return urllib.error.HTTPError(
        "", 429, "", {"Retry-After": retry_after}, io.BytesIO()
    )


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slower")),
            FeedResponse(429, "slower"),
        ),
        (make_rate_limit_error("7"), FeedResponse(429, "", 7)),
        (
            make_rate_limit_error("Wed, 21 Oct 2015 07:28:00 GMT"),
            FeedResponse(429, "", 0),
        ),
        (make_rate_limit_error("soon"), FeedResponse(429, "", 0)),
        (urllib.error.URLError("unreachable"), FeedResponse(None, None)),
        (TimeoutError(), FeedResponse(None, None)),
    ],
)
def test_http_errors_are_converted_to_feed_responses(failure, reply):
    def open_url(url, timeout):
        raise failure

    assert (
        HttpFeed("https://feed.invalid/bars", 5, open_url).request("A", 1, 2, 3)
        == reply
    )
