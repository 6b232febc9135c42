"""Tests for parsing feed pages. The malformed bodies and cells are intentional."""

import pytest

from barwright.jobs.issues import report_issues
from barwright.operators.page_quality import inspect_page_rows
from barwright.schemas import BAR_FIELDS, PAGES_SCHEMA
from barwright.settings import HOUR
from tests.building import START, bar, cells, make_df, make_feed_page, values


def test_issue_report_counts_duplicate_pages_once(spark, caplog):
    rows = [
        bar(START, volume="x"),
        bar(START + HOUR, volume="y"),
        cells(bar(START))[:5],
    ]
    pages = [
        make_feed_page(1, rows),
        make_feed_page(2, "[", http_status=200),
        make_feed_page(3, None, http_status=None),
    ]
    report = report_issues(inspect_page_rows(make_df(spark, pages * 2, PAGES_SCHEMA)))
    assert report.totals == {
        ("non_numeric_cell", "volume"): 2,
        ("skipped_row", None): 1,
        ("unreadable_page", "status 200"): 1,
        ("unreadable_page", "no reply"): 1,
    }
    assert "non_numeric_cell volume: 2" in caplog.text
