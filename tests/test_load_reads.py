"""Tests for the number of rows a load reads when reporting issues and upserting bars."""

from barwright import schemas
from barwright.operators.merge import upsert_rows
from barwright.operators.page_quality import inspect_page_rows, find_page_issues
from barwright.sources.parquet_table import ParquetTable
from barwright.workspace import materialize
from tests.building import START, bar, make_df, make_hourly_bars, make_feed_page, values
from tests.comparing import assert_same_rows
from tests.measuring import count_rows_read


def test_full_row_upsert_does_not_fetch_replaced_rows(spark, tmp_path):
    def make_bars_df(hours, volume):
        rows = make_hourly_bars(hours, volume=volume) + make_hourly_bars(
            [7], symbol=None, volume=volume
        )
        return materialize(make_df(spark, rows, schemas.BARS_SCHEMA))

    existing_df = make_bars_df([*range(600), 7, 8], 1.0)
    updates_df = make_bars_df([7, 9, 9, 600], None)
    table = ParquetTable(spark, str(tmp_path / "bars"), schemas.BARS_SCHEMA)
    table.replace(existing_df)
    assert count_rows_read(spark, lambda: table.upsert(updates_df)) < 2.5 * 600
    assert_same_rows(
        table.read(), upsert_rows(existing_df, updates_df, schemas.BAR_KEY)
    )


def test_find_page_issues_detects_all_issue_types_in_one_scan(spark):
    # The invalid cells and the truncated body are synthetic test data.
    bad_page = make_feed_page(
        1, [bar(START), bar(START, volume="n/a") | {"open_time": "soon"}, [1, 2]]
    )
    pages = [
        bad_page,
        bad_page,
        make_feed_page(2, "[[17"),
        make_feed_page(3, None, None, http_status=None),
        make_feed_page(4, "[]"),
    ]
    page_rows_df = materialize(
        inspect_page_rows(make_df(spark, pages, schemas.PAGES_SCHEMA)).coalesce(1)
    )
    issues_df = find_page_issues(page_rows_df)
    assert count_rows_read(spark, issues_df.collect) == page_rows_df.count()
    assert values(issues_df, "fetch_id", "issue", "detail", "occurrences") == [
        (1, "non_numeric_cell", "open_time", 1),
        (1, "non_numeric_cell", "volume", 1),
        (1, "skipped_row", None, 2),
        (2, "unreadable_page", "status 200", 1),
        (3, "unreadable_page", "no reply", 1),
    ]
