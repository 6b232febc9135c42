"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from barwright.plans import (
    audits_sql,
    loading_sql,
    reports_sql,
    sessions_sql,
    streams_sql,
)
from barwright.plans.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (sessions_sql, loading_sql, audits_sql, reports_sql, streams_sql)
    for name, statement in vars(module).items()
    if name.isupper() and not name.startswith("_")
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "gap_fill",
        "live_requests",
        "market_breadth",
        "monthly_volatility_report",
        "price_spikes",
    ],
)
def test_splitting_skewed_groups_does_not_change_results(
    spark, rough_dir, hot_groups, name
):
    assert_same_rows(
        QUERIES[name](spark, rough_dir), run_sql(SQL_STATEMENTS[name], rough_dir)
    )
