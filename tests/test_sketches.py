"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from barwright.plans import reports, sketches_sql
from tests.comparing import run_sql


def index_by_key(table, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in table.to_pylist()}


def assert_ranks_close(approx_rows, exact_rows, percentiles, rank_error):
    assert approx_rows.keys() == exact_rows.keys()
    for key, row in approx_rows.items():
        exact_values = np.array(exact_rows[key]["xs"])
        estimates = [row[f"p{k}"] for k in percentiles]
        assert row["bars"] == len(exact_values)
        assert (
            np.diff([exact_values.min(), *estimates, exact_values.max()]) >= 0
        ).all()
        for k, estimate in zip(percentiles, estimates):
            assert (exact_values < estimate).sum() <= (k / 100 + rank_error) * len(
                exact_values
            ) + 1
            assert (exact_values <= estimate).sum() >= (k / 100 - rank_error) * len(
                exact_values
            ) - 1


def test_monthly_and_all_time_range_percentiles_within_rank_error(spark, data_dir):
    key_columns = "quote_asset", "period_name"
    approx_rows = index_by_key(
        reports.approx_range_percentiles(spark, data_dir).toArrow(), *key_columns
    )
    exact_rows = index_by_key(
        run_sql(sketches_sql.RANGES_BY_PERIOD, data_dir), *key_columns
    )
    assert_ranks_close(approx_rows, exact_rows, (10, 25, 50, 75, 90), 0.01)


def test_trailing_bands_within_rank_error(spark, data_dir):
    approx_rows = index_by_key(
        reports.approx_long_bands(spark, data_dir).toArrow(), "symbol", "open_time"
    )
    exact_rows = index_by_key(
        run_sql(sketches_sql.TRAILING_RANGES, data_dir), "symbol", "period"
    )
    assert_ranks_close(approx_rows, exact_rows, (10, 50, 90), 0.02)


def test_load_delay_percentiles_within_rank_error(spark, data_dir):
    approx_rows = index_by_key(
        reports.approx_load_delay(spark, data_dir).toArrow(), "session_start"
    )
    exact_rows = index_by_key(
        run_sql(sketches_sql.LOAD_DELAYS, data_dir), "session_start"
    )
    assert_ranks_close(approx_rows, exact_rows, (50, 90, 99), 0.005)
    for key, row in approx_rows.items():
        delays = exact_rows[key]["xs"]
        assert row["max_delay"] == max(delays)
        assert row["slow_bars"] == sum(delay > 300 for delay in delays)


def test_distinct_counts_within_tolerance(spark, data_dir):
    approx_rows = index_by_key(
        reports.approx_distinct_bars(spark, data_dir).toArrow(), "fetch_date"
    )
    exact_rows = index_by_key(
        run_sql(sketches_sql.DISTINCT_COUNTS, data_dir), "fetch_date"
    )
    assert approx_rows.keys() == exact_rows.keys()
    for key, row in approx_rows.items():
        assert row["deliveries"] == exact_rows[key]["deliveries"]
        for name in ("symbols", "bars", "week_bars"):
            assert (
                1 <= row[name] == pytest.approx(exact_rows[key][name], rel=0.05, abs=2)
            )
