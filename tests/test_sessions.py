"""Tests for session aggregation, rolling statistics, and recent and live session queries."""

import math

import pandas as pd
import pytest

from barwright.operators.calendars import aggregate_calendar_sessions
from barwright.operators.reads import get_live_sessions, get_recent_sessions
from barwright.operators.rolling import compute_session_statistics
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.schemas import CALENDARS_SCHEMA, PRICE_COLUMNS, sessions_schema
from barwright.settings import DAY, HOUR, SessionRules
from barwright.sources.inputs import DataFolder
from tests.building import START, bar, make_df, parse_epoch_ms, parse_utc, values

STATISTICS = ("ma", "median", "p10", "p25", "p75", "p90")


def make_daily_ranges_df(spark, ranges, days=None):
    days = days or range(len(ranges))
    bars = [
        bar(START + day * DAY, (100, 100 + size, 100, 100))
        for day, size in zip(days, ranges)
    ]
    return make_df(spark, bars)


def test_session_aggregates_ohlc_prices(spark):
    bars_df = make_df(
        spark, [bar(START + HOUR, (108, 110, 90, 93)), bar(START, (100, 112, 95, 108))]
    )
    sessions_df = aggregate_daily_sessions(bars_df)
    assert values(sessions_df, *PRICE_COLUMNS, "volatility", "range") == [
        (100, 112, 90, 93, 7, 22)
    ]


@pytest.mark.parametrize("missing", [None, math.nan])
def test_session_ignores_missing_prices_per_column(spark, missing):
    bars = [
        bar(START, (missing, missing, 95, 108)),
        bar(START + HOUR, (108, 110, 90, 93)),
    ]
    sessions_df = aggregate_daily_sessions(make_df(spark, bars))
    assert values(sessions_df, *PRICE_COLUMNS, "volatility") == [(108, 110, 90, 93, 15)]


def test_session_without_high_price_is_dropped(spark):
    bars = [
        bar(START, (1, None, 1, 1)),
        bar(START + HOUR, (1, math.nan, 1, 1)),
        bar(START + DAY),
    ]
    assert values(aggregate_daily_sessions(make_df(spark, bars)), "open_time") == [
        START + DAY
    ]


@pytest.mark.parametrize("days", [[0, 1, 2, 3, 4], [0, 1, 2, 8, 9]])
def test_rolling_window_is_row_based_and_null_until_full(spark, days):
    stats_df = compute_session_statistics(
        make_daily_ranges_df(spark, [10, 40, 20, 80, 50], days)
    )
    rows = values(stats_df, "open_time", *(f"ran_{name}_5" for name in STATISTICS))
    assert [row[1:] for row in rows[:4]] == [(None,) * 6] * 4
    assert rows[4][1:] == pytest.approx((40, 40, 14, 20, 50, 68))


def test_percentiles_are_interpolated_for_even_window_size(spark):
    stats_df = compute_session_statistics(
        make_daily_ranges_df(spark, range(1, 15))
    ).where("ran_ma_14 IS NOT NULL")
    (row,) = values(stats_df, *(f"ran_{name}_14" for name in STATISTICS))
    assert row == pytest.approx((7.5, 7.5, 2.3, 4.25, 10.75, 12.7))


def test_session_rules_configure_windows_and_percentiles(spark):
    rules = SessionRules(windows=(1, 3), percentiles=(0, 100))
    stats_df = compute_session_statistics(make_daily_ranges_df(spark, [3, 9, 6]), rules)
    assert stats_df.columns == sessions_schema(rules).names
    full_window_df = stats_df.where("ran_ma_3 IS NOT NULL")
    assert values(
        full_window_df, "ran_p100_1", "ran_p0_3", "ran_median_3", "ran_p100_3"
    ) == [(6, 3, 6, 9)]


def test_rolling_statistics_match_pandas(spark, sample_dir):
    stats_pdf = (
        compute_session_statistics(DataFolder(spark, sample_dir).bars())
        .toArrow()
        .to_pandas()
    )
    stats_pdf = stats_pdf.sort_values(["symbol", "open_time"], ignore_index=True)
    for column in SessionRules().statistic_columns:
        prefix, statistic, window_size = column.split("_")
        metric = {"vol": "volatility", "ran": "range"}[prefix]
        windows = stats_pdf.groupby("symbol")[metric].rolling(int(window_size))
        quantile = 0.5 if statistic in ("ma", "median") else int(statistic[1:]) / 100
        expected = windows.mean() if statistic == "ma" else windows.quantile(quantile)
        pd.testing.assert_series_equal(
            stats_pdf[column],
            expected.droplevel(0),
            check_names=False,
            rtol=1e-9,
            atol=1e-12,
        )


def test_recent_sessions_exclude_in_progress_session(spark):
    sessions_df = aggregate_daily_sessions(make_daily_ranges_df(spark, [1] * 12))
    recent_df = get_recent_sessions(sessions_df, parse_utc("2024-01-10 07:59"), days=2)
    assert values(recent_df, "recency", "open_time") == [
        (1, parse_epoch_ms("2024-01-08 08:00")),
        (2, parse_epoch_ms("2024-01-07 08:00")),
    ]


@pytest.mark.parametrize("days", [0, 366, -1, 7.0, "7", True])
def test_recent_sessions_reject_invalid_days(spark, days):
    with pytest.raises(ValueError, match="1 to 365"):
        get_recent_sessions(
            aggregate_daily_sessions(make_df(spark, [])), parse_utc("2024-01-10"), days
        )


def test_live_sessions_include_current_hour_and_exclude_future_bars(spark):
    session_start = parse_epoch_ms("2024-01-10 08:00")
    bars = [bar(session_start + hour * HOUR, (1, 2 + hour, 1, 1)) for hour in range(3)]
    bars += [
        bar(START, symbol="stale"),
        bar(parse_epoch_ms("2023-12-01 07:00"), symbol="gone"),
    ]
    live_df = get_live_sessions(make_df(spark, bars), parse_utc("2024-01-10 09:30"))
    assert values(live_df, "symbol", "open_time", "high_price") == [
        ("A", session_start, 3),
        ("stale", START, 110),
    ]


@pytest.mark.parametrize(
    ("first", "hours"), [("2023-03-11 22:00", 23), ("2023-11-04 21:00", 25)]
)
def test_calendar_sessions_handle_dst_transitions(spark, first, hours):
    bars_df = make_df(
        spark, [bar(parse_epoch_ms(first) + hour * HOUR) for hour in range(30)]
    )
    calendar = {
        "calendar_name": "evening",
        "time_zone": "America/New_York",
        "open_hour": 17,
    }
    sessions_df = aggregate_calendar_sessions(
        bars_df, make_df(spark, [calendar], CALENDARS_SCHEMA)
    )
    assert [count for _, count in values(sessions_df, "session_date", "bars")] == [
        hours,
        30 - hours,
    ]
