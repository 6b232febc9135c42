"""Boundary tests for reports, using small synthetic inputs and hand-computed expected values."""

import math

import pytest

from barwright import schemas
from barwright.analytics import bands, intraday, market, requests, smoothing
from barwright.operators import gaps, quality
from barwright.operators.components import find_connected_components
from barwright.operators.page_quality import count_parse_failures
from barwright.operators.revisions import build_version_history
from barwright.operators.sessions import (
    aggregate_daily_sessions,
    resample_bars,
    compute_volume_flow,
)
from barwright.settings import DAY, HOUR, MINUTE
from tests.building import (
    START,
    bar,
    make_df,
    make_hourly_bars,
    instrument,
    ms_to_datetime,
    parse_epoch_ms,
    make_feed_page,
    values,
)


def make_bars_from_range_sizes(sizes, step=DAY, symbol="A"):
    """Build bars that open at 100 and have the given high-low ranges."""
    return [
        bar(START + i * step, (100, 100 + size, 100, 100), symbol)
        for i, size in enumerate(sizes)
    ]


def test_weekly_and_monthly_bars_open_at_first_session(spark):
    resampled_df = resample_bars(
        make_df(
            spark, make_hourly_bars([-1, 0, 3]) + make_hourly_bars([4], volume=math.nan)
        )
    )
    assert values(resampled_df, "bar_size", "open_time", "bars", "volume") == [
        ("4h", START - 4 * HOUR, 1, 2),
        ("4h", START, 2, 4),
        ("4h", START + 4 * HOUR, 1, None),
        ("month", parse_epoch_ms("2023-12-01 08:00"), 1, 2),
        ("month", START, 3, 4),
        ("week", START - 7 * DAY, 1, 2),
        ("week", START, 3, 4),
    ]


def test_volume_ratios_use_same_bars_for_numerator_and_denominator(spark):
    invalid_fields = {
        "volume": 8.0,
        "quote_asset_volume": math.nan,
        "taker_buy_base_asset_volume": 9.0,
    }
    rows = (
        make_hourly_bars([0])
        + make_hourly_bars([1], **invalid_fields)
        + make_hourly_bars([2], volume=-1.0, number_of_trades=None)
    )
    flow_df = compute_volume_flow(make_df(spark, rows))
    assert values(flow_df, "volume", "number_of_trades", "vwap", "taker_share") == [
        (10, 14, 104, 0.5)
    ]


def test_version_history_treats_nan_as_null_and_flags_corrections_after_bar_close(
    spark,
):
    deliveries = [(None, MINUTE), (math.nan, HOUR - 1), (5, HOUR), (6, HOUR)]
    rows = [
        bar(
            START,
            (1, high, 1, 1),
            update_id=i,
            fetched_at=ms_to_datetime(START + offset_ms),
        )
        for i, (high, offset_ms) in enumerate(deliveries)
    ]
    versions_df = build_version_history(
        make_df(spark, rows + rows[:1], schemas.UPDATES_SCHEMA)
    )
    assert values(
        versions_df, "version_no", "high_price", "deliveries", "is_correction"
    ) == [
        (1, None, 2, False),
        (2, 5, 1, False),
        (3, 6, 1, True),
    ]


def test_long_gap_is_forward_filled_from_last_valid_close(spark):
    rows = [
        bar(START),
        bar(START + HOUR, (1, 1, 1, math.nan)),
        bar(START + 2_050 * HOUR),
    ]
    filled_df = gaps.fill_gaps(make_df(spark, rows)).filter("filled")
    expected = [(hours, 105, 0) for hours in range(1, 2_049)]
    assert values(filled_df, "hours_since_bar", "open_price", "volume") == expected


def test_symbol_is_active_only_between_first_and_last_hour_aligned_bars(spark):
    rows = (
        make_hourly_bars([0, 3])
        + make_hourly_bars([1, 2], symbol="B")
        + [bar(START + 3 * HOUR + 1, symbol="B")]
    )
    coverage_df = gaps.compute_hourly_coverage(make_df(spark, rows))
    counts = values(
        coverage_df, "open_time", "active_symbols", "missing_symbols", "newly_missing"
    )
    assert [row[1:] for row in counts] == [(1, 0, 0), (2, 1, 1), (2, 1, 0), (1, 0, 0)]


def test_classifies_session_states_and_counts_late_bars_strictly_after_deadline(spark):
    deadline = START + DAY + 5 * MINUTE
    rows = make_hourly_bars(range(22)) + [
        bar(START + 2 * DAY, (1, math.nan, 1, 1)),
        bar(START + 3 * DAY),
    ]
    rows += make_hourly_bars(
        [22], loaded_at=ms_to_datetime(deadline)
    ) + make_hourly_bars([23], loaded_at=ms_to_datetime(deadline, 1))
    states_df = quality.classify_session_completeness(make_df(spark, rows))
    actual = [
        row[1:]
        for row in values(states_df, "session_start", "session_state", "late_bars")
    ]
    assert actual == [("complete", 1), ("empty", 0), ("dropped", 0), ("partial", 0)]


def test_exactly_ten_times_baseline_is_not_a_spike(spark):
    bars_df = make_df(
        spark, make_bars_from_range_sizes([1, 1, 1, 10, 1, 1, 10.5], HOUR)
    )
    assert values(quality.find_spikes(bars_df, lookback=3), "spread", "baseline") == [
        (10.5, 1)
    ]


def test_reconciliation_matches_prices_within_tolerance_and_nan_with_null(spark):
    def make_bars_df(closes):
        return make_df(
            spark,
            [
                bar(START + hour * HOUR, (1, 1, 1, close))
                for hour, close in closes.items()
            ],
        )

    feed_df = make_bars_df({0: 1 + 5e-10, 1: 1 + 2e-9, 2: math.nan, 3: None, 4: 1})
    (counts,) = quality.reconcile_bars(
        feed_df, make_bars_df({0: 1, 1: 1, 2: None, 3: 1, 5: 1, 6: 1})
    ).collect()
    assert counts[2:] == (2, 2, 1, 2)


def test_parse_failures_are_counted_once_for_duplicate_pages(spark):
    body = (
        make_hourly_bars([0], volume=None)
        + make_hourly_bars([1], volume="NaN")
        + make_hourly_bars([2], volume=" 1e2 ")
    )
    failures_df = count_parse_failures(
        make_df(spark, [make_feed_page(1, body)] * 2, schemas.PAGES_SCHEMA)
    )
    assert failures_df.filter("field_name = 'volume'").first()[2:] == (3, 1, 1, 1)


def test_range_equal_to_percentile_falls_in_inner_band(spark):
    last_range_by_band = {
        "extreme": 3.7,
        "high": 3.6,
        "normal": 3,
        "low": 0.4,
        "quiet": 0.3,
    }
    rows = [
        row
        for band, last_range in last_range_by_band.items()
        for row in make_bars_from_range_sizes([*range(5), last_range], DAY, band)
    ]
    bands_df = bands.classify_percentile_bands(
        aggregate_daily_sessions(make_df(spark, rows)), lookback=5
    )
    assert values(
        bands_df.filter("metric = 'range'"), "symbol", "band", "exceeded"
    ) == sorted(zip(last_range_by_band, last_range_by_band, [4, 4, 3, 1, 1]))


def test_regime_streaks_and_transition_probabilities(spark):
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_from_range_sizes([1, 2, 3, 3, 1]))
    )
    regimes_df = bands.with_volatility_regimes(sessions_df, lookback=1)
    assert values(
        bands.find_regime_streaks(regimes_df), "regime", "sessions", "next_regime"
    ) == [
        ("high", 2, "normal"),
        ("low", 1, None),
        ("normal", 1, "low"),
    ]
    transitions = values(
        bands.compute_transition_probabilities(regimes_df, [1]),
        "from_regime",
        "to_regime",
        "probability",
    )
    assert [p for *_, p in transitions] == [0.5, 0, 0.5, None, None, None, 0, 1, 0]


def test_trailing_window_excludes_bar_exactly_24_hours_old(spark):
    rows = [
        bar(START, (1, 9, 1, 1)),
        bar(START + 1, (2, 5, 2, 2)),
        bar(START + DAY, (3, 3, 3, 3)),
    ]
    latest_df = intraday.compute_trailing_24h_stats(make_df(spark, rows)).filter(
        f"open_time = {START + DAY}"
    )
    assert values(latest_df, "open_price", "range", "bars") == [(2, 3, 2)]


def test_cumulative_range_profile_counts_only_complete_sessions(spark):
    profile_df = intraday.compute_cumulative_range_profile(
        make_df(spark, make_bars_from_range_sizes([1] * 12 + [4] * 12 + [9] * 23, HOUR))
    )
    actual = values(profile_df, "hours_elapsed", "sessions", "mean_share")
    assert actual == [(hour, 1, 0.25 if hour <= 12 else 1) for hour in range(1, 25)]


def test_realized_volatility_captures_price_reversal(spark):
    rows = [
        bar(START, (1, math.e, 1, math.e)),
        bar(START + HOUR, (math.e, math.e, 1, 1)),
    ]
    (row,) = intraday.compute_realized_volatility(make_df(spark, rows)).collect()
    assert (row.realized, row.downside, row.largest_share) == pytest.approx(
        (2**0.5, 1, 0.5)
    )


def test_weekly_profile_rolls_over_at_local_midnight(spark):
    profile_df = intraday.compute_weekly_profile(
        make_df(spark, make_hourly_bars([12, 13]))
    )
    profile_df = profile_df.filter("day_of_week > 0 AND hour_of_day >= 0")
    assert values(profile_df, "day_of_week", "hour_of_day") == [(1, 23), (2, 0)]


def test_ranking_breaks_ties_by_symbol_and_flat_close_is_neither_rising_nor_falling(
    spark,
):
    ranges = {"B": [1, 5], "a": [1, 5], "C": [2, 1]}
    rows = [
        row
        for symbol, sizes in ranges.items()
        for row in make_bars_from_range_sizes(sizes, DAY, symbol)
    ]
    sessions_df = aggregate_daily_sessions(make_df(spark, rows))
    top_symbols_df = market.rank_daily_top_symbols(sessions_df, top=1)
    assert values(top_symbols_df, "symbol", "previous_position") == [
        ("B", 2),
        ("C", None),
    ]
    breadth_df = market.compute_market_breadth(
        sessions_df, make_df(spark, map(instrument, "aB"), schemas.INSTRUMENTS_SCHEMA)
    )
    assert values(breadth_df, "symbols", "rising", "falling") == [(2, 0, 0)] * 2


def test_smoothing_is_seeded_from_first_session(spark):
    smoothed_df = smoothing.smooth_sessions(
        aggregate_daily_sessions(
            make_df(spark, make_bars_from_range_sizes([2, 4, 6, 1]))
        ),
        3,
    )
    actual = [row[1:] for row in values(smoothed_df, "open_time", "ran_ema", "atr_3")]
    assert actual == [(2, None), (3, None), (4.5, 4), (2.75, pytest.approx(3))]


def make_requests_df(spark, endpoint, timestamps):
    common_fields = {"endpoint": endpoint, "symbol": "A"}
    rows = [
        common_fields | {"request_id": i, "requested_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    return make_df(spark, rows, schemas.REQUESTS_SCHEMA)


def test_session_is_visible_to_history_requests_from_its_close_time(spark):
    requests_df = make_requests_df(
        spark,
        "/statistics",
        [ms_to_datetime(START + DAY, -1), ms_to_datetime(START + DAY)],
    )
    responses_df = requests.answer_history_requests(
        requests_df, aggregate_daily_sessions(make_df(spark, make_hourly_bars([0, 24])))
    )
    assert values(responses_df, "request_id", "session_count") == [(0, 0), (1, 1)]


def test_update_is_visible_to_live_requests_from_its_fetch_time(spark):
    update = bar(START, update_id=1, fetched_at=ms_to_datetime(START + MINUTE))
    requests_df = make_requests_df(
        spark,
        "/today",
        [ms_to_datetime(START + MINUTE, -1), ms_to_datetime(START + MINUTE)],
    )
    responses_df = requests.answer_live_requests(
        requests_df, make_df(spark, [update], schemas.UPDATES_SCHEMA)
    )
    assert values(responses_df, "request_id", "bars", "range") == [
        (0, 0, None),
        (1, 1, 20),
    ]


def test_long_permuted_chain_forms_single_component(spark):
    edges_df = spark.range(100).selectExpr("id * 37 % 101", "(id + 1) * 37 % 101")
    assert values(find_connected_components(edges_df), "node", "root") == [
        (node, 0) for node in range(1, 101)
    ]
