import random

from barwright.operators import gaps
from barwright.operators.audit import (
    audit_histories,
    compute_expected_ranges,
    plan_loads,
    compute_symbol_extents,
)
from barwright.schemas import INSTRUMENTS_SCHEMA
from barwright.settings import DAY, HOUR, MINUTE
from tests.building import (
    START,
    bar,
    make_df,
    make_hourly_bars,
    instrument,
    ms_to_datetime,
    make_time_range_df,
    values,
)


def test_find_gaps_includes_leading_and_trailing_gaps_and_ignores_off_hour_bars(spark):
    bars_df = make_df(
        spark, [bar(START + minutes * MINUTE) for minutes in (60, 120, 150, 240)]
    )
    gaps_df = gaps.find_gaps(
        bars_df, make_time_range_df(spark, START, START + 5 * HOUR)
    )
    assert values(gaps_df, "start_time", "missing_hours", "kind") == [
        (START, 1, "leading"),
        (START + 3 * HOUR, 1, "inner"),
        (START + 5 * HOUR, 1, "trailing"),
    ]


def test_missing_hours_are_correct_at_bitmask_boundaries(spark):
    bit_patterns = [
        "1" * 64,
        "1" * 63 + "0",
        "0" + "1" * 63,
        "0" * 64,
        "0" * 63 + "1",
        "1" + "0" * 63,
    ]
    bit_patterns += [
        "10" * 32,
        *(f"{random.Random(seed).getrandbits(64):064b}" for seed in range(5)),
    ]
    presence_by_hour = dict(enumerate("".join(bit_patterns), start=-128))
    bars_df = make_df(
        spark,
        [
            bar(hour * HOUR)
            for hour, present in presence_by_hour.items()
            if present == "1"
        ],
    )
    gaps_df = gaps.find_gaps(
        bars_df,
        make_time_range_df(
            spark, min(presence_by_hour) * HOUR, max(presence_by_hour) * HOUR
        ),
    )
    assert values(gaps.missing_hours(gaps_df), "missing_ms") == [
        hour * HOUR for hour, present in presence_by_hour.items() if present == "0"
    ]


def test_hourly_grid_is_anchored_at_start_and_empty_when_start_is_after_end(spark):
    start = START + 30 * MINUTE
    grid_df = gaps.build_hourly_grid(
        make_time_range_df(spark, start, START + 2_500 * HOUR)
    )
    assert values(grid_df, "open_time") == [
        start + hour * HOUR for hour in range(2_500)
    ]
    assert gaps.build_hourly_grid(make_time_range_df(spark, start, START)).isEmpty()


def test_each_planned_request_starts_at_first_uncovered_missing_hour(spark):
    bars_df = make_df(spark, [bar(hour * HOUR) for hour in (1, 2, 4, 5, 6)])
    plan_df = gaps.plan_requests(
        gaps.find_gaps(bars_df, make_time_range_df(spark, 0, 12 * HOUR)), hours=4
    )
    assert values(plan_df, "request_no", "start_time", "end_time", "missing_hours") == [
        (1, 0, 3 * HOUR, 2),
        (2, 7 * HOUR, 10 * HOUR, 4),
        (3, 11 * HOUR, 12 * HOUR, 2),
    ]


def test_each_audit_verdict_maps_to_expected_load_mode(spark):
    hours_by_symbol = {
        "behind": range(40),
        "current": range(48),
        "empty": [],
        "holed": [0, 1, 3],
        "late": range(24, 48),
    }
    rows = [
        row
        for symbol, hours in hours_by_symbol.items()
        for row in make_hourly_bars(hours, symbol=symbol)
    ]
    instruments_df = make_df(
        spark, map(instrument, hours_by_symbol), INSTRUMENTS_SCHEMA
    )
    expected_ranges_df = compute_expected_ranges(
        instruments_df, ms_to_datetime(START + 2 * DAY)
    )
    audit_df = audit_histories(
        expected_ranges_df, compute_symbol_extents(make_df(spark, rows))
    )
    result_df = audit_df.select("symbol", "verdict").join(
        plan_loads(audit_df), "symbol"
    )
    assert values(result_df, "symbol", "verdict", "load_mode", "hours_to_load") == [
        ("behind", "ok", "delta", 8),
        ("current", "ok", "up_to_date", 0),
        ("empty", "empty", "full", 48),
        ("holed", "count_mismatch", "full", 48),
        ("late", "wrong_start", "full", 48),
    ]
