from datetime import date, datetime

import pytest

from barwright.functions import clock
from barwright.settings import HOUR, SessionRules
from tests.building import parse_epoch_ms, parse_utc


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("now", "start"),
    [
        ("2024-01-02 07:59:59.999", "2024-01-01 08:00"),
        ("2024-01-02 08:00", "2024-01-02 08:00"),
        ("1969-12-31 07:00", "1969-12-30 08:00"),
    ],
)
def test_session_start_is_inclusive_of_open_time(value, now, start):
    assert value(clock.session_start(parse_utc(now))) == parse_epoch_ms(start)


def test_session_start_can_fall_on_previous_utc_date(value):
    rules = SessionRules(utc_offset_hours=9, open_hour=2)
    assert value(
        clock.session_start(parse_utc("2024-01-02 12:00"), rules)
    ) == parse_epoch_ms("2024-01-01 17:00")


@pytest.mark.parametrize(
    ("now", "hour"), [("15:30", "14:00"), ("15:00", "14:00"), ("14:59", "13:00")]
)
def test_last_completed_hour(value, now, hour):
    assert value(
        clock.last_completed_hour(parse_utc(f"2024-01-30 {now}"))
    ) == parse_epoch_ms(f"2024-01-30 {hour}")


@pytest.mark.parametrize(
    ("now", "start"),
    [
        ("2024-01-30 15:30", "2022-12-31 08:00"),
        ("2024-12-31 21:30", "2022-12-31 08:00"),
        ("2024-12-31 22:00", "2023-12-31 08:00"),
    ],
)
def test_history_start_advances_after_first_completed_hour_of_local_year(
    value, now, start
):
    assert value(clock.default_history_start(parse_utc(now))) == parse_epoch_ms(start)


def test_live_context_start_is_aligned_to_session_open(value):
    assert value(
        clock.live_context_start(parse_utc("2024-01-30 03:30:07.123"))
    ) == parse_epoch_ms("2023-12-21 08:00")


@pytest.mark.parametrize(
    ("span", "hours"), [(-1, 0), (0, 1), (HOUR - 1, 1), (5 * HOUR, 6)]
)
def test_hour_count_includes_both_bounds(value, span, hours):
    assert value(clock.hour_count(0, span)) == hours


def test_local_iso_date_and_hour_apply_utc_offset(value):
    now = parse_utc("2024-01-09 21:30:05.999")
    assert value(clock.local_iso(now)) == "2024-01-10T00:30:05+03:00"
    assert value(clock.local_iso(now, SessionRules(-5))) == "2024-01-09T16:30:05-05:00"
    assert value(clock.local_date(now)) == date(2024, 1, 10)
    assert value(clock.local_hour(now)) == 0


def test_wall_time_ignores_dst_gap_in_spark_session_time_zone(value):
    time_ms = parse_epoch_ms("2024-03-09 23:30:00.007")
    wall_time_col = clock.wall_time(time_ms, 3 * HOUR)
    assert value(wall_time_col) == datetime(2024, 3, 10, 2, 30, 0, 7_000)
    assert value(clock.from_wall_time(wall_time_col, 3 * HOUR)) == time_ms


def test_epoch_ms_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.epoch_ms(datetime(2024, 1, 1))


@pytest.mark.parametrize(
    "fields",
    [
        {"open_hour": 24},
        {"utc_offset_hours": 15},
        {"windows": ()},
        {"windows": (0,)},
        {"percentiles": (101,)},
        {"context_days": -1},
    ],
)
def test_session_rules_reject_invalid_values(fields):
    with pytest.raises(ValueError, match=next(iter(fields))):
        SessionRules(**fields)
