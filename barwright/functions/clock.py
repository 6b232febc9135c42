"""Date and time arithmetic on epoch milliseconds.

These functions never read the system clock or depend on the Spark session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.settings import DAY, DEFAULT_RULES, HOUR, SessionRules

# An epoch-millisecond column, its name, or a literal timestamp.
TimeLike = Column | str | int | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds, rounding down."""
    if dt.tzinfo is None:
        raise ValueError(f"the clock time needs a time zone, got {dt.isoformat()}")
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def to_millis_column(time: TimeLike) -> Column:
    """Convert a `TimeLike` value to a column of epoch milliseconds."""
    if isinstance(time, datetime):
        time = epoch_ms(time)
    if isinstance(time, int):
        return F.lit(time).cast("long")
    return F.col(time) if isinstance(time, str) else time


def floor_to(time: TimeLike, step: int, origin: Column | int = 0) -> Column:
    """Round `time` down to a multiple of `step`, measured from `origin`."""
    time = to_millis_column(time)
    return time - F.pmod(time - origin, F.lit(step))


def steps_between(start: TimeLike, end: TimeLike, step: int = HOUR) -> Column:
    """Count the whole steps from `start` to a later `end`, rounding down."""
    return F.call_function(
        "div", to_millis_column(end) - to_millis_column(start), F.lit(step)
    )


def hour_count(start: TimeLike, end: TimeLike) -> Column:
    """Count the hourly timestamps from `start` to `end` inclusive, or 0 if `start` is later."""
    return F.when(to_millis_column(start) > to_millis_column(end), 0).otherwise(
        steps_between(start, end) + 1
    )


def is_whole_hour(time: TimeLike) -> Column:
    """Return whether `time` falls exactly on an hour boundary."""
    return to_millis_column(time) % HOUR == 0


def session_start(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Return the inclusive start of the session containing `time`."""
    return floor_to(time, DAY, rules.opening)


def last_completed_hour(time: TimeLike) -> Column:
    """Return the open time of the latest hourly bar that has closed by `time`."""
    return floor_to(time, HOUR) - HOUR


def default_history_start(
    time: TimeLike, rules: SessionRules = DEFAULT_RULES
) -> Column:
    """Return the default history start: the session open on December 31 two years earlier."""
    year = F.year(local_date(last_completed_hour(time), rules))
    year_end = F.make_date(year - 2, F.lit(12), F.lit(31))
    return date_start(year_end) + (rules.open_hour * HOUR - rules.utc_offset)


def live_context_start(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Return the session open time on the UTC date `context_days` days before `time`."""
    return floor_to(time, DAY) + (rules.opening - rules.context_days * DAY)


def utc_date(time: TimeLike) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(steps_between(0, floor_to(time, DAY), DAY).cast("int"))


def local_date(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Return the local date of `time`."""
    return utc_date(to_millis_column(time) + rules.utc_offset)


def local_hour(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Return the local hour of `time`, from 0 to 23."""
    return steps_between(floor_to(time, DAY, -rules.utc_offset), time).cast("int")


def date_start(date: Column) -> Column:
    """Return midnight UTC of `date` in epoch milliseconds."""
    return F.unix_date(date).cast("long") * DAY


def wall_time(time: TimeLike, utc_offset: int = 0) -> Column:
    """Convert `time` to a wall-clock TIMESTAMP_NTZ, `utc_offset` milliseconds ahead of UTC."""
    elapsed = F.expr("INTERVAL '0.001' SECOND") * (to_millis_column(time) + utc_offset)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def from_wall_time(timestamp_ntz: Column, utc_offset: int = 0) -> Column:
    """Convert a wall-clock TIMESTAMP_NTZ to epoch milliseconds. Inverse of `wall_time`."""
    seconds = (timestamp_ntz - wall_time(0)).cast("decimal(20, 3)")
    return (seconds * 1_000).cast("long") - utc_offset


def local_text(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Format as local time in whole seconds without an offset, e.g. 2024-01-10T11:00:00."""
    return F.regexp_replace(
        wall_time(floor_to(time, 1_000), rules.utc_offset).cast("string"), " ", "T"
    )


def local_iso(time: TimeLike, rules: SessionRules = DEFAULT_RULES) -> Column:
    """Format as local time in whole seconds with its offset, e.g. 2024-01-10T11:00:00+03:00."""
    return F.concat(local_text(time, rules), F.lit(f"{rules.utc_offset_hours:+03d}:00"))
