"""Settings for session boundaries and rolling statistics."""

from __future__ import annotations

from dataclasses import dataclass

# Times are epoch milliseconds throughout the library.
MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Maximum number of bars in one feed response.
BARS_PER_PAGE = 1_000

# Default and maximum values of the `days` parameter in history requests.
DEFAULT_HISTORY_DAYS = 30
MAX_HISTORY_DAYS = 365

# Maps each session metric to the prefix of its rolling statistic columns.
METRIC_PREFIXES = {"volatility": "vol", "range": "ran"}


@dataclass(frozen=True)
class SessionRules:
    """Trading session and rolling statistics settings. Defaults to an 11:00 Moscow time open.

    The UTC offset is fixed, so every session lasts 24 hours. For time zones with daylight
    saving time, use `barwright.operators.calendars`.

    Attributes:
        utc_offset_hours: Offset of local time from UTC.
        open_hour: Local hour at which a session opens.
        windows: Sizes of the rolling windows, in sessions.
        percentiles: Percentiles computed for every window, in addition to the mean and median.
        context_days: Lookback in days for an incremental refresh or a live read, or None for
            the full history. Windows are row-based, so a short lookback can produce null
            statistics for a symbol with many missing days where a full rebuild would not.
    """

    utc_offset_hours: int = 3
    open_hour: int = 11
    windows: tuple[int, ...] = (5, 7, 14, 30)
    percentiles: tuple[int, ...] = (10, 25, 75, 90)
    context_days: int | None = 40

    def __post_init__(self) -> None:
        if not -12 <= self.utc_offset_hours <= 14:
            raise ValueError(
                f"utc_offset_hours must be -12 to 14, got {self.utc_offset_hours}"
            )
        if not 0 <= self.open_hour <= 23:
            raise ValueError(f"open_hour must be 0 to 23, got {self.open_hour}")
        if not self.windows or min(self.windows) < 1:
            raise ValueError(f"windows must be positive, got {self.windows}")
        if any(not 0 <= percentile <= 100 for percentile in self.percentiles):
            raise ValueError(f"percentiles must be 0 to 100, got {self.percentiles}")
        if self.context_days is not None and self.context_days < 0:
            raise ValueError(
                f"context_days must not be negative, got {self.context_days}"
            )

    @property
    def utc_offset(self) -> int:
        """Offset of local time from UTC, in milliseconds."""
        return self.utc_offset_hours * HOUR

    @property
    def opening(self) -> int:
        """Session open time, in milliseconds after UTC midnight."""
        return (self.open_hour * HOUR - self.utc_offset) % DAY

    @property
    def quantiles(self) -> dict[str, float]:
        """Quantile levels keyed by statistic name, in column order."""
        return {"median": 0.5} | {f"p{k}": k / 100 for k in self.percentiles}

    @property
    def statistic_columns(self) -> list[str]:
        """Names of the rolling columns, ordered by metric, window and statistic."""
        return [
            f"{prefix}_{statistic}_{size}"
            for prefix in METRIC_PREFIXES.values()
            for size in self.windows
            for statistic in ("ma", *self.quantiles)
        ]


DEFAULT_RULES = SessionRules()
