"""The paginated bar feed protocol and its HTTP client."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import NamedTuple, Protocol


class FeedResponse(NamedTuple):
    """A feed response and its Retry-After in seconds. `status` is None if no response arrived."""

    status: int | None
    body: str | None
    retry_after: float = 0


class Feed(Protocol):
    """A picklable client that returns a symbol's earliest bars within an inclusive time range."""

    def request(
        self, symbol: str, start_time: int, end_time: int, limit: int
    ) -> FeedResponse: ...


@dataclass(frozen=True)
class HttpFeed:
    """Client for a REST endpoint taking `symbol`, `interval`, `limit`, `startTime`, `endTime`."""

    url: str
    timeout_seconds: float = 30.0
    open_url: Callable = urllib.request.urlopen

    def request(
        self, symbol: str, start_time: int, end_time: int, limit: int
    ) -> FeedResponse:
        query = urllib.parse.urlencode(
            {
                "symbol": symbol,
                "interval": "1h",
                "limit": limit,
                "startTime": start_time,
                "endTime": end_time,
            }
        )
        try:
            try:
                response = self.open_url(
                    f"{self.url}?{query}", timeout=self.timeout_seconds
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(errors="replace")
                return FeedResponse(
                    response.status,
                    body,
                    _parse_retry_after(response.headers.get("Retry-After")),
                )
        except (OSError, http.client.HTTPException):
            return FeedResponse(None, None)


def _parse_retry_after(retry_after: str | None) -> float:
    """Parse a Retry-After header (seconds or a date) into seconds, or 0 if missing or invalid."""
    try:
        if retry_after and retry_after.strip().isdecimal():
            return int(retry_after)
        return max(
            0, (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
        )
    except (TypeError, ValueError):
        return 0
