"""A made-up feed for the tests, which answers inside the task that asks it."""

from __future__ import annotations

import json
import sys
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import cloudpickle

from barwright.sources.feed import RateLimit
from barwright.sources.http_feed import FeedResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_PAUSE_RATE_LIMIT = RateLimit(connections=2, pause_seconds=0)


@dataclass
class ListFeed:
    """Serves feed rows by symbol, after failing each request with the `first_statuses`."""

    rows: dict[str, list[list]]
    log_folder: Path
    first_statuses: tuple[int | None, ...] = ()
    _tries: dict = field(default_factory=dict)

    def request(
        self, symbol: str, start_time: int, end_time: int, limit: int
    ) -> FeedResponse:
        entry = [time.time(), symbol, start_time, end_time, limit]
        (self.log_folder / f"{uuid.uuid4().hex}.request").write_text(json.dumps(entry))
        tries = self._tries[symbol, start_time] = (
            self._tries.get((symbol, start_time), 0) + 1
        )
        if tries <= len(self.first_statuses):
            return FeedResponse(self.first_statuses[tries - 1], None)
        inside = [
            row for row in self.rows.get(symbol, []) if start_time <= row[0] <= end_time
        ]
        return FeedResponse(200, json.dumps(sorted(inside)[:limit]))

    def requests(self) -> list[list]:
        """The time, symbol, bounds and limit of every request so far, oldest first."""
        return sorted(
            json.loads(path.read_text()) for path in self.log_folder.glob("*.request")
        )
