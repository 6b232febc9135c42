"""Change-point detection that splits each symbol's history into segments of stable session range."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwright.operators.series import collect_series
from barwright.operators.sessions import compute_log_ranges
from barwright.schemas import DOUBLE, INT, LONG, STRING, build_schema

_SEGMENTS_SCHEMA = build_schema(
    symbol=STRING,
    segment_no=INT,
    start_time=LONG,
    end_time=LONG,
    sessions=LONG,
    typical_range=DOUBLE,
)


def segment_ranges(
    sessions: DataFrame, min_length: int = 5, penalty: float = 2.0
) -> DataFrame:
    """Split each symbol's log relative ranges into optimal constant-mean segments.

    Minimizes the sum of squared deviations plus `penalty` per segment, with at least `min_length`
    sessions per segment. `typical_range` is the segment's geometric mean.
    """

    def iter_segments(
        symbol: str, times: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple]:
        boundaries = find_optimal_segmentation(values, min_length, penalty)
        for segment_no, (start, end) in enumerate(
            zip(boundaries, boundaries[1:]), start=1
        ):
            geometric_mean = np.exp(values[start:end].mean())
            yield symbol, segment_no, times[start], times[
                end - 1
            ], end - start, geometric_mean

    def segment_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                row
                for series in batch.itertuples(index=False)
                for row in iter_segments(*series)
            ]
            yield pd.DataFrame(rows, columns=_SEGMENTS_SCHEMA.names)

    return collect_series(
        compute_log_ranges(sessions), "open_time", "log_range"
    ).mapInPandas(segment_batches, _SEGMENTS_SCHEMA)


def find_optimal_segmentation(
    values: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the minimum-cost segment boundaries, from 0 through `len(values)`.

    Uses the exact PELT algorithm (Killick, Fearnhead and Eckley, 2012). No segment can both start
    and end within `min_length` positions, so that many endpoints are evaluated per iteration.
    """
    size = len(values)
    centred = values - values.mean()
    prefix_sums, prefix_squares = (
        np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2)
    )
    min_cost = np.full(size + 1, np.inf)
    min_cost[0] = 0.0
    last_start = np.zeros(size + 1, dtype=np.int64)
    starts = np.array([0])
    for first_end in range(min_length, size + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, size + 1))
        lengths = ends[:, None] - starts
        squared_errors = prefix_squares[ends, None] - prefix_squares[starts]
        squared_errors -= (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        costs = min_cost[starts] + squared_errors
        feasible_costs = np.where(lengths >= min_length, costs, np.inf)
        last_start[ends] = starts[feasible_costs.argmin(axis=1)]
        min_cost[ends] = feasible_costs.min(axis=1) + penalty
        # Prune starts that already cost more than a split at `first_end`; they cannot be optimal later.
        starts = np.concatenate([starts[costs[0] <= min_cost[first_end]], ends])
    boundaries = [size]
    while boundaries[-1] > 0:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[::-1]
