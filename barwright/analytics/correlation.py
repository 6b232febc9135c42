"""Pairwise correlations within a sector, and groups of correlated symbols.

A self-join on sector would produce a row per symbol pair per timestamp. Instead, symbols are
hashed into tiles, and one task multiplies the matrices of two tiles, one time block at a time.
This splits a large sector into many tasks with bounded memory that emit only their results.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.bars import filter_valid_ohlc
from barwright.operators.components import find_connected_components
from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.series import collect_series
from barwright.operators.sessions import normalize_sessions_by_open
from barwright.schemas import BAR_KEY
from barwright.settings import DAY, HOUR
from barwright.workspace import materialize

TILE_SYMBOLS = 256
_BLOCK_STEPS = 1_024

# A variance below this fraction of its sum of squares is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-12


class _TilePairStats(NamedTuple):
    """Statistics for all symbol pairs from two tiles. Symmetric pairs are counted once in `common`."""

    sector: str
    left: np.ndarray
    right: np.ndarray
    common: np.ndarray
    correlation: np.ndarray


def compute_range_correlations(
    sessions: DataFrame,
    instruments: DataFrame,
    min_common: int = 20,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Compute the Pearson correlation of relative ranges for each pair of symbols in a sector.

    Only sessions common to both symbols are used, and pairs with fewer than `min_common` are
    dropped. The correlation is null if either series is constant over those sessions.
    """

    def emit_correlations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stats in _correlate_tile_pairs(batches):
            rows, columns = np.nonzero(stats.common >= max(min_common, 1))
            yield pd.DataFrame(
                {
                    "sector": stats.sector,
                    "a": stats.left[rows],
                    "b": stats.right[columns],
                    "common_sessions": stats.common[rows, columns],
                    "correlation": stats.correlation[rows, columns],
                }
            )

    series = normalize_sessions_by_open(sessions).selectExpr(
        *BAR_KEY, "relative_range AS value"
    )
    pairs = _replicate_to_tile_pairs(
        series, instruments, DAY, tile_symbols
    ).mapInPandas(
        emit_correlations,
        "sector string, a string, b string, common_sessions long, correlation double",
    )
    return pairs.selectExpr(
        "sector",
        "least(a, b) AS symbol_a",
        "greatest(a, b) AS symbol_b",
        "common_sessions",
        "correlation",
    )


def find_correlated_groups(
    bars: DataFrame,
    instruments: DataFrame,
    min_common: int = 100,
    min_correlation: float = 0.4,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Group each sector's instruments into connected components of strongly correlated hourly moves.

    Returns each symbol with its group's minimum symbol and size, and its own degree (`links`).
    Each tile pair is reduced to local components with one row per symbol, so the full edge
    list is never written out, even when every pair in a sector is correlated.
    """

    def emit_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for stats in _correlate_tile_pairs(batches):
            adjacency = (stats.common >= max(min_common, 1)) & (
                stats.correlation >= min_correlation
            )
            symbols = np.concatenate([stats.left, stats.right])
            degrees = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])
            if degrees.any():
                symbols = symbols[degrees > 0]
                degrees = degrees[degrees > 0]
                local_roots = _min_symbol_per_component(
                    symbols, adjacency[np.ix_(adjacency.any(1), adjacency.any(0))]
                )
                yield pd.DataFrame(
                    {"symbol": symbols, "peer": local_roots, "links": degrees}
                )

    move_expr = "(close_price - open_price) / open_price AS value"
    moves = filter_valid_ohlc(bars).selectExpr(*BAR_KEY, move_expr)
    tiled = _replicate_to_tile_pairs(moves, instruments, HOUR, tile_symbols)
    local_components = materialize(
        tiled.mapInPandas(
            emit_local_components, "symbol string, peer string, links long"
        )
    )
    roots = find_connected_components(local_components.select("symbol", "peer")).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = roots.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        instruments.join(roots, "symbol", "left")
        .join(
            local_components.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("symbol", "group_symbol", "group_size", "links")
    )


def _replicate_to_tile_pairs(
    series: DataFrame, instruments: DataFrame, step_ms: int, tile_symbols: int
) -> DataFrame:
    """Replicate each series' time blocks to every tile pair that includes its tile, sorted by time."""
    members = instruments.where("sector IS NOT NULL").select("symbol", "sector")
    sector_sizes = members.groupBy("sector").count().where("count > 1")
    tile_window = Window.partitionBy("sector", "tile")
    # `seat` is the symbol's row index in its tile's matrix; `seats` is the tile's size.
    tile_assignments = (
        members.join(sector_sizes, "sector")
        .withColumn("tiles", F.ceil(F.col("count") / tile_symbols))
        .withColumn("tile", F.pmod(F.xxhash64("symbol"), "tiles"))
        .withColumn("seat", F.row_number().over(tile_window.orderBy("symbol")) - 1)
        .withColumn("seats", F.count("*").over(tile_window))
    )
    blocks = series.withColumn(
        "block", clock.floor_to("open_time", _BLOCK_STEPS * step_ms)
    )
    replicated = (
        collect_series(blocks, "open_time", "value", keys=["symbol", "block"])
        .join(tile_assignments, "symbol")
        .withColumn("other", F.expr("explode(sequence(0L, tiles - 1))"))
        .withColumns(
            {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}
        )
        .drop("count", "tiles", "other")
    )
    pair_keys = ["sector", "left", "right"]
    return repartition_by_keys(replicated, *pair_keys).sortWithinPartitions(
        *pair_keys, "block"
    )


def _correlate_tile_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[_TilePairStats]:
    """Yield the statistics of each tile pair in a partition sorted by tile pair and block."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    tile_pairs = itertools.groupby(rows, attrgetter("sector", "left", "right"))
    for (sector, left, right), pair_rows in tile_pairs:
        moments = _PairwiseMoments(left, right)
        for _, block in itertools.groupby(pair_rows, attrgetter("block")):
            moments.add(list(block))
        if moments.sums is not None:
            yield moments.statistics(sector)


class _PairwiseMoments:
    """Accumulates a count and five sums per symbol pair from two tiles, over shared timestamps.

    Each series is centred on a median value of its first block to avoid catastrophic cancellation.
    """

    def __init__(self, left_tile: int, right_tile: int) -> None:
        self.tiles = left_tile, right_tile
        self.sums: np.ndarray | None = None
        self._symbols: dict[tuple[int, int], str] = {}
        self._centres: dict[str, float] = {}

    def add(self, block: list) -> None:
        """Accumulate one time block, given as one row of arrays per symbol."""
        for row in block:
            if row.symbol not in self._centres:
                self._symbols[row.tile, row.seat] = row.symbol
                self._centres[row.symbol] = np.sort(row.value)[len(row.value) // 2]
        all_times = np.concatenate([row.open_time for row in block])
        times, symbol_counts = np.unique(all_times, return_counts=True)
        times = times[symbol_counts > 1]
        left, right = (
            [row for row in block if row.tile == tile] for tile in self.tiles
        )
        if not (left and right and len(times)):
            return
        x, has_x = self._matrices(left, times)
        y, has_y = (
            (x, has_x)
            if self.tiles[0] == self.tiles[1]
            else self._matrices(right, times)
        )
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x**2, has_y),
            (has_x, y**2),
            (x, y),
        )
        sums = np.stack([a @ b.T for a, b in factors])
        self.sums = sums if self.sums is None else self.sums + sums

    def statistics(self, sector: str) -> _TilePairStats:
        """Return the counts and correlations over all blocks added so far."""
        count, x, y, xx, yy, xy = self.sums
        with np.errstate(divide="ignore", invalid="ignore"):
            x_sq_dev = xx - x * x / count
            y_sq_dev = yy - y * y / count
            correlation = (xy - x * y / count) / (np.sqrt(x_sq_dev) * np.sqrt(y_sq_dev))
        has_variance = (x_sq_dev > _VARIANCE_TOLERANCE * xx) & (
            y_sq_dev > _VARIANCE_TOLERANCE * yy
        )
        correlation = np.where(has_variance, correlation.clip(-1, 1), np.nan)
        common = np.triu(count, 1) if self.tiles[0] == self.tiles[1] else count
        left, right = (
            np.array(
                [self._symbols.get((tile, index)) for index in range(tile_size)],
                dtype=object,
            )
            for tile, tile_size in zip(self.tiles, count.shape)
        )
        return _TilePairStats(sector, left, right, common.astype(np.int64), correlation)

    def _matrices(self, rows: list, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's centred values at `times` (zero where missing) and a presence mask."""
        values, present = np.zeros((2, rows[0].seats, len(times)))
        for row in rows:
            indices = np.searchsorted(times, row.open_time)
            is_shared = indices < np.searchsorted(times, row.open_time, side="right")
            values[row.seat, indices[is_shared]] = (
                row.value[is_shared] - self._centres[row.symbol]
            )
            present[row.seat, indices[is_shared]] = 1
        return values, present


def _min_symbol_per_component(symbols: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Map `symbols` (adjacency rows, then columns) to the minimum of their connected component."""
    unique_symbols, nodes = np.unique(symbols, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    src = nodes[rows]
    dst = nodes[len(adjacency) + columns]
    labels = np.arange(len(unique_symbols))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        labels = labels[labels]
    return unique_symbols[labels[nodes]]
