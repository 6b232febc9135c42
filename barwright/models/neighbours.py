"""Exact nearest-neighbour search over low-dimensional vectors, without comparing all pairs.

A k-d tree built from a sample partitions the space into cells of a few thousand candidates.
Each query first searches its own cell to get a search radius, then searches only the other
cells within that radius. The sample affects load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.partitioning import repartition_by_keys
from barwright.workspace import materialize

CANDIDATES_PER_CELL = 4_096

# Together these cap the sample collected to the driver at about half a million vectors.
_MAX_DEPTH = 15
_SAMPLE_PER_CELL = 16

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class KDTree:
    """A complete k-d tree. Node n has the children 2n and 2n + 1, and the leaves are cells."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Build `depth` levels, splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(2**depth, dtype=np.int64)
        split_values = np.zeros(2**depth)
        node_points = {1: sample}
        for node in range(1, 2**depth):
            points = node_points.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                split_values[node] = np.median(points[:, axes[node]])
            is_right = points[:, axes[node]] > split_values[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axes, split_values)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            is_right = (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
            nodes = 2 * nodes + is_right
        return nodes

    def cells_within(self, points: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return, for each point, the cells whose distance from it is less than its radius."""
        point_idx = np.flatnonzero(radii > 0)
        nodes = np.ones(len(point_idx), dtype=np.int64)
        offsets = np.zeros((len(point_idx), points.shape[1]))
        for _ in range(self.depth):
            split_offsets = points[point_idx, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axes[nodes]] = split_offsets
            far_in_radius = np.linalg.norm(far_offsets, axis=1) < radii[point_idx]
            near_children = 2 * nodes + (split_offsets > 0)
            nodes = np.concatenate([near_children, near_children[far_in_radius] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[far_in_radius]])
            point_idx = np.concatenate([point_idx, point_idx[far_in_radius]])
        counts = np.bincount(point_idx, minlength=len(points))
        return np.split(nodes[np.argsort(point_idx)], np.cumsum(counts)[:-1])


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_cell: int = CANDIDATES_PER_CELL,
) -> DataFrame:
    """Find the `k` candidates nearest to each query, excluding those of the same symbol.

    Args:
        queries: One row per `symbol`, with its `vector`.
        candidates: `symbol`, `vector`, and a `payload` that is returned with each match.
        k: Maximum number of matches per query.
        candidates_per_cell: Approximate number of candidates that one search holds in memory.

    Returns:
        symbol, position (1 is the nearest), match_symbol, payload and Euclidean distance.
    """
    tree = _fit_tree(candidates, candidates_per_cell)

    @F.pandas_udf("long")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.cells(np.stack(vectors)))

    @F.pandas_udf("array<long>")
    def find_cells_in_radius(vectors: pd.Series, radii: pd.Series) -> pd.Series:
        points = np.stack(vectors)
        radius_values = radii.to_numpy()
        results = (
            tree.cells_within(points[chunk], radius_values[chunk])
            for chunk in _batch_slices(len(points))
        )
        return pd.Series([cells for result in results for cells in result])

    # The tree cannot split identical vectors, so skewed cells are hash-partitioned into shards.
    indexed_candidates = materialize(
        candidates.withColumn("cell", assign_cell("vector"))
    )
    shard_count = F.ceil(F.count("*") / (2 * candidates_per_cell))
    shards_per_cell = indexed_candidates.groupBy("cell").agg(
        shard_count.alias("shards")
    )
    sharded_candidates = indexed_candidates.join(shards_per_cell, "cell").withColumn(
        "shard", F.pmod(F.xxhash64("symbol", "payload"), "shards")
    )
    sharded_queries = materialize(
        queries.withColumn("cell", assign_cell("vector"))
        .join(shards_per_cell, "cell", "left")
        .withColumn(
            "shard", F.pmod(F.xxhash64("symbol"), F.coalesce("shards", F.lit(1)))
        )
    )
    local_matches = materialize(
        _search_shards(
            sharded_candidates, sharded_queries.withColumn("radius", F.lit(math.inf)), k
        )
    )

    radius = F.when(F.count("*") == k, F.max("distance")).alias("radius")
    probes = (
        sharded_queries.select(
            "symbol", "vector", F.struct("cell", "shard").alias("home")
        )
        .join(local_matches.groupBy("symbol").agg(radius), "symbol", "left")
        .fillna(math.inf, ["radius"])
        .withColumn("cell", F.explode(find_cells_in_radius("vector", "radius")))
        .join(shards_per_cell, "cell")
        .withColumn("shard", F.expr("explode(sequence(0L, shards - 1))"))
        .where("cell != home.cell OR shard != home.shard")
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        "distance", "match_symbol", "payload"
    )
    return (
        local_matches.unionByName(_search_shards(sharded_candidates, probes, k))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= k)
    )


def _fit_tree(candidates: DataFrame, candidates_per_cell: int) -> KDTree:
    total = candidates.count()
    if total <= candidates_per_cell:
        return KDTree.fit(np.empty((0, 1)), depth=0)
    depth = min(_MAX_DEPTH, math.ceil(math.log2(total / candidates_per_cell)))
    sample_size = max(1_024, _SAMPLE_PER_CELL * 2**depth)
    sample = (
        candidates.select("vector")
        .sample(min(1.0, sample_size / total), seed=0)
        .toArrow()
    )
    return KDTree.fit(np.stack(sample["vector"].to_numpy()), depth)


def _search_shards(candidates: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Find each probe's top `k` matches within its radius in its assigned shard.

    A task buffers one shard's candidates at a time and streams that shard's probes against them.
    """

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_shard, candidate_buffer = None, []
        for batch in batches:
            groups = batch.groupby(["cell", "shard", "is_probe"], sort=False)
            for (*shard, is_probe), group in groups:
                if shard != current_shard:
                    current_shard, candidate_buffer = shard, []
                if not is_probe:
                    candidate_buffer.append(group)
                elif candidate_buffer:
                    yield from _find_top_matches(pd.concat(candidate_buffer), group, k)

    columns = ["cell", "shard", "symbol", "vector"]
    combined_df = candidates.select(
        *columns, "payload", F.lit(False).alias("is_probe")
    ).unionByName(
        probes.select(*columns, "radius", F.lit(True).alias("is_probe")),
        allowMissingColumns=True,
    )
    payload_type = candidates.schema["payload"].dataType.simpleString()
    match_schema = (
        f"symbol string, match_symbol string, payload {payload_type}, distance double"
    )
    return (
        repartition_by_keys(combined_df, "cell", "shard")
        .sortWithinPartitions("cell", "shard", "is_probe")
        .mapInPandas(search_partition, match_schema)
    )


def _batch_slices(num_queries: int) -> Iterator[slice]:
    return (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, num_queries, _QUERY_BATCH_SIZE)
    )


def _find_top_matches(
    shard: pd.DataFrame, probes: pd.DataFrame, k: int
) -> Iterator[pd.DataFrame]:
    points = np.stack(shard["vector"])
    queries = np.stack(probes["vector"])
    symbol_codes, _ = pd.factorize(pd.concat([shard["symbol"], probes["symbol"]]))
    point_codes = symbol_codes[: len(points)]
    query_codes = symbol_codes[len(points) :]
    half_squared_norms = (points**2).sum(axis=1) / 2
    num_matches = min(k, len(points))
    top_indices = []
    for chunk in _batch_slices(len(queries)):
        # These scores rank candidates in distance order, using a single matrix product.
        scores = half_squared_norms - queries[chunk] @ points.T
        scores[query_codes[chunk, None] == point_codes] = np.inf
        top_indices.append(
            np.argpartition(scores, num_matches - 1, axis=1)[:, :num_matches]
        )
    query_idx = np.repeat(np.arange(len(queries)), num_matches)
    match_idx = np.concatenate(top_indices).ravel()
    distance = np.linalg.norm(queries[query_idx] - points[match_idx], axis=1)
    is_valid = (query_codes[query_idx] != point_codes[match_idx]) & (
        distance < probes["radius"].values[query_idx]
    )
    if is_valid.any():
        yield pd.DataFrame(
            {
                "symbol": probes["symbol"].values[query_idx[is_valid]],
                "match_symbol": shard["symbol"].values[match_idx[is_valid]],
                "payload": shard["payload"].values[match_idx[is_valid]],
                "distance": distance[is_valid],
            }
        )
