"""Shared near-duplicate detection utilities: tiled comparison, union-find and component IDs.

Both near-duplicate operators first collapse exact duplicates into a single node. Each tile
compares its nodes and returns a spanning forest instead of all matching pairs. Connected
components then merge the forests into duplicate groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.components import find_connected_components
from barwright.operators.partitioning import repartition_by_keys
from barwright.workspace import materialize

_SAMPLES_PER_BLOCK = 256

# Replicate a left row to every tile in its block's grid row, and a right row to every tile in its
# block's grid column.
_TILES_EXPR = """
    explode(array_union(
        IF(on_left, transform(sequence(0, width - 1), j -> line * width + j), array()),
        IF(on_right, transform(sequence(0, height - 1), i -> i * width + place), array())))
"""


def compare_in_tiles(
    df: DataFrame,
    compare_fn: Callable[[pa.Table], pa.Table],
    output_schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply `compare_fn` per tile, covering each left/right row pair of a cell exactly once.

    `df` must have `cell`, `node` and the flags `on_left` and `on_right`, plus any payload columns.
    A side with more than about `block_rows` rows is hash-partitioned into blocks, and each pair of
    blocks forms a tile, so no single task processes an entire skewed cell. Cell sizes are estimated
    from a sample of nodes and affect only how work is distributed. Each tile is sorted by node.
    """
    sample_interval = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sample_df = df.filter(F.pmod(F.xxhash64("node"), sample_interval) == 0)
    grid_sizes_df = sample_df.groupBy("cell").agg(
        F.ceil(F.count_if("on_left") * sample_interval / block_rows).alias("height"),
        F.ceil(F.count_if("on_right") * sample_interval / block_rows).alias("width"),
    )
    skewed_cells_df = materialize(grid_sizes_df.filter("height > 1 OR width > 1"))
    tiled_df = (
        df.join(skewed_cells_df, "cell", "left")
        .withColumns({dim: F.greatest(dim, F.lit(1)) for dim in ("height", "width")})
        .withColumn("line", F.pmod(F.xxhash64("node", F.lit("line")), "height"))
        .withColumn("place", F.pmod(F.xxhash64("node", F.lit("place")), "width"))
        .withColumn("tile", F.expr(_TILES_EXPR))
        .withColumn("on_left", F.expr("on_left AND tile DIV width = line"))
        .withColumn("on_right", F.expr("on_right AND tile % width = place"))
    )
    tiles = repartition_by_keys(
        tiled_df.select(*df.columns, "tile"), "cell", "tile"
    ).groupBy("cell", "tile")

    def compare_sorted(tile: pa.Table) -> pa.Table:
        return compare_fn(tile.sort_by("node"))

    return tiles.applyInArrow(compare_sorted, output_schema)


def get_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's left rows and right rows."""
    return np.flatnonzero(tile["on_left"]), np.flatnonzero(tile["on_right"])


class UnionFind:
    """Disjoint sets over a tile's rows. `roots` maps each row to the lowest index in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing `a[i]` and `b[i]` for every i."""
        while (is_disjoint := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[is_disjoint]]
            b = self.roots[b[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component."""
    roots_df = find_connected_components(edges_df)
    members_df = roots_df.unionByName(
        roots_df.selectExpr("root AS node", "root").distinct()
    )
    first_ids_df = members_df.join(nodes_df.select("node", "first_id"), "node")
    min_ids_df = materialize(
        first_ids_df.groupBy("root").agg(F.min("first_id").alias("least"))
    )
    with_roots_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_id = F.coalesce("least", "first_id").alias("component_id")
    return with_roots_df.join(min_ids_df, "root", "left").select(
        *nodes_df.columns, component_id
    )
