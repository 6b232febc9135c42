"""Find near-duplicate embeddings using blocked cosine similarity within spherical k-means cells.

Each vector is assigned to the cell of its nearest centroid (`home`). It also probes neighboring
cells whose boundary is close (`visits`), so pairs that straddle a boundary are still compared.
Two optimizations make duplicates cheap. Identical vectors are deduplicated into one weighted node.
Vectors within half the threshold angle of a centroid (the cell's core) all match each other by the
triangle inequality, so their links are counted without computing similarities.

Most probes find no match, so the search runs in two passes. The first shuffles only sketches,
which are a quarter the size of float32 vectors. The second sends each full vector only to the
cells where its sketch could not rule out a match, and verifies the candidates in double precision.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.cells import (
    KMeansConfig,
    to_scaled_matrix,
    effective_dimension,
    fit_centroids,
    assign_cells,
    iter_row_blocks,
    normalize_rows,
)
from barwright.llm.linking import (
    UnionFind,
    compare_in_tiles,
    get_side_indices,
    with_component_ids,
)
from barwright.llm.screening import find_candidate_rows, compute_sketches
from barwright.workspace import materialize, scratch_folder

_ROUNDING_TOLERANCE = 1e-9
_LINKS_SCHEMA = "node long, root long, links long"

# 128-bit hash of a vector, or null if the vector cannot be normalized.
_DIGEST_EXPR = """
    IF(forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
           AND exists(vector, x -> x != 0),
       struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low), NULL)
"""


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    A pair is missed only if its difference vector is nearly perpendicular to a cell boundary.
    `sigmas` sets that cutoff, in standard deviations of a random direction. Higher values improve
    recall but replicate vectors to more cells; `math.inf` guarantees full recall. `block_rows`
    caps the rows on each side of a task's matrix product and does not affect the result.
    """

    threshold: float = 0.9
    sigmas: float = 3.0
    block_rows: int = 8192
    index: KMeansConfig = KMeansConfig()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def reach(self, dimension: float) -> float:
        """Return the expected maximum boundary distance of the nearer vector in a cross-cell pair."""
        half_chord = math.sqrt(2 - 2 * self.threshold) / 2
        return half_chord * min(1.0, self.sigmas / math.sqrt(dimension))


def group_near_duplicates(
    df: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning the key, `n_links`, `component_id` and `kept` per row.

    A link is a pair found by the search whose double-precision cosine similarity is at least the
    threshold. `n_links` counts the other directly linked rows, `component_id` is the minimum key in
    the connected component, and `kept` marks the row with that key.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other and get
    identical results. Rows with a null key are linked as usual but never kept. Other columns are
    ignored.
    """
    vectors_df = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    vectors_df = vectors_df.withColumn("digest", F.expr(_DIGEST_EXPR))
    deduped_df = vectors_df.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    valid_df = deduped_df.filter("digest IS NOT NULL")
    indexed_df = valid_df.withColumn("node", F.monotonically_increasing_id())
    with scratch_folder(df.sparkSession, "vectors") as scratch_dir:
        nodes_df = materialize(indexed_df, f"{scratch_dir}/nodes")
        links_df = materialize(
            _find_links(nodes_df, config, scratch_dir), f"{scratch_dir}/found"
        )
        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        node_degrees_df = nodes_df.drop("vector").join(degrees_df, "node", "left")
        components_df = with_component_ids(
            node_degrees_df, links_df.select("node", "root")
        )
        n_links_expr = "coalesce(links, 0) + copies - 1 AS n_links"
        labels_df = materialize(
            components_df.selectExpr("digest", n_links_expr, "component_id")
        )
    component_id = F.coalesce("component_id", "id")
    return vectors_df.join(labels_df, "digest", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_links(
    nodes_df: DataFrame, config: CosineSearchConfig, scratch_dir: str
) -> DataFrame:
    """Return edges from each linked node to a root in its component, with partial link counts."""
    link_dfs = [nodes_df.selectExpr("node", "node AS root", "copies AS links").limit(0)]
    dim_counts_df = nodes_df.groupBy(F.size("vector")).count().filter("count > 1")
    for dim, count in dim_counts_df.collect():
        same_dim_df = nodes_df.filter(F.size("vector") == dim).select(
            "node", "copies", "vector"
        )
        assigned_df = materialize(
            _with_cell_assignments(same_dim_df, count, dim, config),
            f"{scratch_dir}/placed-{dim}",
        )
        candidates_df = materialize(
            _find_candidate_cells(assigned_df, config), f"{scratch_dir}/promising-{dim}"
        )
        link_dfs += [
            _find_core_links(assigned_df),
            _verify_candidate_links(assigned_df.join(candidates_df, "node"), config),
        ]
    return functools.reduce(DataFrame.union, link_dfs)


def _with_cell_assignments(
    nodes_df: DataFrame, count: int, dim: int, config: CosineSearchConfig
) -> DataFrame:
    """Add each node's nearest cell (`home`), probed cells (`visits`), `in_core` flag and `sketch`."""
    centroids = fit_centroids(nodes_df, count, dim, config.threshold, config.index)
    probe_radius = config.reach(effective_dimension(centroids))
    core_threshold = math.sqrt((1 + config.threshold) / 2) + _ROUNDING_TOLERANCE

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_row_blocks(len(batch), dim):
                unit_vectors = normalize_rows(to_scaled_matrix(batch["vector"][block]))
                home_cells, probe_cells = assign_cells(
                    unit_vectors, centroids, probe_radius
                )
                in_core = (
                    np.vecdot(unit_vectors, centroids[home_cells.to_numpy()])
                    >= core_threshold
                )
                columns = [
                    *batch[block].columns,
                    home_cells,
                    probe_cells,
                    in_core,
                    compute_sketches(unit_vectors),
                ]
                names = [*batch.schema.names, "home", "visits", "in_core", "sketch"]
                yield pa.record_batch(columns, names)

    schema = f"{nodes_df.schema.toDDL()}, home int, visits array<int>, in_core boolean, sketch binary"
    return nodes_df.mapInArrow(assign_batches, schema)


def _find_core_links(assigned_df: DataFrame) -> DataFrame:
    core_df = assigned_df.filter("in_core").select("home", "node", "copies")
    totals_df = core_df.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    # Safe to broadcast: at most one small row per centroid, bounded by `KMeansConfig.max_components`.
    return core_df.join(F.broadcast(totals_df), "home").selectExpr(
        "node", "root", "total - copies"
    )


def _find_candidate_cells(
    assigned_df: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Return the nodes that pass the sketch prefilter and the `cells` where they may have a match."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = find_candidate_rows(
            tile["sketch"].combine_chunks(), *get_side_indices(tile), config.threshold
        )
        return tile.select(["node", "cell"]).filter(is_candidate)

    entries_df = _entries(assigned_df, F.array_append("visits", F.col("home")))
    sketches_df = entries_df.select("cell", "node", "on_left", "on_right", "sketch")
    candidates_df = compare_in_tiles(
        sketches_df, prefilter_tile, "node long, cell int", config.block_rows
    )
    return candidates_df.groupBy("node").agg(F.collect_set("cell").alias("cells"))


def _verify_candidate_links(
    candidates_df: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    entries_df = _entries(candidates_df, F.col("cells")).drop("cells", "sketch")
    entries_df = entries_df.withColumn("visits", F.expr("IF(on_left, visits, array())"))
    compare_fn = functools.partial(_compare_tile, threshold=config.threshold)
    return compare_in_tiles(entries_df, compare_fn, _LINKS_SCHEMA, config.block_rows)


def _entries(assigned_df: DataFrame, cells: Column) -> DataFrame:
    """Explode to one row per node and `cell`, flagging its sides of the comparison.

    The left side holds the nodes assigned to the cell. The right side holds every node except
    those in the cell's core.
    """
    is_home_cell = F.col("cell") == F.col("home")
    return assigned_df.withColumn("cell", F.explode(cells)).withColumns(
        {"on_left": is_home_cell, "on_right": ~(is_home_cell & F.col("in_core"))}
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find the links between a tile's left and right sides using blocked matrix multiplication."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = get_side_indices(tile)
    matrix = to_scaled_matrix(tile["vector"])
    deduplicator = _PairDeduplicator(tile)
    right_matrix = normalize_rows(matrix[right]).T
    union_find = UnionFind(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for block in iter_row_blocks(len(left), len(right)):
        cosines = normalize_rows(matrix[left[block]]) @ right_matrix
        i, j = np.nonzero(cosines >= threshold - _ROUNDING_TOLERANCE)
        a = left[block][i]
        b = right[j]
        cosines = cosines[i, j]
        borderline = np.flatnonzero(cosines < threshold + _ROUNDING_TOLERANCE)
        for chunk in iter_row_blocks(len(borderline), matrix.shape[1]):
            pairs = borderline[chunk]
            cosines[pairs] = _raw_cosine_similarity(matrix[a[pairs]], matrix[b[pairs]])
        is_linked = (cosines >= threshold) & deduplicator.owns(a, b)
        a, b = a[is_linked], b[is_linked]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        union_find.join(a, b)
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _raw_cosine_similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute cosine similarity without normalizing first, as rounding could flip threshold ties."""
    return np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))


class _PairDeduplicator:
    """Ensures each link is counted once, even if the pair is compared in both nodes' cells."""

    def __init__(self, tile: pa.Table) -> None:
        self._homes = tile["home"].to_numpy()
        self._in_core = tile["in_core"].to_numpy()
        probe_cells = tile["visits"].combine_chunks()
        self._visits = (
            probe_cells.value_parent_indices().to_numpy() << 32
            | probe_cells.flatten().to_numpy()
        )

    def owns(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_cell = self._homes[left]
        right_cell = self._homes[right]
        counted_elsewhere = (right_cell < left_cell) & np.isin(
            left << 32 | right_cell, self._visits
        )
        return np.where(
            left_cell == right_cell,
            self._in_core[left] | (left < right),
            ~counted_elsewhere,
        )
