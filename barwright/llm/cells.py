"""Spherical k-means cells over unit vectors, fitted by Spark on a bounded sample."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.buffers import lengths_to_offsets
from barwright.llm.columns import deterministic_uniform
from barwright.workspace import materialize, scratch_folder

MAX_BLOCK_PRODUCTS = 1 << 21


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for a k-means index with about sqrt(n) cells for n vectors.

    `max_components` caps the size of the centroid matrix, which bounds the data collected to the
    driver and sent to tasks. Fitting samples about `sample_per_cell` vectors per centroid and runs
    for `steps` iterations: cells only need to be compact, so convergence is not required.
    """

    max_components: int = 1 << 24
    sample_per_cell: int = 64
    steps: int = 3
    seed: int = 0


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled exactly so squaring cannot overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_blocks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices whose dot products with `num_cols` vectors fit in memory."""
    block_size = max(1, MAX_BLOCK_PRODUCTS // max(1, num_cols))
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def fit_centroids(
    df: DataFrame,
    num_vectors: int,
    dim: int,
    dedup_threshold: float,
    config: KMeansConfig,
) -> np.ndarray:
    """Fit unit centroids to the `vector` column, which has `num_vectors` vectors of length `dim`.

    No two centroids have a cosine similarity of `dedup_threshold` or more, so a dense cluster of
    near-duplicates gets a single central centroid instead of being split across many cells.
    """
    num_cells = max(1, min(math.isqrt(num_vectors), config.max_components // dim))
    draws_df = df.select(
        "vector", deterministic_uniform(config.seed, "vector").alias("draw")
    )
    with scratch_folder(df.sparkSession, "kmeans") as scratch_dir:
        fraction = num_cells * config.sample_per_cell / num_vectors
        sample_df = materialize(draws_df.filter(F.col("draw") < fraction), scratch_dir)
        seeds = sample_df.orderBy("draw").limit(num_cells).toArrow()["vector"]
        centroids = _deduplicate_centroids(
            normalize_rows(to_scaled_matrix(seeds)), dedup_threshold
        )
        for _ in range(config.steps):
            centroids = _deduplicate_centroids(
                _update_centroids(sample_df.select("vector"), centroids),
                dedup_threshold,
            )
    return centroids


def effective_dimension(centroids: np.ndarray) -> float:
    """Return the effective dimensionality of the centroids as their participation ratio."""
    variances = np.linalg.svdvals(centroids - centroids.mean(axis=0)) ** 2
    return variances.sum() ** 2 / (variances**2).sum() if variances.any() else 1.0


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, radius: float
) -> tuple[pa.Array, pa.Array]:
    """Return each unit vector's home (nearest) cell and the neighboring cells to probe.

    A cell is probed if its boundary with the home cell is within `radius` of the vector.
    """
    home_blocks = []
    probe_counts = []
    probe_blocks = []
    for block in iter_row_blocks(len(vectors), len(centroids)):
        cosines = vectors[block] @ centroids.T
        home_cells = cosines.argmax(axis=1)
        centroid_dists = np.sqrt(
            (2 - 2 * centroids[home_cells] @ centroids.T).clip(min=0)
        )
        is_probed = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= radius * centroid_dists + 1e-12
        )
        is_probed[np.arange(len(home_cells)), home_cells] = False
        home_blocks.append(home_cells)
        probe_counts.append(is_probed.sum(axis=1))
        probe_blocks.append(is_probed.nonzero()[1])
    home_cells, probe_offsets, probe_cells = (
        pa.array(values, pa.int32())
        for values in (
            np.hstack(home_blocks),
            lengths_to_offsets(np.hstack(probe_counts)),
            np.hstack(probe_blocks),
        )
    )
    return home_cells, pa.ListArray.from_arrays(probe_offsets, probe_cells)


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each centroid to the mean direction of its vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            for block in iter_row_blocks(len(batch), max(centroids.shape)):
                unit_vectors = normalize_rows(to_scaled_matrix(batch["vector"][block]))
                np.add.at(
                    sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors
                )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": flat_indices, "part": sums.flat[flat_indices]})

    partial_sums_df = sample_df.mapInArrow(
        compute_partial_sums, "place long, part double"
    )
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    )
    sums = np.zeros_like(centroids)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    is_nonzero = np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9
    return normalize_rows(np.where(is_nonzero, sums, centroids))


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier one is at least `threshold`."""
    duplicate_masks = [
        np.tril(centroids[block] @ centroids.T >= threshold, block.start - 1).any(
            axis=1
        )
        for block in iter_row_blocks(len(centroids), len(centroids))
    ]
    return centroids[~np.hstack(duplicate_masks)]
