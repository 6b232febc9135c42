"""Int8-quantized vector sketches and a cosine similarity prefilter with no false negatives.

A sketch is a vector scaled so that its largest absolute component is 127, then rounded. Rounding
changes each of the d components by at most 0.5, so the sine of the angle between a vector and its
sketch is at most sqrt(d) / 2 divided by the sketch's norm. By the triangle inequality for angles,
two vectors cannot match if the angle between their sketches exceeds the threshold angle plus both
quantization errors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from barwright.llm.buffers import to_flat_bytes, from_flat_bytes
from barwright.llm.cells import iter_row_blocks

_INT8_MAX = np.iinfo(np.int8).max


def compute_sketches(matrix: np.ndarray) -> pa.Array:
    """Quantize each row to an int8 sketch stored as a binary value. Rows must be nonzero vectors."""
    scaled = _INT8_MAX * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    quantized = np.rint(scaled).astype(np.int8).ravel()
    return from_flat_bytes(
        quantized, np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def find_candidate_rows(
    sketches: pa.Array,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag rows whose cosine similarity to another row on the opposite side may reach `threshold`.

    `left_indices` and `right_indices` index into `sketches`, and a row may appear in both. All
    sketches must have the same length.
    """
    quantized = (
        to_flat_bytes(sketches)[0]
        .view(np.int8)
        .reshape(len(sketches), -1)
        .astype(np.float32)
    )
    dim = quantized.shape[1]
    norms = np.linalg.norm(quantized, axis=1, keepdims=True)
    angle_error = math.asin(min(1.0, math.sqrt(dim) / 2 / float(norms.min())))
    max_angle = min(math.pi, math.acos(threshold) + 2 * angle_error)
    min_cosine = math.cos(max_angle) - 4 * dim * float(np.finfo(np.float32).eps)

    unit_vectors = quantized / norms
    is_candidate = np.zeros(len(quantized), bool)
    right_vectors = unit_vectors[right_indices].T
    for block in iter_row_blocks(len(left_indices), len(right_indices)):
        is_similar = unit_vectors[left_indices[block]] @ right_vectors >= min_cosine
        _, self_rows, self_cols = np.intersect1d(
            left_indices[block], right_indices, assume_unique=True, return_indices=True
        )
        is_similar[self_rows, self_cols] = False
        is_candidate[left_indices[block]] |= is_similar.any(axis=1)
        is_candidate[right_indices] |= is_similar.any(axis=0)
    return is_candidate
