"""Flat numpy byte views of Arrow text arrays, with slicing to keep intermediate arrays small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true at `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_BYTES = byte_lookup_table(b" \t\n\v\f\r")
UTF8_START_BYTES = ~byte_lookup_table(range(0x80, 0xC0))


class ByteSpan(NamedTuple):
    """A byte range, the rows that overlap it, and their start offsets within it (`cuts`)."""

    start: int
    stop: int
    rows: np.ndarray
    cuts: np.ndarray


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and its zero-based row offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and row `offsets` without copying `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending with the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def iter_row_slices(
    offsets: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole rows with at most `max_size` items; a longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_byte_spans(
    offsets: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterator[ByteSpan]:
    """Yield consecutive spans of at most `max_size` bytes, splitting rows where needed."""
    for start in range(0, int(offsets[-1]), max_size):
        stop = min(start + max_size, int(offsets[-1]))
        clipped_offsets = offsets.clip(start, stop)
        rows = np.flatnonzero(np.diff(clipped_offsets))
        yield ByteSpan(start, stop, rows, clipped_offsets[rows] - start)


def count_bytes(values: pa.Array, lookup_table: np.ndarray) -> np.ndarray:
    """Count the bytes in each row for which `lookup_table` is true."""
    data, offsets = to_flat_bytes(values)
    return count_true_per_row(lookup_table[data], offsets)


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of a flat boolean mask."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    for start, stop, rows, row_starts in iter_byte_spans(offsets):
        counts[rows] += np.add.reduceat(mask[start:stop], row_starts, dtype=np.int32)
    return counts
