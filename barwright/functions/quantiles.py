"""Exact statistics over array columns containing rolling-window values.

Each window is sorted once, so every quantile takes only two array lookups. This is several times
faster than one `percentile` aggregate per column. The expressions are built as SQL strings because
a sessions table needs dozens of them and each `Column` operator is a round trip to the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_position(size: int, fraction: float) -> tuple[int, int, float]:
    """Return a quantile's lower index, upper index and upper weight in `size` sorted values."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile must be 0 to 1, got {fraction}")
    index = (size - 1) * fraction
    lower = int(index)
    return lower, min(lower + 1, size - 1), index - lower


def sorted_tail(array_col: str, size: int) -> Column:
    """Return the last `size` elements of an array sorted ascending, or null if it has fewer."""
    return F.expr(
        f"IF(size(`{array_col}`) >= {size}, sort_array(slice(`{array_col}`, -{size}, {size})), NULL)"
    )


def array_mean(array_col: str) -> Column:
    """Return the mean of an array, or null if the array is null or empty."""
    return F.expr(
        f"try_divide(aggregate(`{array_col}`, 0D, (s, x) -> s + x), size(`{array_col}`))"
    )


def array_quantile(sorted_col: str, fraction: float, size: int | None = None) -> Column:
    """Return the linearly interpolated quantile of a sorted, non-empty array.

    Args:
        sorted_col: Name of the sorted array column.
        fraction: The quantile, from 0 to 1.
        size: The length of the array, if it is the same in every row.
    """
    if size is None:
        index = f"((size(`{sorted_col}`) - 1) * {fraction!r}D)"
        lower = f"int({index})"
        upper = f"int(ceil({index}))"
        weight = f"({index} - {lower})"
    else:
        lower, upper, upper_weight = quantile_position(size, fraction)
        weight = f"{upper_weight!r}D"
    lower_value = f"`{sorted_col}`[{lower}]"
    upper_value = f"`{sorted_col}`[{upper}]"
    return F.expr(f"{lower_value} + ({upper_value} - {lower_value}) * {weight}")
