"""Array-based series helpers for recursive calculations that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.partitioning import repartition_by_keys


def collect_series(
    df: DataFrame, order_col: str, *value_cols: str, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Collect `order_col` and `value_cols` into arrays per group, ascending by `order_col`.

    This lets a Python task process thousands of series per Arrow batch instead of one per call.
    The caller must ensure group sizes are bounded, as they are by date range for sessions and gaps.
    """
    points = F.sort_array(F.collect_list(F.struct(order_col, *value_cols))).alias(
        "points"
    )
    series_df = (
        repartition_by_keys(df.select(*keys, order_col, *value_cols), *keys)
        .groupBy(*keys)
        .agg(points)
    )
    return series_df.select(
        *keys, *(F.col("points")[name].alias(name) for name in (order_col, *value_cols))
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to each batch and return the element-wise sum of the fixed-shape results.

    Used for one iteration of model fitting. Each task sums its own batches and Spark aggregates
    the partial sums, so only one array of size `shape` is collected to the driver.

    Raises:
        ArithmeticError: If any element of the sum is not finite.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pd.DataFrame({"cell": nonzero_indices, "amount": total[nonzero_indices]})

    partial_sums = df.mapInPandas(sum_partition, "cell long, amount double")
    # NaN from pandas is converted to null, which sum() would skip. Restore it so it propagates.
    amount = F.sum(F.coalesce("amount", F.lit(np.nan))).alias("amount")
    sums = partial_sums.groupBy("cell").agg(amount).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    if not np.isfinite(result).all():
        raise ArithmeticError("a sum over the rows is not finite")
    return result
