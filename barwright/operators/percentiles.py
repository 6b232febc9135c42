"""Exact percentiles of groups that may be too large for one task."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.ordered import WindowOps, apply_skew_aware_window


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated percentiles of `value_col` per group, one column per fraction.

    Spark's `percentile` holds a whole group in one task's memory. This instead counts each
    distinct value, ranks the values with a skew-aware window, and aggregates only those adjacent
    to a requested rank. Nulls are ignored, and groups without values produce no row. If given,
    `count` names an extra column for the number of non-null values.
    """
    cumulative_count = F.col("through")
    frequency = F.col("copies")
    indexes = {
        name: (F.col("total") - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (cumulative_count - frequency <= rank) & (rank < cumulative_count)

    def interpolate(index: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(index)), F.col(value_col)))
        upper = F.max(F.when(contains_rank(F.ceil(index)), F.col(value_col)))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    agg_exprs = [interpolate(index).alias(name) for name, index in indexes.items()]
    if count is not None:
        agg_exprs.append(F.max("total").alias(count))

    def aggregate_percentiles(groups: DataFrame, window_ops: WindowOps) -> DataFrame:
        value_counts = (
            window_ops.gathered(groups)
            .groupBy(*keys, value_col)
            .agg(F.count("*").alias("copies"))
        )
        value_counts = window_ops.total(value_counts, total=(F.sum, frequency))
        ranked = window_ops.running(value_counts, through=(F.sum, frequency))
        rank_filters = (
            contains_rank(F.floor(index)) | contains_rank(F.ceil(index))
            for index in indexes.values()
        )
        return (
            ranked.filter(functools.reduce(operator.or_, rank_filters))
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    non_null_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    return apply_skew_aware_window(
        non_null_df, keys, [value_col], aggregate_percentiles
    )
