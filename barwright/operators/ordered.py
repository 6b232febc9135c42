"""Skew-aware window operations that stay parallel when one group holds most of the rows.

A window function processes each group in a single task. `apply_skew_aware_window` first counts
the rows per group. Regular groups use a plain window, while skewed (hot) groups are
range-partitioned on the order columns into slices of roughly equal size. Each slice is its own
window partition and receives only the context it needs from other slices, so the result is
identical to that of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.workspace import materialize

# Spark config key for the row count above which a group is sliced, and its default.
SKEW_THRESHOLD_SETTING = "spark.barwright.hotGroupRows"
DEFAULT_SKEW_THRESHOLD = 200_000

# Together these cap the broadcast table at about a million slice boundaries. A group outside
# the largest 1,024 has under 0.1% of the rows, so its plain window will not be a straggler.
MAX_HOT_GROUPS = 1_024
MAX_SLICES = 1_024

# Target number of slices for a group at the skew threshold.
_SLICES_PER_THRESHOLD = 8
_SAMPLE_PER_SLICE = 32

# Target rows per task in `gathered`. A task buffers them twice, in an aggregate and in a sort.
_MAX_COLLECTED_ROWS = 200_000

# An aggregate function that can be reapplied to its own partial results (sum, min or max),
# paired with its input column.
Aggregate = tuple[Callable[[Column | str], Column], Column]


class WindowOps:
    """Window operations for groups that each fit in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.window = Window.partitionBy(*self.keys).orderBy(*self.order)

    def running(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add cumulative aggregates from the start of each group through the current row."""
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns(
            {
                name: agg_func(value).over(running_window)
                for name, (agg_func, value) in aggregates.items()
            }
        )

    def total(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over each row's whole group."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: agg_func(value).over(full_window)
                for name, (agg_func, value) in aggregates.items()
            }
        )

    def sliding(
        self, rows: DataFrame, before: int = 0, after: int = 0, **columns: Column
    ) -> DataFrame:
        """Add `self.window` expressions that look at most `before` rows back and `after` ahead."""
        return rows.withColumns(columns)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so that aggregations within groups share the windows' shuffle.

        Triggers a count, so that larger inputs get more partitions rather than larger ones.
        """
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(
            max(parallelism, math.ceil(rows.count() / _MAX_COLLECTED_ROWS)), *self.keys
        )


class SlicedWindowOps(WindowOps):
    """Window operations for skewed groups that are split into slices."""

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: DataFrame,
        num_slices: int,
    ) -> None:
        super().__init__(keys, order)
        self.window = Window.partitionBy(*self.keys, "slice").orderBy(*self.order)
        self._cuts = boundaries
        self._slices = num_slices
        self._is_first_step = True

    def running(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        # Prepend a seed row to each slice with the aggregates of all earlier slices.
        # Each output column holds its input values until the final step.
        agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        values = {name: value for name, (_, value) in aggregates.items()}
        sliced = self._sliced(rows.withColumns(values))
        slice_totals = sliced.groupBy(*self.keys, "slice").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        seeds = slice_totals.withColumns(
            {
                name: agg_func(name).over(preceding_slices)
                for name, agg_func in agg_funcs.items()
            }
        )
        final_aggs = {
            name: (agg_func, F.col(name)) for name, agg_func in agg_funcs.items()
        }
        return self._own_rows(
            super().running(self._with_context(sliced, seeds), **final_aggs)
        )

    def total(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        totals = rows.groupBy(*self.keys).agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        return rows.join(F.broadcast(totals), self.keys)

    def sliding(
        self, rows: DataFrame, before: int = 0, after: int = 0, **columns: Column
    ) -> DataFrame:
        sliced = self._sliced(rows)
        context = sliced.limit(0)
        if before:
            context = context.unionByName(self._edge_copies(sliced, before, F.desc))
        if after:
            context = context.unionByName(self._edge_copies(sliced, after, F.asc))
        return self._own_rows(self._with_context(sliced, context).withColumns(columns))

    def gathered(self, rows: DataFrame) -> DataFrame:
        # Slicing cannot separate equal rows, so rely on map-side aggregation to reduce them.
        return rows

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a `slice` by binary search over its group's slice boundaries."""
        strides = F.array(
            *(F.lit(self._slices >> k) for k in range(1, self._slices.bit_length()))
        )
        sort_key = F.struct(*self.order)

        def search_step(index: Column, stride: Column) -> Column:
            is_past_boundary = F.col("cuts")[index + stride - 1] < sort_key
            return F.when(is_past_boundary, index + stride).otherwise(index)

        joined = rows.join(F.broadcast(self._cuts), self.keys, "left")
        sliced = joined.withColumn(
            "slice", F.aggregate(strides, F.lit(0), search_step)
        ).drop("cuts")
        # Each step reads its input more than once. That is cheap for a scan, but later steps
        # must materialize their input to avoid recomputing all earlier steps.
        is_first_step, self._is_first_step = self._is_first_step, False
        return sliced if is_first_step else materialize(sliced)

    def _edge_copies(
        self, sliced: DataFrame, num_rows: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Copy `num_rows` rows from one edge of each slice to the slices whose frames need them."""
        sort_order = [direction(name) for name in self.order]
        edge_rank = F.row_number().over(
            Window.partitionBy(*self.keys, "slice").orderBy(*sort_order)
        )
        edge_rows = (
            sliced.withColumn("depth", edge_rank)
            .filter(F.col("depth") <= num_rows)
            .drop("depth")
        )
        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*sort_order)
            .rowsBetween(-num_rows, -1)
        )
        target_slices = F.array_remove(
            F.collect_set("slice").over(overlap_window), F.col("slice")
        )
        copies = edge_rows.withColumn("readers", target_slices).withColumn(
            "slice", F.explode("readers")
        )
        return copies.drop("readers")

    @staticmethod
    def _with_context(sliced: DataFrame, context: DataFrame) -> DataFrame:
        flagged_context = context.withColumn("borrowed", F.lit(True))
        return sliced.unionByName(flagged_context, allowMissingColumns=True)

    @staticmethod
    def _own_rows(rows: DataFrame) -> DataFrame:
        return rows.filter("borrowed IS NULL").drop("borrowed", "slice")


def apply_skew_aware_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowOps], DataFrame],
) -> DataFrame:
    """Apply `transform` to regular and skewed groups separately and union the results.

    Eagerly runs one Spark job to count the rows per key.

    Args:
        rows: The input DataFrame. Its keys and first order column must not be null.
        keys: The columns that identify a group.
        order: The columns to sort each group by.
        transform: Takes complete groups and a `WindowOps`, which it must use for all windows.
    """
    keys = list(keys)
    spark = rows.sparkSession
    skew_threshold = int(
        spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    hot_groups = group_sizes.filter(F.col("group_rows") > skew_threshold).orderBy(
        F.desc("group_rows")
    )
    largest_groups = hot_groups.limit(MAX_HOT_GROUPS).toArrow()
    if not largest_groups.num_rows:
        return transform(rows, WindowOps(keys, order))

    desired_slices = (
        _SLICES_PER_THRESHOLD * largest_groups["group_rows"][0].as_py() / skew_threshold
    )
    num_slices = min(MAX_SLICES, 2 ** math.ceil(math.log2(desired_slices)))
    hot_keys = F.broadcast(spark.createDataFrame(largest_groups))
    boundaries = materialize(
        _sample_slice_boundaries(rows.join(hot_keys, keys), keys, order, num_slices)
    )
    sliced_ops = SlicedWindowOps(keys, order, boundaries, num_slices)
    regular_result = transform(
        rows.join(hot_keys, keys, "left_anti"), WindowOps(keys, order)
    )
    return regular_result.unionByName(
        transform(rows.join(hot_keys, keys, "left_semi"), sliced_ops)
    )


def _sample_slice_boundaries(
    rows: DataFrame, keys: list[str], order: Sequence[str], num_slices: int
) -> DataFrame:
    """Sample `num_slices - 1` boundaries per group. They affect slice balance, never results."""
    sample = rows.filter(
        F.rand(0) * F.col("group_rows") < _SAMPLE_PER_SLICE * num_slices
    )
    sorted_sample = F.sort_array(F.collect_list(F.struct(*order))).alias("places")
    boundaries_sql = f"transform(sequence(1, {num_slices - 1}), k -> places[int(k * size(places) div {num_slices})])"
    # Bind the sorted sample to a lambda variable so it is not re-sorted for every boundary.
    boundaries_sql = f"transform(array(places), places -> {boundaries_sql})[0] AS cuts"
    return sample.groupBy(*keys).agg(sorted_sample).selectExpr(*keys, boundaries_sql)


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a column with the 1-based row number within each ordered group."""

    def number_rows(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        return window_ops.running(df, **{name: (F.sum, F.lit(1))})

    return apply_skew_aware_window(rows, keys, order, number_rows).select(
        *rows.columns, name
    )
