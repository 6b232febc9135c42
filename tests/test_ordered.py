"""Tests that splitting a skewed group gives the same result as one window over the whole group."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.operators import ordered
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.operators.percentiles import compute_exact_percentiles
from barwright.schemas import DOUBLE, LONG, STRING, build_schema
from tests.building import make_df, values
from tests.comparing import assert_same_rows

ROWS_SCHEMA = build_schema(key=STRING, time=LONG, x=DOUBLE)


@pytest.fixture
def rows():
    rng = random.Random(1)
    return [
        {
            "key": key,
            "time": time**3,
            "x": rng.choice([None, 0.0, 0.0, rng.uniform(-9, 9)]),
        }
        for key, size in (("hot", 400), ("warm", 30), ("cold", 5), ("single", 1))
        for time in rng.sample(range(-500, 500), size)
    ]


def windows(groups, ordering):
    window = ordering.window
    groups = ordering.running(
        groups, number=(F.sum, F.lit(1)), peak=(F.max, F.col("x"))
    )
    groups = ordering.total(groups, least=(F.min, F.col("x")))
    trailing_sum = F.sum("x").over(window.rowsBetween(-20, -1))
    return ordering.sliding(
        groups, 20, 2, recent=trailing_sum, ahead=F.lead("time", 2).over(window)
    )


@pytest.mark.parametrize("hot_rows", [6, 100])
def test_skew_aware_windows_match_standard_windows(spark, rows, configure, hot_rows):
    configure(ordered.SKEW_THRESHOLD_SETTING, hot_rows)
    df = make_df(spark, rows, ROWS_SCHEMA)
    result_df = apply_skew_aware_window(df, ["key"], ["time"], windows)
    assert_same_rows(result_df, windows(df, WindowOps(["key"], ["time"])))


def test_row_numbers_are_correct_for_groups_beyond_hot_group_limit(
    spark, rows, hot_groups, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_HOT_GROUPS", 1)
    numbered_df = ordered.add_row_number(
        make_df(spark, rows, ROWS_SCHEMA), ["key"], ["time"], "number"
    )
    warm_rows = values(numbered_df.filter("key = 'warm'"), "time", "number")
    assert [row_number for _, row_number in warm_rows] == list(range(1, 31))


def test_skewed_group_is_split_into_small_window_partitions(spark, rows, configure):
    configure(ordered.SKEW_THRESHOLD_SETTING, 100)

    def add_partition_row_number(groups, ordering):
        return ordering.sliding(groups, place=F.row_number().over(ordering.window))

    tied_df = make_df(spark, rows, ROWS_SCHEMA).withColumn("day", F.lit(1))
    numbered_df = apply_skew_aware_window(
        tied_df, ["key"], ["day", "time"], add_partition_row_number
    )
    assert max(values(numbered_df.filter("key = 'hot'"), "place")) <= 20


@pytest.mark.parametrize("hot_rows", [6, 1_000])
def test_exact_percentiles_match_numpy(spark, rows, configure, hot_rows):
    configure(ordered.SKEW_THRESHOLD_SETTING, hot_rows)
    quantiles = {"least": 0.0, "low": 0.07, "median": 0.5, "high": 0.95, "most": 1.0}
    result_df = compute_exact_percentiles(
        make_df(spark, rows, ROWS_SCHEMA), ["key"], "x", quantiles, count="size"
    )
    groups = {}
    for row in rows:
        if row["x"] is not None:
            groups.setdefault(row["key"], []).append(row["x"])
    assert {
        key: stats for key, *stats in values(result_df, "key", "size", *quantiles)
    } == {
        key: pytest.approx([len(xs), *np.quantile(xs, list(quantiles.values()))])
        for key, xs in groups.items()
    }


def test_gathered_keeps_partition_size_bounded_on_large_input(spark):
    row_count = 400_000 * max(8, spark.sparkContext.defaultParallelism)
    large_df = spark.range(row_count).selectExpr("id DIV 10 AS key", "id AS time")
    partition_counts_df = (
        WindowOps(["key"], ["time"])
        .gathered(large_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 250_000
