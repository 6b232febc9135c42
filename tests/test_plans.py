"""Tests that the physical plans scale to large inputs."""

import re

import pytest

from barwright import schemas
from barwright.analytics.requests import answer_history_requests
from barwright.operators.reads import get_recent_sessions
from barwright.operators.rolling import compute_session_statistics
from barwright.plans import audits, reports
from barwright.plans.catalog import QUERIES
from barwright.plans.snapshot import AS_OF
from barwright.sources.inputs import DataFolder
from barwright.sources.stores import open_bars_table, scan_bars
from tests.building import START, bar, make_df


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_session_statistics_use_two_shuffles_one_window_and_six_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(compute_session_statistics(DataFolder(spark, sample_dir).bars()))
    assert (plan.count("Exchange "), plan.count("Window [")) == (2, 1)
    assert (
        "partial_min_by" in plan
        and "SortAggregate" not in plan
        and "Python" not in plan
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan).group(1).count(":") == 6


def test_time_filter_prunes_partitions_and_is_pushed_down(spark, tmp_path, plan_of):
    table = open_bars_table(spark, str(tmp_path / "bars"))
    table.replace(make_df(spark, [bar(START)]))
    plan = plan_of(scan_bars(spark, table.path, START))
    assert re.search(r"PartitionFilters: \[.*month#\d+ >= 2024-01-01", plan)
    assert f"GreaterThanOrEqual(open_time,{START})" in plan


def test_recent_sessions_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(get_recent_sessions(DataFolder(spark, sample_dir).bars(), AS_OF))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_history_requests_with_hot_key_use_skew_join(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    base_request = {
        "requested_at": AS_OF,
        "endpoint": "/statistics",
        "symbol": "A",
        "days_text": "7",
    }
    requests_df = make_df(
        spark,
        (base_request | {"request_id": i} for i in range(5_000)),
        schemas.REQUESTS_SCHEMA,
    )
    responses_df = answer_history_requests(
        requests_df, compute_session_statistics(make_df(spark, [bar(START)]))
    )
    assert {row.session_count for row in responses_df.collect()} == {1}
    assert "SortMergeJoin(skew=true)" in plan_of(responses_df)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if hasattr(audits, name) or hasattr(reports, name)],
)
def test_reports_avoid_cross_joins_global_windows_and_row_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
