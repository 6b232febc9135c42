import random

from barwright.analytics.correlation import (
    find_correlated_groups,
    compute_range_correlations,
)
from barwright.operators.components import find_connected_components
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.plans import reports_sql
from barwright.schemas import INSTRUMENTS_SCHEMA, LONG, build_schema
from barwright.sources.inputs import DataFolder
from tests.building import make_df, instrument, make_bars_with_ranges, values
from tests.comparing import assert_same_rows, run_sql


def test_results_are_independent_of_tile_and_arrow_batch_size(
    spark, data_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    data = DataFolder(spark, data_dir)
    correlations_df = compute_range_correlations(
        aggregate_daily_sessions(data.bars()), data.instruments(), tile_symbols=2
    )
    assert_same_rows(
        correlations_df, run_sql(reports_sql.SECTOR_RANGE_CORRELATION, data_dir)
    )
    groups_df = find_correlated_groups(data.bars(), data.instruments(), tile_symbols=2)
    assert_same_rows(groups_df, run_sql(reports_sql.COMOVING_GROUPS, data_dir))


def test_correlation_is_null_when_series_is_constant_over_common_sessions(spark):
    ranges = {"A": [0.1] * 20 + [0.3, 0.7] * 15, "B": [0.1, 0.2] * 10}
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_with_ranges(ranges))
    )
    correlations_df = compute_range_correlations(
        sessions_df, make_df(spark, map(instrument, ranges), INSTRUMENTS_SCHEMA)
    )
    assert values(correlations_df, "common_sessions", "correlation") == [(20, None)]


def test_connected_components_use_smallest_node_as_root_of_long_chains(spark):
    nodes = random.Random(0).sample(range(300), 300)
    chains = nodes[:200], nodes[200:298], nodes[298:]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    components_df = find_connected_components(
        make_df(spark, [*edges, {"a": 999, "b": 999}], build_schema(a=LONG, b=LONG))
    )
    assert values(components_df, "node", "root") == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
