"""Helpers to compare tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "instruments",
    "hourly_bars",
    "bar_updates",
    "feed_pages",
    "read_requests",
    "session_calendars",
)


def run_sql(
    statement: str, data_dir: str | Path, tables: tuple[str, ...] = TABLES
) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder and return the result."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, column types and rows."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-15
            )
            matches = is_close | (
                left.is_null().to_numpy() & right.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        if not matches.all():
            index = int(matches.argmin())
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first {left[index]} against {right[index]}"
                f" in {actual.slice(index, 1).to_pylist()[0]}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
