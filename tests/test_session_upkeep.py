"""Tests for the rows read when a batch of updates is applied to bars and their sessions."""

import pytest

from barwright import schemas
from barwright.operators.bars import update_version
from barwright.operators.merge import upsert_by_version
from barwright.operators.rolling import compute_session_statistics
from barwright.settings import DAY, HOUR
from barwright.sources import parquet_table
from barwright.sources.parquet_table import ParquetTable
from barwright.streaming.bars import upsert_newer_bars
from barwright.workspace import materialize
from tests.building import START, bar, make_df, make_hourly_bars, values
from tests.comparing import assert_same_rows
from tests.measuring import count_rows_read


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "bars"), schemas.STORED_BARS_SCHEMA)


def test_superseded_bars_are_read_only_for_lookup_and_file_rewrite(spark, table):
    table.replace(
        make_df(spark, make_hourly_bars(range(600), update_id=1), table.schema)
    )
    updates_df = materialize(
        make_df(spark, make_hourly_bars([7], update_id=2), schemas.UPDATES_SCHEMA)
    )
    assert (
        count_rows_read(
            spark, lambda: upsert_newer_bars(table, updates_df, update_version())
        )
        < 2.5 * 600
    )
    assert values(table.read().filter("update_id = 2"), "open_time") == [
        START + 7 * HOUR
    ]


@pytest.mark.parametrize("small_file_bytes", [0, 1 << 20])
def test_upsert_matches_full_merge_for_newer_duplicate_and_null_key_bars(
    spark, table, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(parquet_table, "_SMALL_FILE_BYTES", small_file_bytes)

    def make_versioned_bars(*rows):
        records = [
            bar(START + day * DAY, symbol=symbol, update_id=update_id)
            for symbol, day, update_id in rows
        ]
        return materialize(make_df(spark, records, table.schema))

    existing_df = make_versioned_bars(
        ("A", 0, 9),
        ("A", 0, 1),
        ("B", 0, 1),
        ("A", 40, None),
        ("A", 40, 1),
        (None, 40, 1),
    )
    updates_df = make_versioned_bars(
        ("A", 0, 5), ("B", 0, 5), ("A", 40, 5), ("A", 40, 6), ("C", 80, None)
    )
    table.replace(existing_df)
    for _ in range(2):
        upsert_newer_bars(table, updates_df, update_version())
        assert_same_rows(
            table.read(),
            upsert_by_version(
                existing_df, updates_df, schemas.BAR_KEY, update_version()
            ),
        )
