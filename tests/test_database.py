"""Tests for JDBC tables, run against an embedded Derby database."""

import math

import pytest

from barwright import schemas
from barwright.operators.rolling import compute_session_statistics
from barwright.settings import DAY, HOUR
from barwright.sources.database import (
    URL_SETTING,
    DatabaseTable,
    get_configured_database,
    get_embedded_database,
)
from barwright.sources.dialects import StagedLoad, get_dialect
from barwright.sources.stores import open_bars_table, scan_bars, open_sessions_table
from tests.building import START, bar, make_df, values


@pytest.fixture(scope="module")
def database(spark):
    return get_embedded_database(spark)


@pytest.fixture
def table(spark, database):
    return open_bars_table(spark, database.new_table("bars"))


def test_upsert_matches_symbols_exactly_and_is_idempotent(spark, database, table):
    table.upsert(
        make_df(spark, [bar(START, symbol=symbol) for symbol in ("A", "a", "A ", "")])
    )
    for _ in range(2):
        batch = [bar(START, symbol="A ", volume=math.nan), bar(START, symbol=" ")]
        table.upsert(make_df(spark, batch))
        assert values(table.read(), "symbol", "volume") == [
            ("", 2),
            (" ", 2),
            ("A", 2),
            ("A ", None),
            ("a", 2),
        ]
    assert values(table.extents(), "total_rows") == [1] * 5
    assert not database.has_table(spark, f"{table.name}_staging")


def test_failed_merge_rolls_back_and_drops_staging_table(spark, database, table):
    table.upsert(make_df(spark, [bar(START)]))
    with pytest.raises(Exception, match="duplicate key"):
        table.upsert(make_df(spark, [bar(START, volume=8.0), bar(START, volume=9.0)]))
    assert values(table.read(), "volume") == [2]
    assert not database.has_table(spark, f"{table.name}_staging")


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(spark, table, monkeypatch):
    original_stage = DatabaseTable._stage
    monkeypatch.setattr(
        DatabaseTable,
        "_stage",
        lambda self, df, name: original_stage(self, df.union(df), name),
    )
    table.upsert(make_df(spark, [bar(START), bar(START + HOUR)]))
    assert table.read().count() == 2


def test_empty_upsert_is_noop(spark, table):
    assert not table.upsert(make_df(spark, []))
    assert not table.exists()
    assert table.read().columns == schemas.BARS_SCHEMA.names


def test_partitioned_read_with_lower_bound_returns_all_matching_rows(spark, database):
    location = type(database)(database.url, connections=4).new_table("bars")
    open_times = [START + hour * HOUR for hour in range(10)]
    open_bars_table(spark, location).upsert(make_df(spark, map(bar, open_times)))
    assert (
        values(scan_bars(spark, location, open_times[3]), "open_time") == open_times[3:]
    )
    assert scan_bars(spark, location).rdd.getNumPartitions() == 4


def test_read_partitions_are_balanced_despite_skewed_open_times(spark, database):
    location = type(database)(database.url, connections=4).new_table("bars")
    open_times = [-DAY - 1, 5, *(START + hour * HOUR for hour in range(38))]
    open_bars_table(spark, location).upsert(make_df(spark, map(bar, open_times)))
    partition_ids_df = (
        open_bars_table(spark, location)
        .read()
        .selectExpr("spark_partition_id() AS task")
    )
    assert values(partition_ids_df.groupBy("task").count(), "count") == [10] * 4


def test_configured_database_reads_credentials_from_environment(
    spark, configure, monkeypatch
):
    # The URL and username are fake.
    configure(URL_SETTING, "jdbc:mysql://db.invalid/market")
    monkeypatch.setenv("BARWRIGHT_DB_USER", "someone")
    assert get_configured_database(spark).properties["user"] == "someone"


def test_sessions_are_stored_in_local_wall_time(spark, database):
    sessions_table = open_sessions_table(spark, database.new_table("sessions"))
    sessions_table.upsert(
        compute_session_statistics(make_df(spark, [bar(START), bar(START + DAY)]))
    )
    query = f'SELECT MIN(HOUR("open_time")), MAX(DAY("open_time")) FROM "{sessions_table.name}"'
    assert database.numbers(spark, query) == [11, 2]
    assert values(sessions_table.extents(), "max_ts") == [START + DAY]


def test_mysql_merge_updates_all_non_key_columns():
    staged_load = StagedLoad(
        "t", "t_staging", ["symbol", "open_time", "range"], False, False
    )
    assert get_dialect("jdbc:mysql://host/db").merge(staged_load) == [
        "INSERT INTO `t` (`symbol`, `open_time`, `range`)"
        " SELECT `symbol`, `open_time`, `range` FROM `t_staging` staged"
        " ON DUPLICATE KEY UPDATE `t`.`range` = staged.`range`"
    ]


def test_get_dialect_rejects_unsupported_database():
    with pytest.raises(ValueError, match="jdbc:mysql"):
        get_dialect("jdbc:other://host/db")
