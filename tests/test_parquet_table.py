"""Tests for Parquet table writes and recovery from interrupted writes."""

import pytest
from pyspark.sql import functions as F

from barwright import schemas, workspace
from barwright.files import HadoopFileSystem
from barwright.operators.merge import upsert_rows
from barwright.sources import parquet_table
from barwright.sources.layout import PERIOD_CONFIG_KEY
from barwright.sources.parquet_table import ParquetTable
from tests.building import (
    SimulatedCrash,
    bar,
    list_data_files,
    make_df,
    parse_epoch_ms,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows
from tests.measuring import get_shuffle_write_bytes

JANUARY, FEBRUARY, MARCH = (
    parse_epoch_ms(f"2024-{month:02d}-05") for month in (1, 2, 3)
)


@pytest.fixture
def bars(spark):
    def make_bars_df(*rows):
        records = [
            bar(time, symbol=symbol, volume=volume) for symbol, time, volume in rows
        ]
        return make_df(spark, records, schemas.BARS_SCHEMA)

    return make_bars_df


@pytest.fixture
def table(spark, tmp_path, bars):
    table = ParquetTable(spark, str(tmp_path / "bars"), schemas.BARS_SCHEMA)
    table.replace(bars(("a", JANUARY, 1.0), ("b", JANUARY, 2.0), ("a", FEBRUARY, 3.0)))
    return table


def read_table_values(table):
    return values(table.read(), "symbol", "open_time", "volume")


def test_upsert_overwrites_with_nulls_and_is_idempotent(table, bars, tmp_path):
    for _ in range(2):
        assert table.upsert(bars(("b", JANUARY, None), ("c", MARCH, 4.0)))
        assert read_table_values(table) == [
            ("a", JANUARY, 1.0),
            ("a", FEBRUARY, 3.0),
            ("b", JANUARY, None),
            ("c", MARCH, 4.0),
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["bars"]


def test_upsert_rewrites_only_partitions_with_matching_keys(table, bars, tmp_path):
    before = list_data_files(tmp_path)
    table.upsert(bars(("a", JANUARY, 9.0), ("new", FEBRUARY, 9.0)))
    assert {path.parent.name for path in before - list_data_files(tmp_path)} == {
        "month=2024-01-01"
    }
    assert len(read_table_values(table)) == 4


def test_upsert_rewrites_only_the_affected_file_once(table, bars, tmp_path):
    for symbol in "cdef":
        table.upsert(bars((symbol, JANUARY, 1.0), (symbol, JANUARY + 1, 1.0)))
    before = set(tmp_path.rglob("*.parquet*"))
    table.upsert(bars(("d", JANUARY, 9.0)))
    after = set(tmp_path.rglob("*.parquet*"))
    (removed_file,), (new_file, backup_file) = (
        sorted((path for path in changed_paths if path.suffix != ".crc"), reverse=True)
        for changed_paths in (before - after, after - before)
    )
    assert backup_file.name == f"{removed_file.name}.old"
    assert values(table.spark.read.parquet(str(new_file)), "symbol", "volume") == [
        ("d", 1),
        ("d", 9),
    ]


def test_upsert_converts_single_file_table_to_directory(spark, bars, tmp_path):
    path = write_rows(tmp_path / "one.parquet", [bar(JANUARY)], schemas.BARS_SCHEMA)
    ParquetTable(spark, path, schemas.BARS_SCHEMA).upsert(bars(("b", MARCH, 1.0)))
    assert values(spark.read.parquet(path), "symbol") == ["A", "b"]


def test_partial_upsert_preserves_omitted_columns(table, bars):
    updates_df = bars(("a", JANUARY, 9.0), ("c", JANUARY, 8.0), ("c", MARCH, 7.0))
    table.upsert(updates_df.select("symbol", "open_time", "volume"))
    changed_df = table.read().filter("volume > 5")
    assert values(changed_df, "volume", "number_of_trades") == [
        (7, None),
        (8, None),
        (9, 7),
    ]


def test_empty_upsert_writes_nothing(spark, table, bars, tmp_path):
    before = set(tmp_path.rglob("*"))
    assert not table.upsert(bars())
    assert not ParquetTable(
        spark, str(tmp_path / "absent"), schemas.BARS_SCHEMA
    ).upsert(bars())
    assert set(tmp_path.rglob("*")) == before


def test_delete_can_empty_a_partition(table, bars):
    table.delete(
        bars(("a", FEBRUARY, None), ("b", JANUARY, None), ("unknown", MARCH, None))
    )
    assert read_table_values(table) == [("a", JANUARY, 1.0)]


def test_append_preserves_existing_rows_and_compact_merges_files(table, bars, tmp_path):
    before = list_data_files(tmp_path)
    table.append_new(bars(("a", FEBRUARY, 9.0), ("b", FEBRUARY, 4.0)))
    assert before < list_data_files(tmp_path)
    table.compact(FEBRUARY)
    assert len(list_data_files(tmp_path / "bars" / "month=2024-02-01")) == 1
    assert [volume for _, _, volume in read_table_values(table)] == [1, 3, 2, 4]


def test_failed_upsert_raises_and_leaves_files_unchanged(table, bars, tmp_path):
    before = set(tmp_path.rglob("*"))
    failing_df = bars(("a", JANUARY, 9.0)).withColumn(
        "volume", F.raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert set(tmp_path.rglob("*")) == before


def test_crash_during_partition_swap_loses_no_data(
    spark, table, bars, tmp_path, monkeypatch
):
    original_move = HadoopFileSystem.move

    def crash_after_january_removed(fs, source, target):
        original_move(fs, source, target)
        if not list_data_files(tmp_path / "bars" / "month=2024-01-01"):
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", crash_after_january_removed)
        table.upsert(bars(("a", JANUARY, 9.0), ("c", MARCH, 4.0)))

    reopened_table = ParquetTable(spark, table.path, schemas.BARS_SCHEMA)
    assert values(reopened_table.read(), "volume") == [2, 3, 4, 9]
    reopened_table.recover()
    assert values(spark.read.parquet(table.path), "volume") == [2, 3, 4, 9]
    assert [path.name for path in tmp_path.iterdir()] == ["bars"]
    assert list_data_files(tmp_path) == {*tmp_path.glob("bars/month=*/*.parquet")}
    reopened_table.upsert(bars(("a", JANUARY, 5.0)))
    assert values(reopened_table.read(), "volume") == [2, 3, 4, 5]


def test_crash_between_file_moves_neither_loses_nor_duplicates_rows(
    table, bars, monkeypatch
):
    original_move = HadoopFileSystem.move

    def crash_before_march(fs, source, target):
        if "month=2024-03-01" in target:
            raise SimulatedCrash
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", crash_before_march)
        table.upsert(bars(("c", FEBRUARY, 4.0), ("c", MARCH, 5.0)))
    assert values(table.read(), "volume") == [1, 2, 3, 4, 5]
    table.recover()
    assert values(table.spark.read.parquet(table.path), "volume") == [1, 2, 3, 4, 5]


def test_first_write_partitions_an_unpartitioned_table(
    spark, bars, tmp_path, configure
):
    configure(PERIOD_CONFIG_KEY, "day")
    write_rows(tmp_path / "flat" / "old.parquet", [bar(JANUARY)], schemas.BARS_SCHEMA)
    ParquetTable(spark, str(tmp_path / "flat"), schemas.BARS_SCHEMA).upsert(
        bars(("b", MARCH, 1.0))
    )
    configure(PERIOD_CONFIG_KEY, "year")
    reopened_table = ParquetTable(spark, str(tmp_path / "flat"), schemas.BARS_SCHEMA)
    assert values(reopened_table.read(since=JANUARY, until=MARCH), "symbol") == ["A"]
    partitions = {path.parent.name for path in list_data_files(tmp_path)}
    assert partitions == {"day=2024-01-05", "day=2024-03-05"}


def test_out_of_range_timestamp_does_not_fail_write(table, bars):
    for time in (-(2**62), 2**63 - 1):
        table.upsert(bars(("z", JANUARY, 1.0)).withColumn("open_time", F.lit(time)))
    assert values(table.read(since=MARCH), "open_time") == [2**63 - 1]


def test_replace_rejects_non_table_directory(spark, bars, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        ParquetTable(spark, str(tmp_path), schemas.BARS_SCHEMA).replace(bars())
    assert (tmp_path / "notes.txt").exists()


def test_discard_rejects_directory_not_owned_by_current_run(spark, table):
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark).discard(table.path)
    assert len(read_table_values(table)) == 3


def test_scratch_folder_is_under_session_checkpoint_dir(spark, bars):
    with workspace.scratch_folder(spark, "trial") as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert (
            workspace.materialize(bars(("a", 0, 1.0)), f"{scratch_dir}/rows").count()
            == 1
        )
    assert not HadoopFileSystem(spark).exists(scratch_dir)


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(spark)


@pytest.fixture
def wide_table(spark, tmp_path):
    """Create a table of two months, 20,000 rows each, with 256 incompressible bytes per row."""
    df = spark.range(40_000).select(
        F.when(F.col("id") > 3, F.expr("string(id DIV 400)")).alias("symbol"),
        F.expr(f"IF(id % 2 = 0, {JANUARY}, {FEBRUARY}) + id % 398").alias("open_time"),
        *(F.rand(seed).alias(f"cell_{seed}") for seed in range(32)),
    )
    table = ParquetTable(spark, str(tmp_path / "wide"), df.schema)
    table.replace(workspace.materialize(df))
    return table


def make_scattered_load(existing_df):
    keys_df = (
        existing_df.filter("cell_0 < 0.01").select(*schemas.BAR_KEY).dropna().distinct()
    )
    return workspace.materialize(schemas.conform_to_schema(keys_df, existing_df.schema))


def test_upsert_does_not_shuffle_unchanged_rows(spark, wide_table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = make_scattered_load(wide_table.read())
    bytes_before = get_shuffle_write_bytes(spark)
    wide_table.upsert(updates_df)
    assert get_shuffle_write_bytes(spark) - bytes_before < 40_000 * 256 / 4


@pytest.mark.parametrize("broadcast_masks", [0, 1_000])
def test_upsert_into_large_files_preserves_null_and_duplicate_keys(
    wide_table, monkeypatch, broadcast_masks
):
    monkeypatch.setattr(parquet_table, "_BROADCAST_MASKS", broadcast_masks)
    existing_df = workspace.materialize(wide_table.read())
    updates_df = make_scattered_load(existing_df)
    for _ in range(2):
        wide_table.upsert(updates_df)
        assert_same_rows(
            wide_table.read(), upsert_rows(existing_df, updates_df, schemas.BAR_KEY)
        )


def test_replace_from_file_scan_can_skip_shuffle(spark, wide_table, tmp_path):
    scan_df = workspace.materialize(wide_table.read(), str(tmp_path / "100% plain"))
    bytes_before = get_shuffle_write_bytes(spark)
    wide_table.replace(scan_df.filter("cell_0 < 0.9"), shuffle=False)
    assert get_shuffle_write_bytes(spark) == bytes_before
    assert_same_rows(wide_table.read(), scan_df.filter("cell_0 < 0.9"))
