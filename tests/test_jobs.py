"""Tests for the batch jobs on small tables, including reruns and crash recovery."""

import json
from pathlib import Path

import pytest

from barwright import schemas
from barwright.jobs import cycle, replies, upkeep
from barwright.jobs.archive import archive_ranges
from barwright.operators.rolling import compute_session_statistics
from barwright.settings import DAY, HOUR
from barwright.sources.inputs import read_pages
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import open_bars_table, open_sessions_table
from barwright.workspace import materialize
from tests.building import (
    START,
    SimulatedCrash,
    bar,
    cells,
    make_df,
    make_hourly_bars,
    instrument,
    ms_to_datetime,
    make_time_range_df,
    make_feed_page,
    stop,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows
from tests.feeds import NO_PAUSE_RATE_LIMIT, ListFeed

START_PLUS_FIVE_HOURS = ms_to_datetime(START + 5 * HOUR)


@pytest.fixture
def listed(tmp_path):
    return write_rows(
        tmp_path / "listed.parquet", [instrument("A")], schemas.INSTRUMENTS_SCHEMA
    )


@pytest.fixture
def bars(spark, tmp_path):
    return open_bars_table(spark, str(tmp_path / "bars"))


@pytest.fixture
def sessions(spark, tmp_path):
    return open_sessions_table(spark, str(tmp_path / "sessions"))


def write_page_archive(tmp_path, *pages):
    return write_rows(tmp_path / "pages.parquet", pages, schemas.PAGES_SCHEMA)


def corrupt_files(files):
    """Overwrite files with invalid Parquet so that any job that opens one fails."""
    assert [file.write_bytes(b"not Parquet") for file in files]


def test_read_beside_prunes_files_of_other_symbols(spark, bars):
    for symbol in "AB":
        bars.append_new(
            make_df(
                spark, [bar(START + day * DAY, symbol=symbol) for day in (0, 1, 40)]
            )
        )
    result_df = bars.read_beside(make_df(spark, [bar(START + 9 * DAY)]))
    assert values(result_df, "symbol", "open_time") == [
        ("A", START),
        ("A", START + DAY),
    ]
    assert len(result_df.inputFiles()) == 1


def test_extents_joins_current_files_without_inlining_paths_in_plan(
    spark, bars, capsys
):
    bars.replace(make_df(spark, [bar(START + day * DAY) for day in (0, 40, 80)]))
    bars.upsert(make_df(spark, [bar(START, volume=9.0), bar(START + HOUR)]))
    extents_df = bars.extents()
    assert values(extents_df, "min_ts", "max_ts", "total_rows") == [
        (START, START + 80 * DAY, 4)
    ]
    extents_df.explain(extended=True)
    assert "part-0" not in capsys.readouterr().out


def test_old_pages_are_pruned_only_by_archive_metadata(
    spark, tmp_path, capsys, configure
):
    pages_path = str(tmp_path / "pages")
    old_time = START - 99 * DAY
    feed = ListFeed({"A": [cells(bar(old_time)), cells(bar(START))]}, tmp_path)
    for time in (old_time, START):
        archive_ranges(
            make_time_range_df(spark, time, time), feed, pages_path, NO_PAUSE_RATE_LIMIT
        )
    external_page = make_feed_page(
        9, [bar(START)], "B", start_time=old_time, end_time=old_time
    )
    write_rows(
        tmp_path / "pages" / "foreign.parquet", [external_page], schemas.PAGES_SCHEMA
    )
    recent_df = read_pages(spark, pages_path, since=START)
    assert values(recent_df, "fetch_id") == [2, 9]
    assert values(
        replies.read_live(spark, pages_path, START_PLUS_FIVE_HOURS), "symbol"
    ) == ["A", "B"]
    configure("spark.sql.maxMetadataStringLength", 2_000)
    read_pages(spark, pages_path, since=START).explain()
    assert f"GreaterThanOrEqual(last_open_time,{START})" in capsys.readouterr().out


def test_cycle_aborts_on_stage_failure_and_completes_on_rerun(
    spark, tmp_path, listed, bars, sessions, monkeypatch
):
    pages_path = write_page_archive(
        tmp_path, make_feed_page(1, make_hourly_bars(range(72)))
    )
    args = (
        spark,
        listed,
        pages_path,
        bars.path,
        sessions.path,
        ms_to_datetime(START + 60 * HOUR),
    )
    for stage in ("ingest_bars", "refresh_sessions"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(cycle, stage, stop)
            cycle.run_cycle(*args)
        assert not sessions.exists()
    assert values(cycle.run_cycle(*args), "open_time") == [START, START + DAY]
    assert (bars.read().count(), sessions.read().count()) == (60, 3)


def test_retention_rerun_after_crash_archives_no_duplicates(
    spark, tmp_path, listed, bars, monkeypatch
):
    bars.replace(
        make_df(
            spark,
            make_hourly_bars([-900, -1, 0]) + make_hourly_bars([-1], symbol="unlisted"),
        )
    )
    expired_bars = bars.read().filter(f"symbol = 'A' AND open_time < {START}").toArrow()
    args = spark, listed, bars.path, str(tmp_path / "archive"), START_PLUS_FIVE_HOURS
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "delete", stop)
        upkeep.retire_old_bars(*args)
    assert upkeep.retire_old_bars(*args)
    assert not upkeep.retire_old_bars(*args)
    assert_same_rows(
        open_bars_table(spark, str(tmp_path / "archive")).read(), expired_bars
    )
    assert values(bars.read(), "symbol", "open_time") == [
        ("A", START),
        ("unlisted", START - HOUR),
    ]


def read_json_documents(directory: Path) -> list[dict]:
    lines = (
        line
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_publish_live_writes_status_and_single_record(spark, tmp_path):
    pages_path = write_page_archive(
        tmp_path, make_feed_page(1, make_hourly_bars(range(3)))
    )
    replies.publish_live(
        spark, pages_path, str(tmp_path / "out"), START_PLUS_FIVE_HOURS
    )
    (document,) = read_json_documents(tmp_path / "out")
    assert document["status"] == "ok"
    assert document["data"]["open_time"] == "2024-01-01T11:00:00+03:00"
    assert document["data"]["vol_ma_5"] is None
