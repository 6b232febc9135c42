"""Tests for the command-line interface. The URLs and credentials below are fake."""

import re

import pytest

from barwright import cli, schemas
from barwright.settings import DAY, HOUR
from tests.building import (
    START,
    bar,
    cells,
    instrument,
    make_feed_page,
    values,
    write_data_folder,
    write_rows,
)
from tests.feeds import ListFeed


def test_cycle_runs_with_given_locations_and_as_of_time(spark, tmp_path):
    instruments_path = write_rows(
        tmp_path / "listed.parquet", [instrument("A")], schemas.INSTRUMENTS_SCHEMA
    )
    body = [bar(START + hour * HOUR) for hour in range(80)]
    pages_path = write_rows(
        tmp_path / "pages.parquet", [make_feed_page(1, body)], schemas.PAGES_SCHEMA
    )
    cli.main(
        f"cycle --instruments {instruments_path} --pages {pages_path} --bars {tmp_path}/bars --days 1"
        f" --sessions {tmp_path}/sessions --as-of 2024-01-03T12:00+03:00 --open-hour 12"
        f" --result {tmp_path}/result".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "open_time") == [
        START + DAY + HOUR
    ]


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        [bar(START, update_id=7)],
        schemas.UPDATES_SCHEMA,
    )
    cli.main(
        f"stream-first-deliveries --inbox {tmp_path}/inbox --progress {tmp_path}/progress"
        f" --output {tmp_path}/firsts".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/firsts"), "update_id") == [7]


def test_named_query_prints_result(spark, sample_dir, capsys):
    cli.main(["query", "integrity_audit", "--data-dir", sample_dir])
    assert "verdict" in capsys.readouterr().out


def test_named_query_accepts_as_of_time(spark, tmp_path):
    input_dir = write_data_folder(tmp_path / "data", instruments=[instrument("A")])
    options = (
        f"--data-dir {input_dir} --as-of 2024-01-01T13:00 --result {tmp_path}/result"
    )
    cli.main(f"query backfill_range {options}".split())
    assert values(spark.read.parquet(f"{tmp_path}/result"), "hours_to_load") == [5]


def test_fetch_live_reads_current_session_from_feed(spark, tmp_path, monkeypatch):
    instruments_path = write_rows(
        tmp_path / "listed.parquet", [instrument("A")], schemas.INSTRUMENTS_SCHEMA
    )
    monkeypatch.setattr(
        cli, "HttpFeed", lambda url: ListFeed({"A": [cells(bar(START))]}, tmp_path)
    )
    cli.main(
        f"fetch-live --instruments {instruments_path} --feed https://feed.invalid --pause 0"
        f" --as-of 2024-01-01T08:30 --result {tmp_path}/result".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "open_time", "range") == [
        (START, 20)
    ]


def test_database_location_reads_credentials_from_environment(monkeypatch):
    monkeypatch.setenv("BARWRIGHT_DB_USER", "someone")
    monkeypatch.setenv("BARWRIGHT_DB_PASSWORD", "not-a-secret")
    location = cli.location("jdbc:mysql://db.invalid/market#bars")
    assert (location.database.url, location.name) == (
        "jdbc:mysql://db.invalid/market",
        "bars",
    )
    assert location.database.properties == {
        "user": "someone",
        "password": "not-a-secret",
    }
    assert "not-a-secret" not in repr(location)


@pytest.mark.parametrize(
    "line", ["", "ingest", "query unknown --data-dir x", "history --sessions jdbc:x"]
)
def test_invalid_commands_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2
