"""Tests for streaming jobs with out-of-order data, failures and replayed micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators.rolling import compute_session_statistics
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.plans import streams_sql
from barwright.settings import DAY, HOUR, MINUTE
from barwright.sources.inputs import DataFolder
from barwright.sources.parquet_table import ParquetTable
from barwright.sources.stores import open_bars_table
from barwright.streaming import alerts, bars, health, sessions
from barwright.streaming.runner import read_file_stream, replay, run_stream
from tests.building import (
    START,
    bar,
    list_data_files,
    make_df,
    make_hourly_bars,
    ms_to_datetime,
    make_feed_page,
    stop,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows, run_sql


class StreamHarness:
    """Feeds a streaming job one file at a time, restarting it from its checkpoint for each."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.job = job
        self.delivered = 0

    def deliver(self, *rows):
        self.delivered += 1
        write_rows(
            self.folder / "inbox" / f"{self.delivered}.parquet", rows, self.schema
        )
        self.run()

    def run(self):
        stream_df = read_file_stream(
            self.spark, str(self.folder / "inbox"), self.schema
        )
        run_stream(stream_df, self.job, str(self.folder / "progress"))

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its write and its commit."""
        commits_dir = self.folder / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        self.run()


def update(update_id, open_time, prices=(100, 110, 90, 105), age=HOUR, **fields):
    return bar(
        open_time,
        prices,
        update_id=update_id,
        fetched_at=ms_to_datetime(open_time + age),
        **fields,
    )


def test_ingest_handles_out_of_order_pages(spark, rough_dir, tmp_path):
    paths = str(tmp_path / "bars"), str(tmp_path / "rejects")
    pages_df = DataFolder(spark, rough_dir).pages()
    replay(pages_df, -(F.col("fetch_id") % 4), lambda df: bars.ingest_pages(df, *paths))
    stored_df = (
        open_bars_table(spark, paths[0]).read().select(*schemas.BAR_COLUMNS, "fetch_id")
    )
    assert_same_rows(stored_df, run_sql(streams_sql.STREAM_INGEST, rough_dir))


def test_invalid_page_is_quarantined_once_with_full_body(spark, tmp_path):
    paths = str(tmp_path / "bars"), str(tmp_path / "rejects")
    harness = StreamHarness(
        spark, tmp_path, schemas.PAGES_SCHEMA, lambda df: bars.ingest_pages(df, *paths)
    )
    # The JSON body is intentionally truncated.
    malformed_page = make_feed_page(1, "[[17")
    harness.deliver(malformed_page, malformed_page)
    harness.deliver(
        malformed_page,
        make_feed_page(2, [bar(START)]),
        make_feed_page(3, "[]", http_status=500),
    )
    harness.repeat_last_batch()
    assert values(spark.read.parquet(paths[1]), "fetch_id", "body") == [
        (1, "[[17"),
        (3, "[]"),
    ]
    assert values(spark.read.parquet(paths[0]), "fetch_id") == [2]


def test_first_delivery_is_appended_once_regardless_of_lateness(spark, tmp_path):
    output_path = tmp_path / "firsts"
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.UPDATES_SCHEMA,
        lambda df: bars.first_deliveries(df, str(output_path)),
    )
    harness.deliver(update(3, START), update(2, START), update(1, START, age=MINUTE))
    initial_files = list_data_files(output_path)
    harness.deliver(update(4, START), update(5, START - 400 * DAY))
    harness.repeat_last_batch()
    assert values(spark.read.parquet(str(output_path)), "update_id") == [2, 5]
    assert initial_files < list_data_files(output_path)


def test_session_closes_when_any_symbol_reaches_session_end(spark, tmp_path):
    output_path = str(tmp_path / "closed")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.BARS_SCHEMA,
        lambda df: sessions.emit_closed_sessions(df, output_path),
    )
    harness.deliver(bar(START))
    harness.deliver(bar(START + DAY - 1))
    assert spark.read.parquet(output_path).isEmpty()
    harness.deliver(bar(START + DAY, symbol="B"))
    harness.repeat_last_batch()
    assert values(spark.read.parquet(output_path), "symbol", "open_time", "bars") == [
        ("A", START, 2)
    ]


def test_pre_epoch_session_is_not_dropped_as_late(spark, tmp_path):
    output_path = str(tmp_path / "closed")
    pre_epoch_time = START - 30_000 * DAY
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.BARS_SCHEMA,
        lambda df: sessions.emit_closed_sessions(df, output_path),
    )
    harness.deliver(bar(pre_epoch_time), bar(START))
    assert values(spark.read.parquet(output_path), "open_time") == [pre_epoch_time]


def test_correction_can_lower_high_and_restore_older_session(spark, tmp_path):
    paths = str(tmp_path / "versions"), str(tmp_path / "current")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.UPDATES_SCHEMA,
        lambda df: sessions.maintain_current_sessions(df, *paths),
    )

    def read_current_sessions():
        return values(spark.read.parquet(paths[1]), "open_time", "high_price")

    older_open_time = START - 90 * DAY
    harness.deliver(
        update(1, older_open_time, (1, 5, 1, 1)),
        update(2, START, (1, 9, 1, 1), age=MINUTE),
    )
    harness.deliver(
        update(3, START, (1, 7, 1, 1)), update(4, START, (1, 8, 1, 1), age=2 * MINUTE)
    )
    assert read_current_sessions() == [(START, 7)]
    harness.deliver(update(5, START, (1, None, 1, 1)))
    harness.repeat_last_batch()
    assert read_current_sessions() == [(older_open_time, 5)]


def test_gap_alerts_are_independent_of_batch_boundaries(spark, tmp_path):
    output_path = str(tmp_path / "alerts")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.LOADED_BARS_SCHEMA,
        lambda df: alerts.maintain_gap_alerts(df, output_path),
    )

    def make_loaded_bar(hour, microseconds):
        return bar(
            START + hour * HOUR, loaded_at=ms_to_datetime(START + DAY, microseconds)
        )

    harness.deliver(make_loaded_bar(0, 1), make_loaded_bar(4, 2))
    assert spark.read.parquet(output_path).count() == 3
    harness.deliver(make_loaded_bar(1, 2), make_loaded_bar(2, 3))
    harness.repeat_last_batch()
    micros_columns = [
        F.unix_micros(name) % 1_000 for name in ("raised_at", "resolved_at")
    ]
    assert values(spark.read.parquet(output_path), "open_time", *micros_columns) == [
        (START + 2 * HOUR, 2, 3),
        (START + 3 * HOUR, 2, None),
    ]


def test_no_gap_alert_for_bars_with_same_load_time_across_batches(spark, tmp_path):
    output_path = str(tmp_path / "alerts")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.LOADED_BARS_SCHEMA,
        lambda df: alerts.maintain_gap_alerts(df, output_path),
    )
    for hours in ([0, 2], [1]):
        harness.deliver(*make_hourly_bars(hours, loaded_at=ms_to_datetime(START + DAY)))
    assert alerts.open_gap_alerts_table(spark, output_path).read().isEmpty()


def test_breakout_alerts_once_on_first_update_above_threshold(spark, tmp_path):
    history_bars = [bar(START + day * DAY) for day in range(30)] + [
        bar(START, symbol="young")
    ]
    history_df = aggregate_daily_sessions(make_df(spark, history_bars))
    output_path = str(tmp_path / "alerts")
    today = START + 35 * DAY
    large_id = 2**62
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.UPDATES_SCHEMA,
        lambda df: alerts.emit_breakout_alerts(df, history_df, output_path),
    )
    harness.deliver(
        update(1, today, (1, 115, None, 1)), update(2, today, (1, 99, 95, 1))
    )
    harness.deliver(
        update(large_id + 2, today, (1, 200, 1, 1)),
        update(large_id + 1, today + HOUR, (1, None, 94, 1)),
        update(large_id + 3, today, (1, 200, 1, 1), symbol="young"),
    )
    harness.repeat_last_batch()
    harness.deliver(update(large_id + 4, today, (1, 300, 1, 1)))
    alert_rows = values(
        spark.read.parquet(output_path), "update_id", "running_range", "threshold"
    )
    assert alert_rows == [(large_id + 1, 21, 20)]


@pytest.fixture
def breakouts(spark, tmp_path):
    """Return a harness that alerts when a session's range exceeds 20, from day 30 onward."""
    history_df = aggregate_daily_sessions(
        make_df(spark, [bar(START + day * DAY) for day in range(30)])
    )
    output_path = str(tmp_path / "alerts")
    return StreamHarness(
        spark,
        tmp_path,
        schemas.UPDATES_SCHEMA,
        lambda df: alerts.emit_breakout_alerts(df, history_df, output_path),
    )


def test_breakouts_ignore_missing_values_and_use_no_state_store(
    spark, tmp_path, breakouts
):
    today = START + 35 * DAY
    nan = float("nan")
    inf = float("inf")
    breakout_update = update(7, today, (1, nan, 70, 1))
    breakouts.deliver(
        update(1, today, (1, 100, nan, 1)),
        update(2, today, (1, None, None, 1)),
        update(3, today, (1, 900, 1, 1), symbol=None),
        update(4, today, (1, 900, 1, 1)) | {"open_time": None},
        update(5, today + DAY, (1, inf, None, 1)),
    )
    breakouts.deliver(
        breakout_update,
        update(6, today + DAY),
        breakout_update,
        update(8, today, (1, 200, 1, 1)),
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert values(alerts_df, "update_id", "running_range") == [(7, 30)]
    assert not (tmp_path / "progress" / "state").exists()


@pytest.mark.parametrize("write", ["append_new", "upsert"])
def test_breakouts_are_not_lost_on_failure_before_either_write(
    spark, tmp_path, breakouts, monkeypatch, write
):
    today = START + 35 * DAY
    tomorrow = START + 36 * DAY
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, write, stop)
        breakouts.deliver(
            update(1, today, (1, 50, 1, 1)), update(2, tomorrow, (1, 9, 1, 1))
        )
    breakouts.deliver(
        update(3, today, (1, 60, 1, 1)), update(4, tomorrow, (1, 30, 29, 1))
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert values(alerts_df, "update_id", "running_range") == [(1, 49), (4, 29)]


def test_feed_health_deduplicates_pages_and_failed_symbols(spark, tmp_path):
    output_path = str(tmp_path / "health")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.PAGES_SCHEMA,
        lambda df: health.maintain_feed_health(df, output_path, 2),
    )
    throttled_page = make_feed_page(
        1, None, http_status=429, fetched_at=ms_to_datetime(START + HOUR)
    )
    harness.deliver(throttled_page)
    harness.deliver(
        throttled_page, make_feed_page(2, "", fetched_at=ms_to_datetime(START))
    )
    harness.repeat_last_batch()
    columns = "window_start", "failed_pages", "throttled_pages", "failed_symbols"
    assert values(spark.read.parquet(output_path), *columns) == [
        (START - HOUR, 1, 0, 1),
        (START, 2, 1, 1),
        (START + HOUR, 1, 1, 1),
    ]
    assert any(
        (tmp_path / "progress" / "state").rglob("*.changelog")
    ), "state is not in RocksDB"
