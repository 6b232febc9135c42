"""Builders for small test inputs. All symbols, prices and responses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.functions.clock import epoch_ms
from barwright.settings import DAY, HOUR
from barwright.sources.file_index import INDEX_FOLDER

SCHEMAS = {
    "instruments": schemas.INSTRUMENTS_SCHEMA,
    "hourly_bars": schemas.LOADED_BARS_SCHEMA,
    "bar_updates": schemas.UPDATES_SCHEMA,
    "feed_pages": schemas.PAGES_SCHEMA,
    "read_requests": schemas.REQUESTS_SCHEMA,
    "session_calendars": schemas.CALENDARS_SCHEMA,
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_epoch_ms(text: str) -> int:
    return epoch_ms(parse_utc(text))


def ms_to_datetime(time_ms: int, microseconds: int = 0) -> datetime:
    return parse_utc("1970-01-01") + timedelta(
        milliseconds=time_ms, microseconds=microseconds
    )


# A session open time that most tests use as the base for their hour and day offsets.
START = parse_epoch_ms("2024-01-01 08:00")


def bar(
    open_time: int, prices: Iterable = (100, 110, 90, 105), symbol: str = "A", **fields
) -> dict:
    """Build a bar with the given OHLC prices, fetched and loaded just after its hour ends."""
    ingested_at = ms_to_datetime(open_time + HOUR + 1_000)
    return {
        "symbol": symbol,
        "open_time": open_time,
        **dict(
            zip(
                schemas.PRICE_COLUMNS,
                (None if price is None else float(price) for price in prices),
            )
        ),
        "volume": 2.0,
        "close_time": open_time + HOUR - 1,
        "quote_asset_volume": 208.0,
        "number_of_trades": 7,
        "taker_buy_base_asset_volume": 1.0,
        "taker_buy_quote_asset_volume": 104.0,
        "loaded_at": ingested_at,
        "fetched_at": ingested_at,
    } | fields


def cells(row: dict) -> list:
    """Convert a bar to the twelve values of a raw feed row."""
    return [row[name] for name in schemas.BAR_FIELDS] + ["0"]


def make_feed_page(
    fetch_id: int, body: str | list | None, symbol: str = "A", **fields
) -> dict:
    """Build a feed page. A list `body` holds bar dicts, or raw feed rows that are used as is."""
    if isinstance(body, list):
        body = json.dumps(
            [cells(row) if isinstance(row, dict) else row for row in body]
        )
    return {
        "fetch_id": fetch_id,
        "page_no": 0,
        "symbol": symbol,
        "start_time": START,
        "end_time": parse_epoch_ms("2024-01-30 14:00"),
        "fetched_at": parse_utc("2024-01-30 15:00:05"),
        "http_status": 200,
        "body": body,
    } | fields


def instrument(symbol: str, history_start: int | None = START, **fields) -> dict:
    return {
        "symbol": symbol,
        "base_asset": symbol,
        "quote_asset": "Q",
        "sector": "one",
        "history_start": history_start,
    } | fields


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.LOADED_BARS_SCHEMA,
) -> DataFrame:
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return (
        spark.createDataFrame(table)
        if table.num_rows
        else schemas.create_empty_df(spark, schema)
    )


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, empty unless given, and return the folder."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def make_hourly_bars(hours, **fields):
    return [bar(START + hour * HOUR, **fields) for hour in hours]


def make_daily_bars(days):
    return [
        bar(START + day * DAY, (100, 101 + day % 7, 99, 100 + day % 3)) for day in days
    ]


def make_bars_with_ranges(ranges_by_symbol):
    return [
        bar(START + day * DAY, (1, 1 + price_range, 1, 1), symbol)
        for symbol, ranges in ranges_by_symbol.items()
        for day, price_range in enumerate(ranges)
    ]


def make_time_range_df(spark, start, end):
    schema = StructType(
        [schemas.PAGES_SCHEMA[name] for name in ("symbol", "start_time", "end_time")]
    )
    return make_df(
        spark, [{"symbol": "A", "start_time": start, "end_time": end}], schema
    )


def list_data_files(folder):
    return {
        path for path in folder.rglob("*.parquet") if INDEX_FOLDER not in path.parts
    }


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_, **__):
    raise SimulatedCrash
