"""Schemas of the input tables and of the tables that the jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barwright.settings import DEFAULT_RULES, METRIC_PREFIXES, SessionRules

DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Bar fields in the order they appear in a feed row. The row's twelfth cell is unused.
BAR_FIELDS = {
    "open_time": LONG,
    "open_price": DOUBLE,
    "high_price": DOUBLE,
    "low_price": DOUBLE,
    "close_price": DOUBLE,
    "volume": DOUBLE,
    "close_time": LONG,
    "quote_asset_volume": DOUBLE,
    "number_of_trades": LONG,
    "taker_buy_base_asset_volume": DOUBLE,
    "taker_buy_quote_asset_volume": DOUBLE,
}
FEED_ROW_CELLS = 12

BAR_KEY = ("symbol", "open_time")
BAR_COLUMNS = ("symbol", *BAR_FIELDS)
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

BARS_SCHEMA = build_schema(symbol=STRING, **BAR_FIELDS)
LOADED_BARS_SCHEMA = build_schema(symbol=STRING, **BAR_FIELDS, loaded_at=TIMESTAMP)

# Lineage columns identify each bar's source page row or update, so that a streaming job can
# tell whether a late-arriving version is newer. They are null for imported bars.
STORED_BARS_SCHEMA = build_schema(
    symbol=STRING,
    **BAR_FIELDS,
    loaded_at=TIMESTAMP,
    fetch_id=LONG,
    page_no=LONG,
    position=INT,
    fetched_at=TIMESTAMP,
    update_id=LONG,
)

UPDATES_SCHEMA = build_schema(
    update_id=LONG, fetched_at=TIMESTAMP, symbol=STRING, **BAR_FIELDS
)

PAGES_SCHEMA = build_schema(
    fetch_id=LONG,
    page_no=LONG,
    symbol=STRING,
    start_time=LONG,
    end_time=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

# Adds metadata for each archived fetch attempt. These columns are null for external pages.
ARCHIVED_PAGES_SCHEMA = StructType(
    [
        *PAGES_SCHEMA,
        *build_schema(
            history_page=LONG,
            attempt=LONG,
            bars=LONG,
            last_open_time=LONG,
            wait_ms=LONG,
        ),
    ]
)

# Metadata that the daily refresh stores on each session: the run that wrote it, and digests of
# that run's input bars, one for the post-run lookback context and one for the symbol's history.
RUN_FIELDS = {"run_no": INT, "context_digest": LONG, "history_digest": LONG}

INSTRUMENTS_SCHEMA = build_schema(
    symbol=STRING,
    base_asset=STRING,
    quote_asset=STRING,
    sector=STRING,
    history_start=LONG,
)

REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    symbol=STRING,
    days_text=STRING,
)

CALENDARS_SCHEMA = build_schema(calendar_name=STRING, time_zone=STRING, open_hour=INT)


def session_numeric_fields(rules: SessionRules = DEFAULT_RULES) -> dict[str, DataType]:
    """Return the numeric session fields: prices, volatility, range and rolling statistics."""
    return dict.fromkeys(
        [*PRICE_COLUMNS, *METRIC_PREFIXES, *rules.statistic_columns], DOUBLE
    )


def sessions_schema(rules: SessionRules = DEFAULT_RULES) -> StructType:
    """Return the schema of the sessions table, which has one row per symbol and session start."""
    return build_schema(symbol=STRING, open_time=LONG, **session_numeric_fields(rules))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)
