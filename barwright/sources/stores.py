"""Access to the bars and sessions tables, stored in Parquet or a database."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.functions import clock
from barwright.operators.audit import compute_symbol_extents
from barwright.operators.bars import filter_rows_since, replace_nan_with_null
from barwright.settings import DEFAULT_RULES, SessionRules
from barwright.sources.database import DatabaseLocation, DatabaseTable
from barwright.sources.parquet_table import ParquetTable

# A Parquet table path or a database table location.
Location = str | DatabaseLocation
Table = ParquetTable | DatabaseTable


@dataclass(frozen=True)
class BarsView:
    """Wraps a DataFrame of bars in the read interface of a stored table."""

    bars: DataFrame

    def read(self, since: int | None = None) -> DataFrame:
        """Return the bars that open at or after `since`."""
        return (
            self.bars
            if since is None
            else self.bars.filter(F.col("open_time") >= since)
        )

    def read_since(self, start_times_df: DataFrame) -> DataFrame:
        """Read each symbol in `start_times_df` (symbol, since) from its start time onward."""
        return filter_rows_since(
            self.read(start_times_df.agg(F.min("since")).first()[0]), start_times_df
        )

    def extents(self) -> DataFrame:
        """Return the minimum time, maximum time and row count for each symbol."""
        return compute_symbol_extents(self.bars)


def open_bars_source(
    spark: SparkSession, source: Location | DataFrame
) -> Table | BarsView:
    """Open a table location or a DataFrame as a source of bars for read-only use."""
    return (
        BarsView(source)
        if isinstance(source, DataFrame)
        else open_bars_table(spark, source)
    )


def open_bars_table(spark: SparkSession, location: Location) -> Table:
    """Open the hourly bars table, keyed by symbol and open time."""
    if isinstance(location, DatabaseLocation):
        return DatabaseTable(spark, location, schemas.BARS_SCHEMA)
    return ParquetTable(spark, location, schemas.STORED_BARS_SCHEMA, indexed=True)


def scan_bars(
    spark: SparkSession, location: Location, since: datetime | int = 0
) -> DataFrame:
    """Read the stored bars that open at or after `since`, replacing NaN with null."""
    since_ms = clock.epoch_ms(since) if isinstance(since, datetime) else since
    return replace_nan_with_null(
        open_bars_table(spark, location).read(since_ms).select(*schemas.BAR_COLUMNS)
    )


def open_sessions_table(
    spark: SparkSession,
    location: Location,
    rules: SessionRules = DEFAULT_RULES,
    with_runs: bool = False,
) -> Table:
    """Open the session statistics table. Databases store session starts as local wall-clock time.

    If `with_runs` is set, a Parquet table also exposes the `schemas.RUN_FIELDS` maintained by
    the daily refresh. Database tables have only the session columns.
    """
    schema = schemas.sessions_schema(rules)
    if isinstance(location, DatabaseLocation):
        return DatabaseTable(spark, location, schema, rules.utc_offset)
    if with_runs:
        schema = StructType([*schema, *schemas.build_schema(**schemas.RUN_FIELDS)])
    return ParquetTable(spark, location, schema, indexed=True)
