"""Readers for the input tables, each with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.functions import clock
from barwright.operators.partitioning import ensure_min_parallelism


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read the symbols that the loader keeps up to date."""
    return spark.read.schema(schemas.INSTRUMENTS_SCHEMA).parquet(path)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read all bar versions delivered by the collectors."""
    return spark.read.schema(schemas.UPDATES_SCHEMA).parquet(path)


def read_pages(
    spark: SparkSession, path: str, since: clock.TimeLike | None = None
) -> DataFrame:
    """Read archived feed responses, skipping those known to have no bars at or after `since`.

    Pages archived by this library record `last_open_time`, so Parquet predicate pushdown skips
    old files. A response may contain bars outside its requested range, so pages without this
    metadata are always kept.

    Response bodies are highly compressible, so a few files can be expensive to parse. Small
    archives are therefore repartitioned across all cores.
    """
    pages = spark.read.schema(schemas.ARCHIVED_PAGES_SCHEMA).parquet(path)
    if since is not None:
        last_open_time = F.col("last_open_time")
        since_ms = clock.to_millis_column(since)
        is_empty_in_range = last_open_time.isNull() & (F.col("end_time") >= since_ms)
        pages = pages.filter(
            F.col("attempt").isNull() | (last_open_time >= since_ms) | is_empty_in_range
        )
    return ensure_min_parallelism(pages.select(*schemas.PAGES_SCHEMA.names))


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the input tables, each stored as `NAME.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def instruments_path(self) -> str:
        return f"{self.folder}/instruments.parquet"

    @property
    def bars_path(self) -> str:
        return f"{self.folder}/hourly_bars.parquet"

    @property
    def updates_path(self) -> str:
        return f"{self.folder}/bar_updates.parquet"

    @property
    def pages_path(self) -> str:
        return f"{self.folder}/feed_pages.parquet"

    def instruments(self) -> DataFrame:
        return read_instruments(self.spark, self.instruments_path)

    def bars(self) -> DataFrame:
        return self._read(self.bars_path, schemas.LOADED_BARS_SCHEMA)

    def updates(self) -> DataFrame:
        return read_updates(self.spark, self.updates_path)

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.pages_path)

    def requests(self) -> DataFrame:
        return self._read(
            f"{self.folder}/read_requests.parquet", schemas.REQUESTS_SCHEMA
        )

    def calendars(self) -> DataFrame:
        return self._read(
            f"{self.folder}/session_calendars.parquet", schemas.CALENDARS_SCHEMA
        )

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)
