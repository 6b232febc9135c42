"""JDBC storage for bars and sessions, with parallel reads and upserts via a staging table."""

from __future__ import annotations

import itertools
import os
import uuid
import weakref
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.files import HadoopFileSystem
from barwright.functions import clock
from barwright.operators.bars import filter_rows_since, replace_nan_with_null
from barwright.settings import HOUR
from barwright.sources.dialects import Dialect, StagedLoad, get_dialect
from barwright.workspace import (
    is_local,
    materialize,
    scratch_folder,
    create_work_folder,
)

# Spark config key for the JDBC URL used by jobs that are not given a database explicitly.
URL_SETTING = "spark.barwright.jdbc.url"

_BATCH_SIZE = 10_000

# Tune Derby for bulk loads; its defaults target small transactions.
_DERBY_SETTINGS = {
    "derby.storage.pageSize": str(32 << 10),
    "derby.storage.pageCacheSize": str(4 << 10),
    "derby.storage.logBufferSize": str(4 << 20),
    "derby.storage.logSwitchInterval": str(32 << 20),
    "derby.storage.checkpointInterval": str(128 << 20),
}

_embedded_db_dirs: weakref.WeakKeyDictionary[SparkSession, str] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings.

    Attributes:
        url: The JDBC URL, for MySQL, MariaDB or Derby.
        properties: JDBC properties such as `user` and `password`.
        connections: Maximum number of concurrent connections per read or write.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def table(self, name: str) -> DatabaseLocation:
        """Return the location of a table in this database. Jobs accept it in place of a path."""
        return DatabaseLocation(self, name)

    def new_table(self, prefix: str) -> DatabaseLocation:
        """Return a table location with a unique name that starts with `prefix`."""
        return self.table(f"{prefix}_{uuid.uuid4().hex[:16]}")

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a driver-side JDBC connection for SQL statements, not for transferring rows."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run statements in a single transaction, rolling back if any of them fails."""
        with self.connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def numbers(self, spark: SparkSession, query: str) -> list[int | None]:
        """Run a single-row query and return its values as integers, or None for NULL."""
        with self.connect(spark) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            values = [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]
            return [None if value is None else int(value) for value in values]

    def has_table(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table with exactly this name exists."""
        with self.connect(spark) as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), None, name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
            return False


@dataclass(frozen=True)
class DatabaseLocation:
    """A reference to a table in a database."""

    database: DatabaseConfig
    name: str


def get_embedded_database(spark: SparkSession) -> DatabaseConfig:
    """Return the Spark session's embedded Derby database, stored in a work directory.

    It runs inside the Spark process and no other process can open it, so it only works in local
    mode. It is created on first use and recreated if its work directory has expired.
    """
    fs = HadoopFileSystem(spark)
    db_dir = _embedded_db_dirs.get(spark)
    if db_dir is None or not fs.exists(db_dir):
        db_dir = fs.qualified(create_work_folder(spark, "database"))
        if not is_local(spark) or not db_dir.startswith("file:"):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        log_path = f"{db_dir}/derby.log"
        fs.write_text(log_path, "")
        settings = _DERBY_SETTINGS | {
            "derby.stream.error.file": log_path.removeprefix("file:")
        }
        for name, value in settings.items():
            spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
        _embedded_db_dirs[spark] = db_dir
    return DatabaseConfig(
        f"jdbc:derby:{db_dir.removeprefix('file:')}/data;create=true", connections=2
    )


def get_env_credentials() -> dict[str, str]:
    """Return JDBC credentials from BARWRIGHT_DB_USER and BARWRIGHT_DB_PASSWORD, where set."""
    values = {
        name: os.environ.get(f"BARWRIGHT_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return {name: value for name, value in values.items() if value}


def get_configured_database(spark: SparkSession) -> DatabaseConfig:
    """Return the database in the Spark config with env credentials, or else the embedded one."""
    url = spark.conf.get(URL_SETTING, None)
    return (
        DatabaseConfig(url, get_env_credentials())
        if url
        else get_embedded_database(spark)
    )


class DatabaseTable:
    """A database table keyed by symbol and open time, created on the first upsert.

    Args:
        spark: The Spark session used for reads and writes.
        location: The database and table name.
        schema: The Spark schema: `symbol`, followed by bigint and double columns.
        utc_offset: If given, `open_time` is stored as wall-clock time at this UTC offset, in
            milliseconds. It is sent over JDBC as a string so the JVM time zone cannot shift it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: DatabaseLocation,
        schema: StructType,
        utc_offset: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.name = location.name
        self._database = location.database
        self._dialect: Dialect = get_dialect(location.database.url)
        self._utc_offset = utc_offset

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._database.has_table(self.spark, self.name)

    def read(self, since: int | None = None) -> DataFrame:
        """Read rows at or after `since`, in parallel JDBC partitions of roughly equal size."""
        if not self.exists():
            return schemas.create_empty_df(self.spark, self.schema)
        quote = self._dialect.quote
        time_col = quote("open_time")
        other_cols = ", ".join(
            quote(name) for name in self.schema.names if name != "open_time"
        )
        source = quote(self.name)
        split_expr = (
            f"(YEAR({time_col}) * 12 + MONTH({time_col})) * 31 + DAY({time_col})"
        )
        if not self._wall_time:
            split_expr = f"{time_col} - MOD({time_col}, {HOUR})"
            source += "" if since is None else f" WHERE {time_col} >= {int(since)}"
        if not (partition_bounds := self._equal_shares(split_expr, source)):
            return schemas.create_empty_df(self.spark, self.schema)
        if self._wall_time:
            predicates = [
                f"split_key BETWEEN {low} AND {high}" for low, high in partition_bounds
            ]
        else:
            # Filter directly on open_time so the database can use its primary key index.
            boundaries = [-(2**63), *(low for low, _ in partition_bounds[1:]), 2**63]
            predicates = [
                f"{time_col} BETWEEN {a} AND {b - 1}"
                for a, b in itertools.pairwise(boundaries)
            ]
        query = f"SELECT {self._as_read(time_col)} {time_col}, {split_expr} split_key, {other_cols} FROM {source}"
        properties = {"fetchsize": str(_BATCH_SIZE), **self._database.properties}
        raw_df = self.spark.read.jdbc(
            self._database.url,
            f"({query}) source_rows",
            predicates=predicates,
            properties=properties,
        )
        df = schemas.conform_to_schema(self._decoded(raw_df, "open_time"), self.schema)
        return df if since is None else df.filter(F.col("open_time") >= since)

    def read_since(self, start_times: DataFrame) -> DataFrame:
        """Read rows for each (symbol, since) in `start_times`, from that symbol's `since` on."""
        return filter_rows_since(
            self.read(start_times.agg(F.min("since")).first()[0]), start_times
        )

    def extents(self) -> DataFrame:
        """Return each symbol's min and max open time and row count, aggregated in the database."""
        extents_schema = schemas.build_schema(
            symbol=schemas.STRING,
            min_ts=schemas.LONG,
            max_ts=schemas.LONG,
            total_rows=schemas.LONG,
        )
        if not self.exists():
            return schemas.create_empty_df(self.spark, extents_schema)
        quote = self._dialect.quote
        time_col = quote("open_time")
        query = (
            f"SELECT {quote('symbol')}, {self._as_read(f'MIN({time_col})')} {quote('min_ts')},"
            f" {self._as_read(f'MAX({time_col})')} {quote('max_ts')}, COUNT(*) {quote('total_rows')}"
            f" FROM {quote(self.name)} GROUP BY {self._dialect.listed(self._dialect.symbol_key)}"
        )
        extents = self._decoded(self._reader(query).load(), "min_ts", "max_ts")
        return schemas.conform_to_schema(extents, extents_schema)

    def upsert(self, df: DataFrame) -> bool:
        """Atomically insert rows with new keys and replace rows with existing keys.

        `df` must have one complete row per key; NaN is stored as null. Executors write it to a
        staging table, which is merged in a single transaction and dropped even on failure.
        Duplicates staged by task retries are merged only once. Returns False without modifying
        the database if `df` is empty.
        """
        with scratch_folder(self.spark, "load") as scratch_dir:
            encoded_df = materialize(self._encoded(df), f"{scratch_dir}/rows")
            if not (row_count := encoded_df.count()):
                return False
            staging_table = f"{self.name}_staging"
            try:
                has_duplicates = self._stage(encoded_df, staging_table) > row_count
                load = StagedLoad(
                    self.name,
                    staging_table,
                    encoded_df.columns,
                    self._wall_time,
                    has_duplicates,
                )
                self._database.execute(self.spark, self._dialect.merge(load))
            finally:
                self._drop(staging_table)
        return True

    def recover(self) -> None:
        """No-op: the database automatically rolls back an interrupted merge."""

    @property
    def _wall_time(self) -> bool:
        return self._utc_offset is not None

    def _equal_shares(self, split_expr: str, source: str) -> list[tuple[int, int]]:
        """Return inclusive hour or day bounds per JDBC partition, balanced by row count."""
        subquery = f"(SELECT {split_expr} split_key FROM {source}) keyed"
        query = (
            f"SELECT split_key, COUNT(*) row_count FROM {subquery} GROUP BY split_key"
        )
        counts = sorted(self._reader(query).load().collect())
        total = sum(count for _, count in counts)
        running_total = 0
        partitions = {}
        for key, count in counts:
            partitions.setdefault(
                running_total * self._database.connections // total, []
            ).append(int(key))
            running_total += count
        return [(keys[0], keys[-1]) for keys in partitions.values()]

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Recreate the staging table from `df` and return the staged row count."""
        self._drop(staging_table)
        statements = [self._dialect.create_staging(staging_table, df.schema)]
        if not self.exists():
            statements.append(
                self._dialect.create_table(self.name, df.schema, self._wall_time)
            )
        self._database.execute(self.spark, statements)
        table = self._dialect.quote(staging_table)
        partitioned_df = df.repartition(self._database.connections, *schemas.BAR_KEY)
        sorted_df = partitioned_df.sortWithinPartitions(*self._dialect.key)
        writer = sorted_df.write.option("batchsize", _BATCH_SIZE)
        writer.jdbc(
            self._database.url, table, "append", dict(self._database.properties)
        )
        return self._database.numbers(self.spark, f"SELECT COUNT(*) FROM {table}")[0]

    def _drop(self, staging_table: str) -> None:
        if self._database.has_table(self.spark, staging_table):
            self._database.execute(
                self.spark, [f"DROP TABLE {self._dialect.quote(staging_table)}"]
            )

    def _reader(self, query: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self._database.url,
            dbtable=f"({query}) source_rows",
            fetchsize=_BATCH_SIZE,
            **self._database.properties,
        )

    def _as_read(self, time_expr: str) -> str:
        return f"CAST({time_expr} AS CHAR(29))" if self._wall_time else time_expr

    def _encoded(self, df: DataFrame) -> DataFrame:
        encoded_df = schemas.conform_to_schema(
            replace_nan_with_null(df.select(*self.schema.names)), self.schema
        )
        if self._wall_time:
            wall_time_str = clock.wall_time("open_time", self._utc_offset).cast(
                "string"
            )
            encoded_df = encoded_df.withColumn("open_time", wall_time_str)
        return encoded_df.withColumns(self._dialect.key_helpers())

    def _decoded(self, df: DataFrame, *time_cols: str) -> DataFrame:
        if not self._wall_time:
            return df
        wall_times = {name: F.trim(name).cast("timestamp_ntz") for name in time_cols}
        return df.withColumns(
            {
                name: clock.from_wall_time(col, self._utc_offset)
                for name, col in wall_times.items()
            }
        )
