"""SQL dialects that generate DDL and upsert statements for each supported database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.schemas import DOUBLE, LONG, STRING


class StagedLoad(NamedTuple):
    """A staging table that is ready to be merged into its target table.

    Attributes:
        wall_time: Whether `open_time` is staged as a wall-clock time string.
        has_repeats: Whether task retries left duplicate rows in the staging table.
    """

    target: str
    staging: str
    columns: Sequence[str]
    wall_time: bool
    has_repeats: bool


class Dialect(ABC):
    """Base SQL dialect for tables keyed by symbol and open time, with exact symbol matching."""

    quote_mark: str
    text_type: str
    wall_time_type: str
    # The columns that uniquely identify a symbol, and the ordered primary key columns.
    symbol_key: tuple[str, ...]
    key: tuple[str, ...]

    def quote(self, name: str) -> str:
        """Return `name` as a quoted identifier."""
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, 2 * quote_char) + quote_char

    def listed(self, names: Iterable[str]) -> str:
        """Return a comma-separated list of quoted identifiers."""
        return ", ".join(map(self.quote, names))

    def key_helpers(self) -> dict[str, Column]:
        """Return any derived key columns needed for exact symbol matching."""
        return {}

    def create_staging(self, name: str, schema: StructType) -> str:
        """Return the CREATE TABLE statement for a staging table, which has no primary key."""
        return f"CREATE TABLE {self.quote(name)} ({self._columns(schema, wall_time=False)})"

    def create_table(self, name: str, schema: StructType, wall_time: bool) -> str:
        """Return the CREATE TABLE statement for a target table."""
        columns = self._columns(schema, wall_time)
        return f"CREATE TABLE {self.quote(name)} ({columns}, PRIMARY KEY ({self.listed(self.key)}))"

    @abstractmethod
    def merge(self, load: StagedLoad) -> list[str]:
        """Return the statements that upsert the staging table into the target table."""

    def _columns(self, schema: StructType, wall_time: bool) -> str:
        sql_types = {STRING: self.text_type, LONG: "BIGINT", DOUBLE: "DOUBLE"}
        column_types = {field.name: sql_types[field.dataType] for field in schema}
        if wall_time:
            column_types["open_time"] = self.wall_time_type
        for name in self.key:
            column_types[name] += " NOT NULL"
        return ", ".join(
            f"{self.quote(name)} {sql_type}" for name, sql_type in column_types.items()
        )


class MySql(Dialect):
    """MySQL 8 dialect. Symbols use a binary NO PAD collation, so trailing spaces matter."""

    quote_mark = "`"
    text_type = "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
    wall_time_type = "DATETIME"
    symbol_key = ("symbol",)
    # Rows are clustered by primary key, so reading from a start time is a single range scan.
    key = ("open_time", "symbol")

    def merge(self, load: StagedLoad) -> list[str]:
        table = self.quote(load.target)
        value_cols = (self.quote(name) for name in load.columns if name not in self.key)
        assignments = ", ".join(f"{table}.{col} = staged.{col}" for col in value_cols)
        column_list = self.listed(load.columns)
        return [
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {self.quote(load.staging)} staged"
            f" ON DUPLICATE KEY UPDATE {assignments}"
        ]


class MariaDb(MySql):
    """MariaDB dialect. Same as MySQL except for the name of the binary NO PAD collation."""

    text_type = "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_nopad_bin"


class Derby(Dialect):
    """Apache Derby dialect. Derby ignores trailing spaces, so the key includes symbol length."""

    quote_mark = '"'
    text_type = "VARCHAR(4000)"
    wall_time_type = "TIMESTAMP"
    symbol_key = ("symbol", "symbol_length")
    key = (*symbol_key, "open_time")

    def key_helpers(self) -> dict[str, Column]:
        return {"symbol_length": F.length("symbol").cast("long")}

    def merge(self, load: StagedLoad) -> list[str]:
        table = self.quote(load.target)
        staging_table = self.quote(load.staging)
        index = self.quote(f"{load.staging}_key")
        exprs = {name: f"staged.{self.quote(name)}" for name in load.columns}
        if load.wall_time:
            exprs["open_time"] = f"CAST({exprs['open_time']} AS TIMESTAMP)"
        join_condition = " AND ".join(
            f"{exprs[name]} = {table}.{self.quote(name)}" for name in self.key
        )
        select = "SELECT DISTINCT" if load.has_repeats else "SELECT"
        return [
            f"LOCK TABLE {table} IN EXCLUSIVE MODE",
            f"CREATE INDEX {index} ON {staging_table} ({self.listed(self.key)})",
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})",
            f"INSERT INTO {table} ({self.listed(load.columns)})"
            f" {select} {', '.join(exprs.values())} FROM {staging_table} staged",
        ]


_DIALECTS = {"jdbc:mysql:": MySql, "jdbc:mariadb:": MariaDb, "jdbc:derby:": Derby}


def get_dialect(url: str) -> Dialect:
    """Return the SQL dialect for a JDBC URL."""
    for prefix, dialect_cls in _DIALECTS.items():
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError(f"the JDBC URL must start with one of {', '.join(_DIALECTS)}")
