"""JSON Lines response documents, one per symbol. Missing statistics are written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barwright.files import HadoopFileSystem
from barwright.functions import clock
from barwright.schemas import LONG, STRING, build_schema, session_numeric_fields
from barwright.settings import DEFAULT_RULES, SessionRules


def build_history_documents(
    sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build (symbol, status, count, data) from `get_recent_sessions`, latest record first.

    `get_recent_sessions` returns at most 365 sessions per symbol, which bounds the document size.
    """
    local_open_time = clock.local_text("open_time", rules).alias("open_time")
    record = F.struct(local_open_time, *session_numeric_fields(rules)).alias("record")
    records = F.sort_array(F.collect_list(F.struct("recency", record)))["record"]
    return sessions.groupBy("symbol").agg(
        F.lit("ok").alias("status"), F.count("*").alias("count"), records.alias("data")
    )


def build_live_documents(
    sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build (symbol, status, data) from `get_live_sessions`."""
    local_open_time = clock.local_iso("open_time", rules).alias("open_time")
    record = F.struct(local_open_time, *session_numeric_fields(rules))
    return sessions.select("symbol", F.lit("ok").alias("status"), record.alias("data"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON, refusing to overwrite anything other than a previous export."""
    HadoopFileSystem(documents.sparkSession).check_replaceable(path, r"part-.*\.json.*")
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_history_documents(
    spark: SparkSession, path: str, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Read history documents from a directory, failing on malformed records."""
    schema = build_schema(
        symbol=STRING, status=STRING, count=LONG, data=ArrayType(_record_schema(rules))
    )
    return spark.read.json(path, schema, mode="FAILFAST")


def read_live_documents(
    spark: SparkSession, path: str, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Read live documents from a directory, failing on malformed records."""
    schema = build_schema(symbol=STRING, status=STRING, data=_record_schema(rules))
    return spark.read.json(path, schema, mode="FAILFAST")


def _record_schema(rules: SessionRules) -> StructType:
    return build_schema(open_time=STRING, **session_numeric_fields(rules))
