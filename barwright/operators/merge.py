"""Upserts from a source into a target. Both sides must have one row per non-null key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.bars import deduplicate_by_version


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`, inserting new keys and updating the columns it provides.

    A null in the source overwrites the target value. A source with all target columns needs
    only an anti join, which avoids shuffling the target when the source is small.
    """
    if set(source.columns) == set(target.columns):
        return target.join(source, list(keys), "left_anti").unionByName(source)
    return upsert_with_origin(target, source, keys).drop("origin")


def upsert_with_origin(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like `upsert_rows` and add an `origin` column: "target", "source" or "both"."""
    unknown_columns = sorted(set(source.columns) - set(target.columns))
    if unknown_columns:
        raise ValueError(
            f"the source has columns that the target lacks: {unknown_columns}"
        )
    update_columns = [name for name in source.columns if name not in keys]
    joined = target.withColumn("in_target", F.lit(True)).join(
        source.select(*keys, F.struct(*update_columns).alias("supplied")),
        list(keys),
        "full",
    )
    in_source = F.col("supplied").isNotNull()
    merged_columns = {
        name: F.when(in_source, F.col("supplied")[name]).otherwise(F.col(name))
        for name in update_columns
    }
    origin = (
        F.when(~in_source, "target")
        .when(F.col("in_target"), "both")
        .otherwise("source")
    )
    return joined.withColumns(merged_columns).select(
        *target.columns, origin.alias("origin")
    )


def find_changed_rows(
    target: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the source rows with no target match on `columns`, using null-safe equality."""
    target_values = target.select(F.struct(*columns).alias("stored"))
    return source.join(
        target_values, F.struct(*columns) == F.col("stored"), "left_anti"
    )


def upsert_by_version(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Upsert whole rows, keeping the row with the highest `version` for each key.

    The upsert is idempotent and independent of load order. Columns missing from the source
    are null in its rows.
    """
    source = source.select(*(name for name in source.columns if name in target.columns))
    combined = target.withColumn("in_source", F.lit(False)).unionByName(
        source.withColumn("in_source", F.lit(True)), allowMissingColumns=True
    )
    can_match = F.col("in_source") | F.expr(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    )
    version_window = Window.partitionBy(*keys, "can_match").orderBy(F.desc("ranked_by"))
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = (F.row_number().over(version_window) == 1) | ~F.max("in_source").over(
        full_window
    )
    return (
        combined.withColumns({"can_match": can_match, "ranked_by": version})
        .withColumn("stays", should_keep)
        .filter("stays")
        .select(*keys, *(name for name in target.columns if name not in keys))
    )
