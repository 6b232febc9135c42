"""Bitmaps that identify rows of Parquet files by row index.

The bitmaps take just over one bit per row, so they can be broadcast when the row keys would be
too large, and joined to a scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.sources.layout import FILE_COLUMN, ROW_INDEX_COLUMN

# Each bitmask covers 64 rows, and each block holds up to 64 bitmasks.
_BIT_EXPR = f"int({ROW_INDEX_COLUMN} % 64)"
_SLOT_EXPR = f"tinyint({ROW_INDEX_COLUMN} DIV 64 % 64)"
_BLOCK_EXPR = f"{ROW_INDEX_COLUMN} DIV 4096"


def build_row_bitmaps(df: DataFrame) -> DataFrame:
    """Encode the row indexes in `df` as a `masks` map of bitmasks per file and `block`.

    A block is flagged `needed` if any of its rows is.
    """
    any_needed = F.max("needed").alias("needed")
    return (
        df.groupBy(
            FILE_COLUMN,
            F.expr(_BLOCK_EXPR).alias("block"),
            F.expr(_SLOT_EXPR).alias("slot"),
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, {_BIT_EXPR})) AS mask"), any_needed)
        .groupBy(FILE_COLUMN, "block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "mask"))).alias("masks"),
            any_needed,
        )
    )


def flag_marked_rows(scan_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Add an `is_marked` column indicating whether each row's bit is set in `bitmaps_df`."""
    is_marked = F.expr(
        f"bit_get(try_element_at(masks, {_SLOT_EXPR}), {_BIT_EXPR}) <=> 1"
    )
    joined_df = scan_df.withColumn("block", F.expr(_BLOCK_EXPR)).join(
        bitmaps_df, [FILE_COLUMN, "block"], "left"
    )
    return joined_df.select(*scan_df.columns, is_marked.alias("is_marked"))
