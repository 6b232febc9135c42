"""Isolate rows with skewed keys, which are too frequent to collect into a single group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import unique_column_name
from barwright.workspace import materialize


def split_skewed_keys(
    df: DataFrame, key: Column, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (unskewed, skewed) rows, where a skewed key has more than `max_rows` rows.

    The second result is None if no key is skewed. Counting reads and shuffles only the key, which
    must not be null. The skewed keys are materialized, so adaptive query execution can broadcast
    them based on their size or split the skewed join partitions.
    """
    key_col = unique_column_name(df, "crowd")
    counts_df = df.groupBy(key.alias(key_col)).count()
    skewed_keys_df = materialize(
        counts_df.filter(F.col("count") > max_rows).select(key_col).hint("rebalance")
    )
    if skewed_keys_df.isEmpty():
        return df, None
    join_cond = key == F.col(key_col)
    return df.join(skewed_keys_df, join_cond, "left_anti"), df.join(
        skewed_keys_df, join_cond, "left_semi"
    )
