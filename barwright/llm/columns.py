"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.llm.buffers import to_flat_bytes, iter_row_slices

TextFunction = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_RANDOM_BITS = 53


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    Spark's default lets a batch of documents grow to tens of megabytes, and the JVM and the
    Python worker each hold several copies of it outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def to_valid_utf8(col_name: str) -> Column:
    """Cast a column to valid UTF-8, replacing null with "" and invalid sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _RANDOM_BITS)
        / 2.0**_RANDOM_BITS
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_text_results(
    df: DataFrame, text_col: str, func: TextFunction, result_ddl: str
) -> DataFrame:
    """Append the columns in `result_ddl`, computed by applying `func` to arrays of whole texts.

    `func` receives a few megabytes at a time and returns one array per field. Only the text column
    is sent to Python. Existing columns with a result column's name are overwritten.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(result_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def to_struct(arrays: Sequence[np.ndarray | pa.Array]) -> pa.StructArray:
        typed_arrays = [
            pa.array(a).cast(field.type)
            for a, field in zip(arrays, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def results_udf(texts: pa.Array) -> pa.Array:
        _, offsets = to_flat_bytes(texts)
        return pa.concat_arrays(
            [to_struct(func(texts[rows])) for rows in iter_row_slices(offsets)]
        )

    # With a plain projection, filter pushdown would evaluate the UDF a second time.
    return df.drop(*schema.names).select(
        "*", F.inline(F.array(results_udf(to_valid_utf8(text_col))))
    )


def filter_by_text(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows, unchanged, whose full text satisfies a vectorized `predicate`."""
    flag_col = unique_column_name(df, "passes")
    flagged_df = with_text_results(
        df, text_col, lambda texts: [predicate(texts)], f"{flag_col} boolean"
    )
    return flagged_df.where(flag_col).drop(flag_col)
