"""PCA factors: the daily patterns that explain most of the common variation in ranges.

The factors are the leading right singular vectors of the symbol-by-day matrix X. Neither X nor
X^T X is ever materialized: each pass multiplies a thin block of vectors by X^T X on the executors,
and the factors are extracted from the span of those blocks (a block Krylov method). The data
collected to the driver has one row per calendar day, regardless of the number of symbols.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.series import collect_series, sum_over_batches
from barwright.operators.sessions import compute_log_ranges
from barwright.schemas import DOUBLE, INT, LONG, create_empty_df, build_schema
from barwright.workspace import materialize, scratch_folder

_FACTORS_SCHEMA = build_schema(
    factor_no=INT, open_time=LONG, weight=DOUBLE, explained_share=DOUBLE
)

_BLOCK_VECTORS = 64
_MIN_EXPLAINED_SHARE = 1e-9

# At convergence, each factor's explained share is within this relative error of a true eigenvalue.
_TOLERANCE = 1e-4


def compute_pca_factors(
    sessions: DataFrame, num_factors: int = 3, min_sessions: int = 30
) -> DataFrame:
    """Compute each factor's daily weights and the share of total variance it explains.

    X holds each symbol's mean-centred log relative range, with zeros on days without a session.
    Factors with negligible explained variance are omitted.
    """
    spark = sessions.sparkSession
    symbol_window = Window.partitionBy("symbol")
    deviations = (
        repartition_by_keys(compute_log_ranges(sessions), "symbol")
        # Subtract the minimum first so that a constant series yields exact zeros.
        .withColumn(
            "shifted", F.col("log_range") - F.min("log_range").over(symbol_window)
        ).withColumn(
            "deviation", F.col("shifted") - F.avg("shifted").over(symbol_window)
        )
    )
    series = collect_series(deviations, "open_time", "deviation")
    series = series.where(F.size("open_time") >= min_sessions).drop("symbol")
    with scratch_folder(spark, "factors") as scratch_dir:
        series = materialize(series, f"{scratch_dir}/series")
        daily_squares = (
            series.select(F.inline(F.arrays_zip("open_time", "deviation")))
            .groupBy("open_time")
            .agg(F.expr("sum(deviation * deviation) AS squares"))
            .toArrow()
        )
        days = np.sort(daily_squares["open_time"].to_numpy())
        total_squares = daily_squares["squares"].to_numpy().sum()
        if total_squares == 0:
            return create_empty_df(spark, _FACTORS_SCHEMA)

        def multiply_gram(block: np.ndarray) -> np.ndarray:
            batch_product = functools.partial(_gram_product, days=days, block=block)
            return sum_over_batches(series, batch_product, block.shape) / total_squares

        explained_shares, weights = _top_eigenpairs(
            multiply_gram, len(days), num_factors
        )

    factors = {
        "factor_no": np.repeat(
            np.arange(1, len(explained_shares) + 1, dtype=np.int32), len(days)
        ),
        "open_time": np.tile(days, len(explained_shares)),
        "weight": (weights * np.where(weights.sum(axis=0) < 0, -1, 1)).T.ravel(),
        "explained_share": np.repeat(explained_shares, len(days)),
    }
    return spark.createDataFrame(pa.table(factors), _FACTORS_SCHEMA)


def _gram_product(
    batch: pd.DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply X^T X by `block`, using only the rows of X in one batch."""
    product = np.zeros_like(block)
    for times, deviations in batch.itertuples(index=False):
        day_indices = np.searchsorted(days, times)
        product[day_indices] += np.outer(deviations, deviations @ block[day_indices])
    return product


def _top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` eigenpairs of the operator `matmul`, dropping negligible eigenvalues."""
    basis = np.empty((dimension, 0))
    products = np.empty((dimension, 0))
    block = np.random.default_rng(0).standard_normal(
        (dimension, max(_BLOCK_VECTORS, k))
    )
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = matmul(new_vectors)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, block])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:k]
        coefficients = coefficients[:, ::-1][:, :k]
        eigenvectors = basis @ coefficients
        residuals = np.linalg.norm(
            products @ coefficients - eigenvectors * eigenvalues, axis=0
        )
        converged = residuals <= _TOLERANCE * np.maximum(
            eigenvalues, _MIN_EXPLAINED_SHARE
        )
        if converged.all() or basis.shape[1] == dimension:
            keep_mask = eigenvalues >= _MIN_EXPLAINED_SHARE
            return eigenvalues[keep_mask], eigenvectors[:, keep_mask]
