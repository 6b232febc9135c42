"""A GARCH(1,1) model of each symbol's hourly log returns, with variance targeting.

Parameters are estimated by a coarse grid search followed by a pattern search with a shrinking
step size. A typical series is fitted within a single task. A very long one is split into chunks,
and each step of the same search becomes two Spark passes. The variance recursion is affine, so
the first pass computes each chunk's affine map; composing these gives every chunk its exact
initial variance. The second pass sums the chunks' losses.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.bars import filter_valid_ohlc
from barwright.operators.ordered import add_row_number
from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.series import collect_series
from barwright.schemas import BAR_KEY, DOUBLE, LONG, STRING, build_schema
from barwright.workspace import IterationCheckpointer, materialize, scratch_folder

BARS_PER_CHUNK = 200_000
MAX_PERSISTENCE = 0.999 - 1e-9

# Grid for the first search step: values of alpha, and of the persistence alpha + beta.
_PARAM_GRID = ((0.02, 0.05, 0.1, 0.2), (0.5, 0.8, 0.9, 0.95, 0.99))
_SEARCH_STEPS = 8

# The ratio is more precise for small returns, but can overflow or underflow for extreme ones.
_LOG_RETURN_SQL = """IF(close_price / open_price BETWEEN 1e-300 AND 1e300,
    ln(close_price / open_price), ln(close_price) - ln(open_price))"""

_FIT_SCHEMA = build_schema(
    symbol=STRING,
    bars=LONG,
    mean_square=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    loss=DOUBLE,
    next_variance=DOUBLE,
)


def fit_garch(
    bars: DataFrame, min_bars: int = 500, piece_bars: int = BARS_PER_CHUNK
) -> DataFrame:
    """Fit GARCH(1,1) to each symbol with at least `min_bars` valid bars and a nonzero return.

    With r the log return of a bar and v the mean of r^2, the variance h starts at v and is
    updated to v(1 - alpha - beta) + alpha r^2 + beta h. `loss` is the mean of ln h + r^2/h, and
    `next_variance` is h after the last bar.
    """
    returns = filter_valid_ohlc(bars).selectExpr(
        *BAR_KEY, f"pow({_LOG_RETURN_SQL}, 2) AS square"
    )
    symbol_stats = materialize(
        returns.groupBy("symbol")
        .agg(F.count("*").alias("bars"), F.avg("square").alias("mean_square"))
        .where((F.col("bars") >= min_bars) & (F.col("mean_square") > 0))
    )
    small_symbols, large_symbols = (
        symbol_stats.where(f"bars {op} {piece_bars}") for op in ("<=", ">")
    )
    series = collect_series(
        returns.join(small_symbols, "symbol", "left_semi"), "open_time", "square"
    )
    fits = series.select("symbol", "square").mapInPandas(_fit_whole_series, _FIT_SCHEMA)
    if large_symbols.isEmpty():
        return fits
    large_symbol_returns = returns.join(large_symbols, "symbol", "left_semi")
    return fits.unionByName(
        _fit_in_chunks(large_symbol_returns, large_symbols, piece_bars)
    )


def _fit_whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def fit_symbol(symbol: str, squared_returns: np.ndarray) -> tuple:
        mean_square = squared_returns.mean()
        alpha = 0.0
        beta = 0.0
        for step in range(_SEARCH_STEPS):
            alphas, betas = _generate_candidate_params(step, alpha, beta)
            losses, next_variances = _evaluate_candidates(
                squared_returns, mean_square, mean_square, alphas, betas
            )
            best_idx = losses.argmin()
            alpha, beta = alphas[best_idx], betas[best_idx]
        loss = losses[best_idx] / len(squared_returns)
        return (
            symbol,
            len(squared_returns),
            mean_square,
            alpha,
            beta,
            loss,
            next_variances[best_idx],
        )

    for batch in batches:
        yield pd.DataFrame(
            map(fit_symbol, batch["symbol"], batch["square"]), columns=_FIT_SCHEMA.names
        )


def _fit_in_chunks(
    returns: DataFrame, symbol_stats: DataFrame, piece_bars: int
) -> DataFrame:
    spark = returns.sparkSession
    chunk_key = ["symbol", "piece"]
    numbered = add_row_number(returns, ["symbol"], ["open_time"], "bar_no")
    numbered = numbered.withColumn("piece", F.expr(f"(bar_no - 1) div {piece_bars}"))
    best_fits = symbol_stats.withColumns({"alpha": F.lit(0.0), "beta": F.lit(0.0)})
    checkpointer = IterationCheckpointer(spark)
    with scratch_folder(spark, "pieces") as scratch_dir:
        chunk_series = collect_series(numbered, "bar_no", "square", keys=chunk_key)
        chunks = materialize(chunk_series.drop("bar_no"), scratch_dir)
        for step in range(_SEARCH_STEPS):
            step_input = repartition_by_keys(
                chunks.join(best_fits, "symbol"), *chunk_key
            )
            losses = _compute_chunk_losses(
                step_input.join(
                    _compute_initial_variances(step_input, step), chunk_key
                ),
                step,
            )
            totals = losses.groupBy(*_FIT_SCHEMA.names[:5]).agg(
                F.sum("loss").alias("loss"),
                F.max_by("next_variance", "piece").alias("next_variance"),
            )
            min_loss_fit = F.min_by(
                F.struct(*_FIT_SCHEMA.names), F.struct("loss", "alpha", "beta")
            )
            best_fits = checkpointer.advance(
                totals.groupBy("symbol").agg(min_loss_fit.alias("fit")).select("fit.*")
            )
    return best_fits


def _compute_initial_variances(chunks: DataFrame, step: int) -> DataFrame:
    """Compute the variance at each chunk's first bar for every candidate of a search step."""

    def compute_affine_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            alphas, betas = _generate_candidate_params(step, row.alpha, row.beta)
            offsets = _compute_conditional_variances(
                row.square, 0.0, row.mean_square, alphas, betas
            )[:, -1].copy()
            affine_map = (
                row.symbol,
                row.piece,
                row.mean_square,
                betas ** len(row.square),
                offsets,
            )
            yield pd.DataFrame(
                [affine_map], columns=["symbol", "piece", "v", "decays", "offsets"]
            )

    schema = "symbol string, piece long, v double, decays array<double>, offsets array<double>"
    window_spec = Window.partitionBy("symbol").orderBy("piece")
    affine_maps = F.collect_list(F.struct("decays", "offsets"))
    preceding_maps = affine_maps.over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    maps_df = chunks.mapInPandas(compute_affine_maps, schema).withColumn(
        "earlier", preceding_maps
    )
    return maps_df.selectExpr(
        "symbol",
        "piece",
        "aggregate(earlier, array_repeat(v, size(decays)),"
        " (h, e) -> transform(h, (one, k) -> one * e.decays[k] + e.offsets[k])) AS firsts",
    )


def _compute_chunk_losses(chunks: DataFrame, step: int) -> DataFrame:
    """Compute each chunk's contribution to the loss for every candidate of a search step."""

    def evaluate_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            alphas, betas = _generate_candidate_params(step, row.alpha, row.beta)
            losses, next_variances = _evaluate_candidates(
                row.square, row.firsts, row.mean_square, alphas, betas
            )
            partial_losses = losses / row.bars
            values = (
                row.symbol,
                row.bars,
                row.mean_square,
                alphas,
                betas,
                partial_losses,
                next_variances,
            )
            yield pd.DataFrame(dict(zip(_FIT_SCHEMA.names, values), piece=row.piece))

    return chunks.mapInPandas(evaluate_chunks, f"{_FIT_SCHEMA.toDDL()}, piece long")


def _generate_candidate_params(
    step: int, alpha: float, beta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate alphas and betas: the grid at step 0, then the best and its neighbours."""
    if step == 0:
        axes = _PARAM_GRID
    else:
        factors = np.exp(0.65 ** (step - 1) * np.array([0.0, -0.7, 0.7]))
        axes = alpha * factors, 1 - (1 - alpha - beta) * factors
    alphas, persistences = np.array(list(itertools.product(*axes))).T
    persistences = persistences.clip(0, MAX_PERSISTENCE)
    alphas = np.minimum(alphas, persistences)
    return alphas, persistences - alphas


def _evaluate_candidates(
    squared_returns: np.ndarray,
    initial_variance: np.ndarray | float,
    mean_square: float,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's total loss and its variance after the last bar."""
    variances = _compute_conditional_variances(
        squared_returns, initial_variance, mean_square, alphas, betas
    )
    bar_variances = variances[:, :-1]
    return (np.log(bar_variances) + squared_returns / bar_variances).sum(
        axis=1
    ), variances[:, -1]


def _compute_conditional_variances(
    squared_returns: np.ndarray,
    initial_variance: np.ndarray | float,
    mean_square: float,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> np.ndarray:
    variances = np.empty((len(alphas), len(squared_returns) + 1))
    variances[:, 0] = initial_variance
    variances[:, 1:] = (mean_square * (1 - alphas - betas))[:, None] + np.outer(
        alphas, squared_returns
    )
    # Prefix scan: doubling the stride unrolls h += beta * (previous h) in O(log n) vectorized steps.
    stride, decay = 1, betas[:, None]
    while stride <= len(squared_returns) and decay.any():
        variances[:, stride:] += decay * variances[:, :-stride]
        stride, decay = 2 * stride, decay**2
    return variances
