"""Resample a corpus to target token shares using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of levels such as source, language and
topic. Raking rescales the cells' sampling rates to match each margin in turn until they converge.
Each document is then sampled at its cell's rate. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.columns import (
    deterministic_uniform,
    unique_column_name,
    to_valid_utf8,
)
from barwright.workspace import IterationCheckpointer

_log = logging.getLogger(__name__)

_MAX_ITERATIONS = 500
_MAX_BROADCAST_BYTES = 64 << 20
_CELL_OVERHEAD_BYTES = 64
_GAP_WARNING_THRESHOLD = 0.01


@dataclass(frozen=True)
class Tempered:
    """Weights proportional to `tokens ** exponent`: 1 keeps the corpus shares, 0 is uniform."""

    exponent: float

    def weight(self, level: Column, token_count: Column) -> Column:
        return F.pow(token_count, self.exponent)


@dataclass(frozen=True)
class FixedWeights:
    """Explicit weights per level, with None as the key for null.

    Unlisted levels get zero weight, and listed levels that are absent from the data are ignored.
    """

    weights: Mapping[str | None, float]

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights.values()) < 0:
            raise ValueError("shares need at least one weight, and none below zero")

    def weight(self, level: Column, token_count: Column) -> Column:
        cases = (
            F.when(level.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Target margins per column, highest priority first, and the fraction of tokens to sample.

    A document is sampled at most `max_copies` times, so by default its rate is a probability.
    Raking stops when an iteration reallocates less than `tolerance` of the sampled tokens. Up to
    `task_cells` cells are raked in a single task without a shuffle. Larger tables use aggregations
    and joins, which produce the same rates.
    """

    targets: Mapping[str, Tempered | FixedWeights]
    budget: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-3
    seed: int = 0
    task_cells: int = 100_000


def count_words(text_col: str = "text") -> Column:
    """Count words split on ASCII whitespace, as a proxy for token count. Null text counts as 0."""
    return F.regexp_count(to_valid_utf8(text_col), F.lit(r"\S+")).cast("long")


def minhash_topic(text_col: str = "text", num_topics: int = 8) -> Column:
    """Bucket the MinHash of a text's long words, as a proxy for a topic label.

    Two texts share a MinHash with probability equal to the Jaccard similarity of their
    vocabularies. The topic is null if the text has no word of at least six letters.
    """
    words = F.regexp_extract_all(to_valid_utf8(text_col), F.lit(r"\p{L}{6,}"), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(F.lower(word)))),
        num_topics,
    )


def calibrate_sampling_rates(
    docs: DataFrame, mixture: Mixture, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per cell with its levels as strings, `cell_tokens` and calibrated `rate`.

    Null is treated as a regular level, and null or negative token counts are treated as zero. If
    empty cells or `max_copies` make the targets infeasible, the rates converge to a compromise
    that favours the first margin, and the gap is logged. Raises ArithmeticError if they do not
    converge. Empty input yields an empty result.
    """
    key_cols = [f"key_{i}" for i in range(len(mixture.targets))]
    # Wrap each level in a struct so that joins on it are null-safe.
    levels = (
        F.struct(F.col(name).cast("string").alias("level")) for name in mixture.targets
    )
    cell_totals_df = docs.groupBy(
        *(level.alias(key_col) for level, key_col in zip(levels, key_cols))
    ).agg(F.sum(F.greatest(F.col(tokens_col), F.lit(0))).cast("double").alias("tokens"))
    scale = F.lit(float(mixture.budget))
    for key_col, target in zip(key_cols, mixture.targets.values()):
        scale *= F.signum(target.weight(F.col(key_col)["level"], F.lit(1.0)))
    checkpointer = IterationCheckpointer(docs.sparkSession)
    cells_df = checkpointer.advance(cell_totals_df.withColumn("scale", scale))
    num_cells, total_tokens = cells_df.agg(F.count("*"), F.sum("tokens")).first()
    solver = _RakingSolver(
        mixture,
        key_cols,
        mixture.budget * (total_tokens or 0.0),
        num_cells <= mixture.task_cells,
    )
    if solver.wanted:
        cells_df = solver.settled(
            checkpointer.advance(solver.with_goals(cells_df)), checkpointer
        )
        solver.report_gaps(cells_df)
    output_levels = (
        F.col(key_col)["level"].alias(name)
        for key_col, name in zip(key_cols, mixture.targets)
    )
    return cells_df.select(
        *output_levels, F.col("tokens").alias("cell_tokens"), solver.rate.alias("rate")
    )


def with_copy_counts(
    docs: DataFrame,
    mixture: Mixture,
    key_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add each row's calibrated `rate` and `n_copies`, a random count with that expected value.

    The random value depends only on the key and the seed, so it is stable across retries and
    reruns, and is shared by rows with equal or null keys. See `calibrate_sampling_rates` for null
    handling. Existing `rate` and `n_copies` columns are replaced. Documents are shuffled only if
    the measured size of the cell table exceeds the broadcast limit.
    """
    levels = [F.col(name).cast("string").alias(name) for name in mixture.targets]
    cell_col = unique_column_name(docs, "cell")
    rates_df = calibrate_sampling_rates(docs, mixture, tokens_col).select(
        F.struct(*levels).alias(cell_col), "rate"
    )
    size_bytes = rates_df.agg(
        F.sum(F.octet_length(F.to_json(cell_col)) + _CELL_OVERHEAD_BYTES)
    ).first()[0]
    if (size_bytes or 0) <= _MAX_BROADCAST_BYTES:
        rates_df = F.broadcast(rates_df)
    joined_df = docs.drop("rate", "n_copies").join(
        rates_df, F.struct(*levels) == F.col(cell_col), "left"
    )
    copy_count = F.floor(
        F.col("rate") + deterministic_uniform(mixture.seed, key_col)
    ).cast("int")
    return joined_df.drop(cell_col).withColumn("n_copies", copy_count)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    key_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Return each row unchanged, repeated `n_copies` times as computed by `with_copy_counts`."""
    row_col = unique_column_name(docs, "row")
    packed_df = docs.select(
        *dict.fromkeys([key_col, tokens_col, *mixture.targets]),
        F.struct("*").alias(row_col),
    )
    copy_counts_df = with_copy_counts(packed_df, mixture, key_col, tokens_col)
    return copy_counts_df.select(F.inline(F.array_repeat(row_col, F.col("n_copies"))))


@dataclass(frozen=True)
class _RakingSolver:
    """Fits sampling rates to the token budget `wanted`, on a cell table with level columns `keys`."""

    mixture: Mixture
    keys: list[str]
    wanted: float
    fits_one_task: bool

    @property
    def rate(self) -> Column:
        return F.least("scale", F.lit(float(self.mixture.max_copies)))

    def with_goals(self, cells_df: DataFrame) -> DataFrame:
        """Add one column per margin with the target token count for the cell's level."""
        result_df = cells_df = self._placed(cells_df)
        for key_col, target in zip(self.keys, self.mixture.targets.values()):
            margin = F.col("margin")
            weight = F.when(margin > 0, target.weight(F.col(key_col)["level"], margin))
            margins_df = cells_df.groupBy(key_col).agg(F.sum("tokens").alias("margin"))
            target_tokens = (
                weight / (margins_df.agg(F.sum(weight)).first()[0] or 1.0) * self.wanted
            )
            result_df = self._with_margin(result_df, key_col, F.col("tokens"))
            result_df = result_df.withColumn(f"{key_col}_goal", target_tokens).drop(
                "margin"
            )
        return result_df

    def settled(
        self, cells_df: DataFrame, checkpointer: IterationCheckpointer
    ) -> DataFrame:
        token_delta = F.sum(F.abs(self.rate - F.col("earlier")) * F.col("tokens"))
        for _ in range(_MAX_ITERATIONS):
            cells_df = self._placed(cells_df).withColumn("earlier", self.rate)
            for key_col in reversed(self.keys):
                cells_df = self._with_margin(
                    cells_df, key_col, self.rate * F.col("tokens")
                )
                scale = F.expr(
                    f"scale * coalesce(try_divide({key_col}_goal, margin), 1)"
                )
                cells_df = cells_df.withColumn("scale", scale).drop("margin")
            cells_df = checkpointer.advance(cells_df)
            if (
                self._placed(cells_df).agg(token_delta).first()[0]
                <= self.mixture.tolerance * self.wanted
            ):
                return cells_df
        raise ArithmeticError(f"raking did not settle in {_MAX_ITERATIONS} sweeps")

    def report_gaps(self, cells_df: DataFrame) -> None:
        for key_col, name in zip(self.keys, self.mixture.targets):
            gap = F.abs(
                F.max(f"{key_col}_goal") - F.sum(self.rate * F.col("tokens"))
            ).alias("gap")
            gaps_df = self._placed(cells_df).groupBy(key_col).agg(gap)
            if (
                relative_gap := gaps_df.agg(F.sum("gap")).first()[0] / self.wanted
            ) > _GAP_WARNING_THRESHOLD:
                _log.warning(
                    "the mixture misses its %s targets by %.1f%%",
                    name,
                    100 * relative_gap,
                )

    def _placed(self, cells_df: DataFrame) -> DataFrame:
        return cells_df.coalesce(1) if self.fits_one_task else cells_df

    def _with_margin(
        self, cells_df: DataFrame, key_col: str, value: Column
    ) -> DataFrame:
        """Add `margin`, the sum of `value` over all cells with the same level."""
        if self.fits_one_task:
            return cells_df.withColumn(
                "margin", F.sum(value).over(Window.partitionBy(key_col))
            )
        return cells_df.join(
            cells_df.groupBy(key_col).agg(F.sum(value).alias("margin")), key_col
        )
