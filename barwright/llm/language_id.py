"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest known context. If it was never observed in that context, an escape is encoded
and the model backs off to the next shorter one, excluding the bytes already ruled out. Escapes use
method C from Moffat, "Implementing the PPM Data Compression Scheme" (1990). Counts are frozen
after training, and the predicted language is the one that encodes the full text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.buffers import ByteSpan, iter_byte_spans, to_flat_bytes
from barwright.llm.columns import (
    limit_arrow_batches,
    filter_by_text,
    to_valid_utf8,
    with_text_results,
)
from barwright.llm.sampling import SampleLimits, count_by_label

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimits(rows=20_000, text_bytes=16 << 20)

# An n-gram packs a byte and its context into one integer, with the latest byte in the lowest bits.
# Each symbol is its byte value plus one, reserving zero for padding before the start of a text.
_SYMBOL_BITS = 9
_MAX_ORDER = 6

_MODEL_SCHEMA = pa.schema(
    {"label": pa.string(), "gram": pa.int64(), "n": pa.int64(), "order": pa.int8()}
)


@dataclass(frozen=True)
class _ContextTreeLevel:
    """The contexts at one tree depth and the bytes observed after them, stored as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: (
        np.ndarray
    )  # Count excluded from the parent's total after an escape from the context.


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextTreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _truncate_context(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx = np.unique(
                level_ngrams >> _SYMBOL_BITS, return_inverse=True
            )
            parent_counts = np.zeros(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    parent.grams.searchsorted(
                        _truncate_context(level_ngrams, depth - 1)
                    )
                ]
            totals = np.bincount(context_idx, level_counts)
            escapes = np.bincount(context_idx)
            excluded = np.bincount(context_idx, parent_counts)
            self._levels.append(
                _ContextTreeLevel(
                    level_ngrams, level_counts, contexts, totals, escapes, excluded
                )
            )

    def longest_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-grams and their counts, which suffice to rebuild the tree."""
        return self._levels[-1].grams, self._levels[-1].counts.astype(np.int64)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            level_ngrams = _truncate_context(ngrams[pending], depth)
            context_idx, context_found = _search_sorted(
                level.contexts, level_ngrams >> _SYMBOL_BITS
            )
            ngram_idx, ngram_found = _search_sorted(level.grams, level_ngrams)
            weight = np.where(
                ngram_found, level.counts[ngram_idx], level.escapes[context_idx]
            )[context_found]
            coded_idx = pending[context_found]
            context_idx = context_idx[context_found]
            total_weight = (
                level.totals[context_idx]
                + level.escapes[context_idx]
                - excluded[coded_idx]
            )
            bits[coded_idx] += np.log2(total_weight / weight)
            excluded[coded_idx] = level.ruled_out[context_idx]
            pending = pending[~ngram_found]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language. A tree has at most `order + 1` leaves per training byte."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def from_counts(cls, ngram_counts: pa.Table, order: int) -> LanguageModel:
        """Build a model from a table with a count `n` per `label` and highest-order `gram`."""
        trees = {}
        for language in sorted(ngram_counts["label"].unique().to_pylist()):
            lang_counts = ngram_counts.filter(pc.equal(ngram_counts["label"], language))
            trees[language] = ContextTree(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(order, trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        ngram_counts = spark.read.parquet(path).toArrow()
        return cls.from_counts(ngram_counts, pc.max(ngram_counts["order"]).as_py() or 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new Parquet directory so later runs can score with the same model."""
        tables = [_MODEL_SCHEMA.empty_table()]
        for language, tree in self.trees.items():
            ngrams, counts = tree.longest_grams()
            labels, orders = (
                pa.repeat(value, len(ngrams)) for value in (language, self.order)
            )
            tables.append(
                pa.table([labels, ngrams, counts, orders], schema=_MODEL_SCHEMA)
            )
        spark.createDataFrame(pa.concat_tables(tables).combine_chunks()).write.parquet(
            path
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) per language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for span, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_idx = distinct.argsort()
            ngram_bits = np.empty(len(distinct))
            for column, tree in enumerate(self.trees.values()):
                ngram_bits[sort_idx] = tree.code_lengths(distinct[sort_idx])
                bits[span.rows, column] += np.add.reduceat(
                    ngram_bits[indices], span.cuts
                )
        return bits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's predicted language, posterior probability and code length in bits."""
        if not self.trees:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        uncompressed_bits = 8.0 * np.diff(to_flat_bytes(texts)[1])
        candidate_bits = np.column_stack([bits, uncompressed_bits])
        posterior = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
        )
        predictions = np.array(list(self.trees))[bits.argmin(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            np.where(has_letters, posterior, 0.0),
            pa.array(min_bits, mask=~has_letters),
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    sample: SampleLimits = TRAINING_SAMPLE,
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on a bounded sample of full labeled texts.

    Rows without a label or text are ignored, and duplicate texts count once. If no usable rows
    remain, the model has no languages. The sample limits also bound the model size.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    labeled_df = docs.select(
        F.col(label).cast("string").alias("label"), to_valid_utf8(text).alias("text")
    ).filter("label IS NOT NULL")
    label_counts = count_by_label(labeled_df)
    if not label_counts:
        return LanguageModel(order, {})
    sample_df = sample.within_bytes(
        sample.draw(labeled_df, "text", label_counts), len(label_counts)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for _, ngrams in _iter_ngrams(texts, order):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    labels = pa.repeat(language, len(counts))
                    yield pa.record_batch(
                        {"label": labels, "gram": distinct, "n": counts}
                    )

    limit_arrow_batches(docs.sparkSession)
    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "label string, gram long, n long"
    )
    ngram_counts = (
        partial_counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    return LanguageModel.from_counts(ngram_counts, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its posterior `score` under uniform priors, and the code length `code_bits`.

    The posterior includes uncompressed bytes as a baseline, so text that no language can compress,
    such as text in an unknown script, scores near 0.

    Each row is scored on its full text, without a shuffle. If the text is null or has no letters,
    or the model has no languages, the row gets `und`, a score of 0 and null `code_bits`. Ties go to
    the language that sorts first. Existing columns with these three names are overwritten.
    """
    result_schema = "lang_pred string, score double, code_bits double"
    return with_text_results(docs, text, model.predict, result_schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of `languages` with at least `min_score`.

    `languages` defaults to all languages in the model. Rows identified as `und` are always dropped.
    """
    allowed_languages = sorted(
        set(model.trees if languages is None else languages) - {UNDETERMINED}
    )

    def matches_language(texts: pa.Array) -> np.ndarray:
        predictions, scores, _ = model.predict(texts)
        return np.isin(predictions, allowed_languages) & (scores >= min_score)

    return filter_by_text(docs, text, matches_language)


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[ByteSpan, np.ndarray]]:
    """Yield each byte span of the texts with the n-gram ending at each of its bytes."""
    data, offsets = to_flat_bytes(texts)
    for span in iter_byte_spans(offsets):
        lookback = min(order, span.start)
        symbols = np.pad(
            data[span.start - lookback : span.stop] + np.int16(1), (order - lookback, 0)
        )
        ngrams = np.zeros(span.stop - span.start, np.int64)
        for shift in range(order + 1):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[shift : shift + len(ngrams)]
        for depth in range(order):
            prefix_idx = offsets[span.rows] + depth - span.start
            prefix_idx = prefix_idx[(prefix_idx >= 0) & (prefix_idx < len(ngrams))]
            ngrams[prefix_idx] = _truncate_context(ngrams[prefix_idx], depth)
        yield span, ngrams


def _truncate_context(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each n-gram to `depth` symbols of context."""
    return ngrams & (1 << _SYMBOL_BITS * (depth + 1)) - 1


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted `keys`, returning an index and a found flag for each value."""
    indices = keys.searchsorted(values).clip(max=len(keys) - 1)
    return indices, keys[indices] == values
