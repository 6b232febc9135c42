"""Near-duplicate text detection with SimHash and an exact similarity join on covering-code anchors.

Texts are read once, to compute their fingerprints. Fingerprints are deduplicated before they are
replicated, so a million copies of a text add no more to the search cost than a single copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barwright.llm.buffers import lengths_to_offsets, iter_row_slices
from barwright.llm.columns import unique_column_name, with_text_results
from barwright.llm.covering import CoveringCode, choose_code
from barwright.llm.linking import (
    UnionFind,
    compare_in_tiles,
    get_side_indices,
    with_component_ids,
)
from barwright.workspace import materialize

_HASH_SEED = 42
_PAIR_BATCH_SIZE = 1 << 20

# Matches a chunk of about 256 KiB, extended so that it does not end mid-word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and matching texts.

    `anchor_rows` limits the rows per side that a task compares at once. By default, `code` is
    chosen based on the number of fingerprints. Neither setting affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    anchor_rows: int = 1 << 20
    code: CoveringCode | None = None


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a UTF-8 text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. Repeated shingles count each time. A text shorter than
    `shingle_words` forms a single shingle, and a text with no words hashes to zero.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def group_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the key, `fingerprint` (a signed long) and `component_id` for each row of `docs`.

    Fingerprints match if their Hamming distance is at most `max_distance`, with no false negatives.
    `component_id` is the minimum key in the connected component. Null texts and texts with no words
    have fingerprint zero, which is matched like any other. Duplicate rows are preserved. Rows with
    a null key are matched as usual, and a component with only null keys has a null `component_id`.
    Other columns are ignored.
    """
    fingerprints = _with_fingerprints(
        docs.select(key_col, text_col), text_col, "fingerprint", config
    )
    fingerprints = materialize(fingerprints.select(key_col, "fingerprint"))
    deduplicated = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(key_col).alias("first_id")
    )
    nodes = materialize(deduplicated)
    components = with_component_ids(
        nodes, link_fingerprints(nodes.select("node"), config)
    )
    # AQE can split a skewed fingerprint's partition only if neither join side is itself a join.
    components = materialize(
        components.select(F.col("node").alias("fingerprint"), "component_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        key_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the minimum key in each `group_near_duplicates` group, unchanged.

    If several rows share that key and a fingerprint (e.g. duplicate rows), only one is kept. Rows
    with a null key are kept only if all keys in their group are null, again one per fingerprint.
    """
    groups = group_near_duplicates(docs, config, key_col, text_col)
    is_representative = F.col(key_col).eqNullSafe(F.col("component_id"))
    key_flags = materialize(
        groups.groupBy(key_col).agg(
            F.bool_or(is_representative).alias("leads"),
            ((F.count("*") == 1) & F.col(key_col).isNotNull()).alias("names_one_row"),
        )
    )
    retained_docs = _filter_by_keys(
        docs, key_flags, F.expr("leads AND names_one_row"), key_col
    )
    if key_flags.filter("leads AND NOT names_one_row").isEmpty():
        return retained_docs
    ambiguous_docs = docs.join(
        key_flags.filter("names_one_row"),
        docs[key_col] == key_flags[key_col],
        "left_anti",
    )
    return retained_docs.union(
        _deduplicate_by_fingerprint(
            ambiguous_docs, groups.filter(is_representative), config, key_col, text_col
        )
    )


def link_fingerprints(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `max_distance`.

    The `node` column holds distinct fingerprints. Each anchor compares the fingerprints for which
    it is the home anchor against all fingerprints replicated to it.
    """
    code = config.code or choose_code(
        nodes.count(), config.max_distance, config.anchor_rows
    )
    replicas = code.replicate(nodes, "node", config.max_distance).selectExpr(
        "anchor AS cell", "node", "is_home AS on_left", "true AS on_right"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        fingerprints = tile["node"].to_numpy()
        left, right = get_side_indices(tile)
        union_find = UnionFind(len(fingerprints))
        for left_idx, right_idx in _iter_close_pairs(
            fingerprints[left], fingerprints[right], config.max_distance
        ):
            union_find.join(left[left_idx], right[right_idx])
        roots = fingerprints[union_find.roots]
        return pa.table(
            {
                "node": fingerprints[roots != fingerprints],
                "root": roots[roots != fingerprints],
            }
        )

    return compare_in_tiles(
        replicas, compare_tile, "node long, root long", config.anchor_rows
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one chunk at a time to limit memory use on long texts."""
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        word_count += len(chunk_words)
        yield map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def _with_fingerprints(
    docs: DataFrame, text_col: str, output_col: str, config: SimHashConfig
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [fingerprint(text, config.shingle_words) for text in encoded], np.uint64
        )
        return [fingerprints.view(np.int64)]

    return with_text_results(docs, text_col, compute_fingerprints, f"{output_col} long")


def _iter_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance `max_distance`, in bounded batches.

    Such a pair must match on at least one of `max_distance + 1` disjoint bands, so candidates are
    found by sorting on each band. A pair may be yielded more than once.
    """
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    band_width = 64 // (max_distance + 1)
    for band in range(max_distance + 1 if len(left) else 0):
        mask = np.uint64((1 << band_width) - 1 << band * band_width)
        order = np.argsort(left & mask)
        left_bands = left[order] & mask
        right_bands = right & mask
        starts = left_bands.searchsorted(right_bands)
        counts = left_bands.searchsorted(right_bands, "right") - starts
        offsets = lengths_to_offsets(counts)
        for batch in iter_row_slices(offsets, _PAIR_BATCH_SIZE):
            right_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            left_idx = order[
                starts[right_idx]
                + np.arange(offsets[batch.start], offsets[batch.stop])
                - offsets[right_idx]
            ]
            is_match = (
                np.bitwise_count(left[left_idx] ^ right[right_idx]) <= max_distance
            )
            yield left_idx[is_match], right_idx[is_match]


def _filter_by_keys(
    docs: DataFrame, keys: DataFrame, condition: Column, key_col: str
) -> DataFrame:
    """Keep rows whose key meets `condition`, using a semi or anti join on the smaller key set.

    The key set is materialized so that Spark can broadcast it when it is small enough, which
    avoids shuffling the text.
    """
    keep_count, drop_count = keys.agg(
        F.count_if(condition), F.count_if(~condition)
    ).first()
    key_filter, join_type = (
        (condition, "left_semi")
        if keep_count <= drop_count
        else (~condition, "left_anti")
    )
    join_keys = materialize(keys.filter(key_filter).select(key_col).hint("rebalance"))
    return docs.filter(F.col(key_col).isNotNull()).join(
        join_keys, docs[key_col] == join_keys[key_col], join_type
    )


def _deduplicate_by_fingerprint(
    docs: DataFrame,
    representatives: DataFrame,
    config: SimHashConfig,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Keep one row per representative (key, fingerprint) among rows with a null or duplicate key."""
    fingerprint_col, representative_col, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("mark", "leader", "rank")
    )
    representatives = representatives.select(
        F.struct(key_col, F.col("fingerprint").alias(fingerprint_col)).alias(
            representative_col
        )
    )
    fingerprinted = _with_fingerprints(docs, text_col, fingerprint_col, config)
    matched = fingerprinted.join(
        representatives,
        F.struct(key_col, fingerprint_col) == F.col(representative_col),
        "left_semi",
    )
    window = Window.partitionBy(key_col, fingerprint_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = matched.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) == 1).drop(fingerprint_col, rank_col)
