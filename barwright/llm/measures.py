"""Per-document text statistics used by the quality rules.

A measure maps an Arrow array of non-null texts to one integer per text. A word is a run of
characters other than ASCII whitespace (U+0009 to U+000D and U+0020).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.buffers import (
    UTF8_START_BYTES,
    WHITESPACE_BYTES,
    byte_lookup_table,
    count_bytes,
    count_true_per_row,
    to_flat_bytes,
)

Measure = Callable[[pa.Array], np.ndarray]

_SYMBOL_BYTES = byte_lookup_table(b"#*$%&|<>")
_WINDOW_WORDS = 8


def n_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    data, offsets = to_flat_bytes(texts)
    is_space = WHITESPACE_BYTES[data]
    after_space = np.r_[True, is_space]
    after_space[offsets] = True
    return count_true_per_row(after_space[:-1] & ~is_space, offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the non-whitespace code points in each text."""
    return count_bytes(texts, UTF8_START_BYTES & ~WHITESPACE_BYTES)


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count occurrences of the characters # * $ % & | < and >."""
    return count_bytes(texts, _SYMBOL_BYTES)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase letters in any script."""
    return pc.count_substring_regex(texts, r"\p{Lu}").to_numpy()


def n_non_letters(texts: pa.Array) -> np.ndarray:
    """Count non-whitespace code points that are neither letters nor combining marks."""
    return pc.count_substring_regex(texts, r"[^\pL\pM\x20\x09-\x0D]").to_numpy()


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    row_indices, codes = _factorize_per_row(
        lines, count_bytes(lines.flatten(), ~WHITESPACE_BYTES) > 0
    )
    first_occurrences = np.unique(codes, return_index=True)[1]
    return np.bincount(np.delete(row_indices, first_occurrences), minlength=len(texts))


def n_stutters(texts: pa.Array) -> np.ndarray:
    """Count words that are identical to the preceding word."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    row_indices = _parent_row_indices(tokens, is_word)
    is_repeat = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    return np.bincount(
        row_indices[1:][is_repeat & (row_indices[1:] == row_indices[:-1])],
        minlength=len(texts),
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a word 8-gram that repeats in the text, including its first occurrence.

    N-grams are compared exactly, using prefix doubling: both halves of a repeated n-gram must also
    repeat, so each step only checks the candidates left by the previous step.
    """
    tokens = pc.ascii_split_whitespace(texts)
    row_indices, codes = _factorize_per_row(tokens, pc.not_equal(tokens.flatten(), ""))
    starts, codes = _filter_repeated(np.arange(len(codes)), codes)
    ngram_size = 1
    while ngram_size < _WINDOW_WORDS:
        code_by_position = np.full(len(row_indices) + ngram_size, -1)
        code_by_position[starts] = codes
        next_codes = code_by_position[starts + ngram_size]
        has_next = next_codes >= 0
        starts, codes = _filter_repeated(
            starts[has_next], _factorize_pairs(codes[has_next], next_codes[has_next])
        )
        ngram_size *= 2
    is_covered = np.zeros(len(row_indices), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return np.bincount(row_indices[is_covered], minlength=len(texts))


def _parent_row_indices(lists: pa.ListArray, mask: np.ndarray | pa.Array) -> np.ndarray:
    return lists.value_parent_indices().filter(mask).to_numpy()


def _factorize_per_row(
    lists: pa.ListArray, mask: np.ndarray | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected item's row index and an integer code unique to its (row, value) pair."""
    row_indices = _parent_row_indices(lists, mask)
    value_codes = lists.flatten().dictionary_encode().indices.filter(mask).to_numpy()
    return row_indices, _factorize_pairs(row_indices, value_codes)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def _filter_repeated(
    starts: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_repeated = np.bincount(codes)[codes] > 1
    return starts[is_repeated], codes[is_repeated]
