"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches.

The library works on characters, so each byte is mapped to one printable character, and decoding
inverts that mapping. Because words repeat, each batch is split into pieces at guaranteed
pre-tokenizer boundaries, and only pieces missing from the task's cache are sent to the library.
"""

from __future__ import annotations

import base64
import functools
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from barwright.llm.buffers import (
    UTF8_START_BYTES,
    WHITESPACE_BYTES,
    byte_lookup_table,
    count_bytes,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    iter_row_slices,
)
from barwright.llm.columns import (
    BATCH_BYTES,
    limit_arrow_batches,
    unique_column_name,
    to_valid_utf8,
)

# Printable bytes map to themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# UTF-8 leading bytes of control characters and of all Unicode whitespace.
_POSSIBLE_WHITESPACE_BYTES = byte_lookup_table([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER_BYTES = byte_lookup_table(string.ascii_letters.encode())
_PUNCTUATION_BYTES = byte_lookup_table(string.punctuation.encode())

_MAX_CACHE_BYTES = 8 << 20
_ENCODE_CALL_BYTES = 1 << 14
_MAX_OUTPUT_ITEMS = 1 << 19

_DECODED_SCHEMA = "decoded_bytes binary"

_ResultBatches = Iterator[Sequence[pa.Array]]


def bytes_to_unicode(token: bytes) -> str:
    """Map each byte of a token to its printable Unicode character."""
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unicode_to_bytes(token: str) -> bytes:
    """Convert a token back to raw bytes, inverting `bytes_to_unicode`."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tokenizer(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a tokenizer that always merges the adjacent pair forming the lowest-ranked token.

    Ranks are used as token ids. It pre-tokenizes with the GPT-2 regex and has no special tokens.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    vocab = {bytes_to_unicode(token): rank for token, rank in ranks.items()}
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocab, key=vocab.get)
        for i in range(1, len(token))
        if token[:i] in vocab and token[i:] in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Replace `text_col` with `token_ids` and, if `offsets`, `token_starts` and `token_ends`.

    The tokenizer must come from `build_tokenizer`. Offsets are zero-based, end-exclusive code
    point positions; if a character is split across tokens, each of them spans it. Rows are encoded
    in full without a shuffle, and null text yields no tokens. Existing columns with an output
    column's name are overwritten.

    With `round_trip`, the ids are also decoded into `decoded_bytes`, as in `decode`. Doing this in
    the same pass avoids a second Python worker per task.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_token_bytes_table(tokenizer))
    )
    cache = _PieceCache()

    def encode_batch(texts: pa.Array) -> _ResultBatches:
        worker_tokenizer, table = broadcast.value
        encode_pieces = functools.partial(
            cache.token_ids, tokenizer=worker_tokenizer, table=table
        )
        for row_slice in iter_row_slices(to_flat_bytes(texts)[1], 2 * BATCH_BYTES):
            for ids in _encode_texts(texts[row_slice], encode_pieces):
                spans = _character_offsets(ids, table) if offsets else []
                yield (
                    [ids, *spans, _decode_to_bytes(ids, table)]
                    if round_trip
                    else [ids, *spans]
                )

    output_cols = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    result_ddl = ", ".join(f"{name} array<int>" for name in output_cols)
    if round_trip:
        result_ddl += f", {_DECODED_SCHEMA}"
    source_col = unique_column_name(df, "source_text")
    input_df = df.withColumn(source_col, to_valid_utf8(text_col)).drop(text_col)
    return _append_result_columns(
        input_df, source_col, encode_batch, result_ddl, keep_source=False
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding `decoded_bytes` (the exact bytes) and `decoded_text`.

    Tokens are concatenated as bytes, so characters split across tokens are restored. A character
    truncated at either end of the sequence becomes U+FFFD in the text. A null or unknown id becomes
    U+FFFD in both columns, and a null array is treated as empty. Existing columns with an output
    column's name are overwritten.
    """
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(tokenizer)
    )

    def decode_batch(ids: pa.ListArray) -> _ResultBatches:
        for row_slice in iter_row_slices(_list_offsets(ids), _MAX_OUTPUT_ITEMS):
            yield [_decode_to_bytes(ids[row_slice], broadcast_table.value)]

    decoded_df = _append_result_columns(
        df, ids_col, decode_batch, _DECODED_SCHEMA, keep_source=True
    )
    return decoded_df.withColumn("decoded_text", to_valid_utf8("decoded_bytes"))


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _decode_to_bytes(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    unk_id = len(table) - 1
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    data, offsets = to_flat_bytes(
        table.take(np.where(flat_ids < 0, unk_id, flat_ids.clip(max=unk_id)))
    )
    return from_flat_bytes(data, offsets[_list_offsets(ids)])


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes lookup table whose last entry is the fallback for unknown ids."""
    vocab = tokenizer.get_vocab()
    table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        table[token_id] = unicode_to_bytes(token)
    return pa.array(table, pa.large_binary())


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the pre-tokenizer splits regardless of earlier text.

    These are the last whitespace before more text in the same row, and punctuation after a letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[: len(data[1:])] = (
        WHITESPACE_BYTES[data[:-1]] & ~_POSSIBLE_WHITESPACE_BYTES[data[1:]]
    )
    is_split[offsets - 1] = False
    is_split[1:-1] |= _LETTER_BYTES[data[:-1]] & _PUNCTUATION_BYTES[data[1:]]
    return is_split


def _encode_texts(
    texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield the token ids for consecutive slices of `texts`."""
    data, offsets = to_flat_bytes(texts)
    is_split = _find_safe_split_points(data, offsets)
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    pieces = from_flat_bytes(data, split_points).dictionary_encode()
    piece_ids = encode_pieces(pieces.dictionary.cast(pa.string()))
    row_piece_offsets = split_points.searchsorted(offsets)
    for row_slice in iter_row_slices(offsets, _MAX_OUTPUT_ITEMS):
        bounds = row_piece_offsets[row_slice.start : row_slice.stop + 1]
        slice_ids = piece_ids.take(pieces.indices[bounds[0] : bounds[-1]])
        yield pa.ListArray.from_arrays(
            slice_ids.offsets.take(bounds - bounds[0]), slice_ids.values
        )


class _PieceCache:
    """Token id cache for the first few megabytes of distinct pieces, which include common ones."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def token_ids(
        self, pieces: pa.Array, tokenizer: Tokenizer, table: pa.Array
    ) -> pa.ListArray:
        indices = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy()
        is_miss = indices < 0
        new_pieces = pieces.filter(is_miss)
        indices = np.where(is_miss, len(self._ids) + is_miss.cumsum() - 1, indices)
        ids = pa.concat_arrays(
            [self._ids, _encode_pieces(new_pieces, tokenizer, table)]
        )
        if self._pieces.nbytes + new_pieces.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(indices)


def _encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, table: pa.Array
) -> pa.ListArray:
    """Encode pieces, concatenating for speed those the pre-tokenizer is sure to split again."""
    data, offsets = to_flat_bytes(pieces)
    needs_split = ~_find_safe_split_points(data, offsets)[offsets]
    id_chunks = [np.zeros(0, np.int32)]
    for rows in iter_row_slices(offsets, _ENCODE_CALL_BYTES):
        splits = np.union1d(
            offsets[rows][needs_split[rows]], offsets[[rows.start, rows.stop]]
        )
        words = from_flat_bytes(data, splits).cast(pa.large_string()).to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    token_offsets = lengths_to_offsets(np.diff(to_flat_bytes(table)[1])[ids])
    if token_offsets[-1] != offsets[-1]:
        raise ValueError(
            "the tokenizer changes the text, so it is not a plain byte-level one"
        )
    return pa.ListArray.from_arrays(
        token_offsets.searchsorted(offsets).astype(np.int32), ids
    )


def _character_offsets(ids: pa.ListArray, table: pa.Array) -> list[pa.ListArray]:
    data, offsets = to_flat_bytes(table)
    flat_ids = ids.values.to_numpy()
    row_offsets = ids.offsets.to_numpy()
    char_counts = count_bytes(table, UTF8_START_BYTES)[flat_ids]
    starts_mid_char = (~UTF8_START_BYTES[data[offsets[:-1]]])[flat_ids]
    char_offsets = lengths_to_offsets(char_counts)
    ends = char_offsets[1:] - np.repeat(
        char_offsets[row_offsets[:-1]], np.diff(row_offsets)
    )
    spans = (ends - char_counts - starts_mid_char, ends)
    return [
        pa.ListArray.from_arrays(ids.offsets, bound.astype(np.int32)) for bound in spans
    ]


def _append_result_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], _ResultBatches],
    result_ddl: str,
    keep_source: bool,
) -> DataFrame:
    """Append the results of `func`, emitted in small batches as they are larger than the input."""
    limit_arrow_batches(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    df = df.drop(*result_schema.names)
    drop_cols = [] if keep_source else [source_col]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns(drop_cols)
            for results in func(batch[source_col]):
                num_rows = len(results[0])
                typed_arrays = [
                    array.cast(field.type)
                    for array, field in zip(results, arrow_schema)
                ]
                names = [*remaining.schema.names, *arrow_schema.names]
                yield pa.record_batch(
                    [*remaining[:num_rows].columns, *typed_arrays], names
                )
                remaining = remaining[num_rows:]
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        append_results, StructType([*df.drop(*drop_cols).schema, *result_schema])
    )
