"""Format conversations as ChatML training text with a loss mask.

A turn is `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Both markers start
with `<|`, so that sequence is escaped in roles and texts by inserting a backslash between the two
characters. If backslashes are already there, one more is added, which keeps escaping reversible.

Formatting is vectorized per batch: segment lengths give cumulative offsets, and all bytes are
scattered into one preallocated Arrow buffer without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.llm.buffers import (
    UTF8_START_BYTES,
    iter_byte_spans,
    count_bytes,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
)
from barwright.llm.columns import limit_arrow_batches, to_valid_utf8
from barwright.llm.crowds import split_skewed_keys
from barwright.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_FORMATTED_SCHEMA = (
    "n_turns long, formatted string, loss_spans array<struct<start: long, stop: long>>"
)


def turn_part(turns_per_part: int) -> Column:
    """Return the index of the conversation part containing `turn`, or null if `turn` is null."""
    return F.expr(f"turn DIV {turns_per_part}")


def format_chats(
    turns_df: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format (conv_id, turn, role, text) as (conv_id, part, piece, n_turns, formatted, loss_spans).

    Conversations are split into parts every `turns_per_part` turn numbers, so a typical one yields
    a single row and a very long one is distributed across tasks. A part with more rows than that
    (which implies duplicate turn numbers) is split further into pieces; all others are piece 0.
    Concatenating rows in (part, piece) order gives the full conversation. Loss spans cover only the
    texts of `loss_roles`, as zero-based, end-exclusive code point offsets into `formatted`.

    A null role or text is treated as empty. Rows with the same turn number, including exact
    duplicates, are all kept and ordered by role and text. Rows with a null turn form the null part,
    which comes last, and rows with a null id form one conversation. Empty input gives empty output.
    Other columns are ignored.
    """
    turn = F.struct(
        "turn",
        _escape(_escape_newlines(to_valid_utf8("role"))).alias("role"),
        _escape(to_valid_utf8("text")).alias("text"),
        to_valid_utf8("role").isin(*loss_roles).alias("has_loss"),
    )
    keyed_df = turns_df.select(
        "conv_id", turn_part(turns_per_part).alias("part"), turn.alias("turn")
    )
    grouped = _with_piece_index(keyed_df, turns_per_part).groupBy(
        "conv_id", "part", "piece"
    )
    chats_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    schema = StructType(
        [*chats_df.drop("turns").schema, *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                *batch.drop_columns("turns").columns,
                *_format_chat_batch(batch["turns"]),
            ]
            yield pa.record_batch(columns, schema.names)

    limit_arrow_batches(turns_df.sparkSession)
    return chats_df.mapInArrow(format_batches, schema)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original array of (role, text) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(F.left(raw_turn, F.length(raw_turn) - len(TURN_END)), "\n", 2)
        role = _unescape_newlines(_unescape(fields[0]))
        text = _unescape(fields[1])
        return F.struct(role.alias("role"), text.alias("text"))

    raw_turns = F.split(formatted, rf"\Q{TURN_START}\E")
    return F.transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            formatted.substr(span["start"] + 1, span["stop"] - span["start"])
        ),
    )


def _with_piece_index(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a `piece` index that increases within each part, with at most `max_rows` rows each."""
    unskewed_df, skewed_df = split_skewed_keys(
        df, F.struct("conv_id", "part"), max_rows
    )
    unskewed_df = unskewed_df.withColumn("piece", F.lit(0).cast("long"))
    if skewed_df is None:
        return unskewed_df
    # Materialized row ids let the sort spread duplicates across tasks and keep its order on retry.
    indexed_df = materialize(
        skewed_df.withColumn("copy", F.monotonically_increasing_id())
    )
    sorted_df = indexed_df.orderBy("conv_id", "part", "turn", "copy").drop("copy")
    piece = F.expr(f"monotonically_increasing_id() DIV {max_rows}")
    return unskewed_df.unionByName(sorted_df.withColumn("piece", piece))


def _format_chat_batch(chats: pa.ListArray) -> list[pa.Array]:
    """Return the turn counts, formatted texts and loss spans for a batch of conversations."""
    turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
    turns = chats.flatten()
    start, newline, end = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
    )
    segments = [start, turns.field("role"), newline, turns.field("text"), end]
    text_idx, stride = 3, len(segments)

    sources = [to_flat_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([np.diff(offsets) for _, offsets in sources]).ravel()
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for segment_idx, (data, offsets) in enumerate(sources):
        _scatter(
            data,
            offsets,
            np.frombuffer(buffer, np.uint8),
            byte_offsets[segment_idx:-1:stride],
        )
    formatted = from_flat_bytes(buffer, byte_offsets[turn_offsets * stride]).cast(
        pa.string()
    )

    char_counts = [count_bytes(segment, UTF8_START_BYTES) for segment in segments]
    char_offsets = lengths_to_offsets(np.column_stack(char_counts).ravel())
    chat_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    has_loss = turns.field("has_loss").to_numpy(zero_copy_only=False)
    span_bounds = [
        (char_offsets[text_idx + k :: stride] - chat_starts)[has_loss] for k in (0, 1)
    ]
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(has_loss)[turn_offsets].astype(np.int32),
        pa.StructArray.from_arrays(span_bounds, ["start", "stop"]),
    )
    return [pa.array(np.diff(turn_offsets)), formatted, spans]


def _scatter(
    data: np.ndarray, offsets: np.ndarray, out: np.ndarray, out_offsets: np.ndarray
) -> None:
    """Copy each row of `data` into `out` at the corresponding position in `out_offsets`."""
    shifts = out_offsets - offsets[:-1]
    for start, stop, rows, row_starts in iter_byte_spans(offsets):
        lengths = np.diff(row_starts, append=stop - start)
        out[np.repeat(shifts[rows], lengths) + np.arange(start, stop)] = data[
            start:stop
        ]


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _escape_newlines(role: Column) -> Column:
    """Percent-encode newlines and percent signs so that the role stays on one line."""
    return F.regexp_replace(F.regexp_replace(role, "%", "%25"), "\n", "%0A")


def _unescape_newlines(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, "%0A", "\n"), "%25", "%")
