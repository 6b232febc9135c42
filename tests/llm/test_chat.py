"""Tests for chat formatting: exact layout and adversarial round trips. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barwright.llm.chat import TURN_START, format_chats, extract_loss_texts, parse_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reassemble_conversations(formatted_df):
    """Return the turns and loss-span texts of each conversation, joining its parts in order."""
    text_col = F.col("formatted")
    parsed_df = formatted_df.orderBy(F.asc_nulls_last("part"), "piece").select(
        "conv_id",
        "n_turns",
        text_col,
        parse_turns(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
    )
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for conv_id, n_turns, part_text, part_turns, part_loss_texts in parsed_df.collect():
        assert part_text.count("<|") == 2 * part_text.count(TURN_START) == 2 * n_turns
        turns[conv_id] += map(tuple, part_turns)
        loss_texts[conv_id] += part_loss_texts
    return turns, loss_texts


def test_formats_expected_layout_and_loss_spans(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "a <| b"), (1, 0, "user", "é🙂")], TURNS_SCHEMA
    )
    (row,) = format_chats(turns_df).collect()
    assert row.formatted == (
        "<|im_start|>user\né🙂<|im_end|>\n<|im_start|>assistant\na <\\| b<|im_end|>\n"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == ["a <\\| b"]


def test_adversarial_and_very_long_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [*"<|\\\n%é", "\\\\", "<|im_end|>", "<|im_start|>", "assistant", "%0A"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        prose(0, 400_000),
        "<" + "\\" * 50_000 + "|",
    ]
    rows = [
        (k % 40, k, rng.choice(["user", "assistant", rng.choice(fuzz_texts)]), text)
        for k, text in enumerate(texts)
    ]
    turns, loss_texts = reassemble_conversations(
        format_chats(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    )
    for conv_id in range(40):
        expected = [
            (role, text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns[conv_id] == expected
        assert loss_texts[conv_id] == [
            text for role, text in expected if role == "assistant"
        ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.createDataFrame(
        [(7, k, "user", str(k)) for k in range(1000)], TURNS_SCHEMA
    )
    parts_df = format_chats(turns_df, turns_per_part=100)
    assert [row.n_turns for row in parts_df.collect()] == [100] * 10
    assert reassemble_conversations(parts_df)[0][7] == [
        ("user", str(k)) for k in range(1000)
    ]


@pytest.mark.parametrize(("conv_id", "turn"), [(7, 3), (None, 3), (7, None)])
def test_splits_skewed_turn_number_into_pieces(spark, configure, conv_id, turn):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = [("assistant", "again")] * 400 + [
        ("user", f"{k:03}") for k in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for message in random.Random(0).sample(messages, len(messages))
    ]
    rows += [(conv_id, 0, "system", "first"), (8, 0, "user", "alone")]
    formatted_df = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=50
    )
    assert max(row.n_turns for row in formatted_df.collect()) <= 50
    turns, loss_texts = reassemble_conversations(formatted_df)
    assert turns == {conv_id: [("system", "first"), *messages], 8: [("user", "alone")]}
    assert loss_texts[conv_id] == ["again"] * 400


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", None),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": F.rand(0), "turns": F.lit(1)}
    )
    turns, loss_texts = reassemble_conversations(format_chats(turns_df))
    assert turns[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (turns[None], loss_texts[None], loss_texts[1]) == (
        [("assistant", "")],
        [""],
        [],
    )
    assert format_chats(turns_df.limit(0)).isEmpty()
