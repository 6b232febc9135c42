"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from barwright.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    sort_by_id,
    prose,
    make_texts_df,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.build_tokenizer(ranks)


@pytest.fixture(scope="module")
def plain_encode(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_edge_case_texts():
    rng = random.Random(0)
    spaces = [
        *" \n\t\r\v\f\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000\ufeff",
        " ",
        " ",
        "  ",
    ]
    fragments = ["the", "'s", "ll", "...", *"a'7²!éж漢あ🙂\x00"]
    return [
        "".join(rng.choices(spaces + fragments, k=rng.randint(1, 30)))
        for _ in range(3000)
    ]


def test_byte_to_unicode_mapping_is_reversible():
    mapped = bpe.bytes_to_unicode(bytes(range(256)))
    assert len(set(mapped)) == 256 and mapped.isprintable() and " " not in mapped
    assert bpe.unicode_to_bytes(mapped) == bytes(range(256))


def test_token_ids_offsets_and_round_trip(spark, tokenizer, plain_encode):
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts()]
    rows = sort_by_id(
        bpe.decode(bpe.encode(make_texts_df(spark, texts), tokenizer), tokenizer)
    )
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        assert row.token_ids == plain_encode(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, bytes(row.decoded_bytes)) == (text, text.encode())


@pytest.mark.parametrize("offsets", [False, True])
def test_single_pass_round_trip_matches_encode_then_decode(spark, tokenizer, offsets):
    docs = make_texts_df(spark, [*EDGE_CASE_TEXTS, *make_edge_case_texts()])
    two_pass_df = bpe.decode(bpe.encode(docs, tokenizer, offsets=offsets), tokenizer)
    single_pass_df = bpe.encode(docs, tokenizer, offsets=offsets, round_trip=True)
    assert sort_by_id(single_pass_df) == sort_by_id(two_pass_df.drop("decoded_text"))


def test_handles_very_long_and_short_texts_in_one_partition(
    spark, tokenizer, plain_encode
):
    texts = ["first", prose(0, 300_000, "de"), "", prose(1, 200_000), "last"]
    encoded_df = bpe.encode(
        make_texts_df(spark, texts).coalesce(1), tokenizer, offsets=False
    )
    table = bpe.decode(encoded_df, tokenizer).toArrow()
    assert table["token_ids"].to_pylist() == [plain_encode(text) for text in texts]
    assert table["decoded_text"].to_pylist() == texts


def test_decode_handles_partial_characters_and_invalid_ids(
    spark, tokenizer, plain_encode
):
    char_ids = plain_encode("漢")
    assert len(char_ids) > 1
    id_lists = [char_ids, char_ids[:1], None, [], [None, -5, 10**6]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "k long, token_ids array<long>"
    )
    rows = sort_by_id(bpe.decode(ids_df, tokenizer))
    assert [row.decoded_text for row in rows] == ["漢", "\ufffd", "", "", "\ufffd" * 3]
    assert "漢".encode().startswith(rows[1].decoded_bytes)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, tokenizer):
    docs = spark.createDataFrame([(None, "hi")] * 2, "doc_id long, text string")
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("token_ids", "source_text")}
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert to_multiset(decoded_df.select("doc_id", "source_text", "decoded_text")) == {
        (None, "mine", "hi"): 2
    }
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).isEmpty()
    assert bpe.encode(docs.select("text"), tokenizer).count() == 2


def test_sample_corpus_digests_match_reference(spark, sample_dir, plain_encode):
    def build_expected_row(row):
        ids = plain_encode(row.text)
        texts = " ".join(map(str, ids)), row.text
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        return row.doc_id, len(ids), *digests, len(row.text)

    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == to_multiset(
        map(build_expected_row, docs)
    )
