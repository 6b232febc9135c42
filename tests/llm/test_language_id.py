"""Test PPM code lengths against a byte-by-byte reference, and accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from barwright.llm.sampling import SampleLimits, count_by_label
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_multiset,
    sort_by_id,
    prose,
    make_texts_df,
)

NGRAM_ORDER = 4
LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [(prose(k, 60, lang), lang) for lang in SYLLABLES for k in range(10)]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "xx"), ("", "xx"), ("unlabelled", None), *TRAINING_ROWS[:3]]
    return fit_language_model(
        spark.createDataFrame(TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA),
        order=NGRAM_ORDER,
    )


def contexts(text):
    padded = [None] * NGRAM_ORDER + list(text.encode())
    for end in range(NGRAM_ORDER, len(padded)):
        yield padded[end], [
            tuple(padded[end - depth : end]) for depth in range(NGRAM_ORDER, -1, -1)
        ]


def reference_code_length(training_texts, text):
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for byte, backoff_contexts in contexts(example):
            for context in backoff_contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, backoff_contexts in contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, backoff_contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(prose(99, 30, lang) for lang in SYLLABLES),
    ]
    expected = [
        [
            reference_code_length(
                [t for t, label in TRAINING_ROWS if label == lang], text
            )
            for lang in model.trees
        ]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en", "ru"]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts)), expected, rtol=1e-10
    )


def test_long_text_is_not_truncated(model):
    segment = prose(5, 100) + " "
    bits_once, bits_twice, bits_long = model.code_lengths(
        pa.array([segment, segment * 2, segment * 8000])
    )
    np.testing.assert_allclose(
        bits_long, bits_once + 7999 * (bits_twice - bits_once), rtol=1e-10
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    docs = make_texts_df(
        spark, [None, "", "12 !?", prose(50, 9, "ru"), prose(50, 9, "ru")]
    )
    docs = docs.withColumns({"score": F.lit("mine"), "passes": F.lit("mine")})
    rows = sort_by_id(identify_languages(docs, model))
    assert [(r.lang_pred, round(r.score, 6)) for r in rows] == [("und", 0)] * 3 + [
        ("ru", 1)
    ] * 2
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        docs.filter("doc_id > 2")
    )
    assert filter_by_language(docs, model, ["en"]).isEmpty()


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    row = identify_languages(make_texts_df(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_rejects_text_in_unknown_script(spark, model):
    docs = make_texts_df(spark, ["これは知らない言葉です"])
    row = identify_languages(docs, model).first()
    assert row.lang_pred in model.trees and row.score < 1e-6
    assert filter_by_language(docs, model).isEmpty()


def test_save_and_load_preserves_code_lengths(spark, model, tmp_path):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    for name, original in {
        "fitted": model,
        "blank": LanguageModel(NGRAM_ORDER, {}),
    }.items():
        original.save(spark, str(tmp_path / name))
        loaded = LanguageModel.load(spark, str(tmp_path / name))
        assert list(loaded.trees) == list(original.trees)
        np.testing.assert_array_equal(
            loaded.code_lengths(texts), original.code_lengths(texts)
        )


def test_handles_empty_training_set(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_languages(make_texts_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_texts_df(spark, []), empty_model).isEmpty()


def test_sample_respects_limits_and_keeps_rare_labels(spark):
    label = "IF(id < 3, 'rare', 'common') AS label"
    labelled_df = spark.range(5000).selectExpr(label, "lpad(id, 10) AS text")
    counts = count_by_label(labelled_df)
    for limits, expected_common in (
        (SampleLimits(100, 10**6), 50),
        (SampleLimits(100, 400), 20),
    ):
        sample, repartitioned_sample = (
            to_multiset(
                limits.within_bytes(limits.draw(df, "text", counts), len(counts))
            )
            for df in (labelled_df, labelled_df.repartition(3))
        )
        assert sample == repartitioned_sample
        assert Counter(label for label, *_ in sample) == {
            "rare": 3,
            "common": expected_common,
        }


def test_held_out_accuracy(spark, sample_dir):
    predicted = queries.document_languages(spark, sample_dir).filter("held_out")
    joined = predicted.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert joined.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98
