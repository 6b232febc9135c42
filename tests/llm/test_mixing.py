"""Test raking against a dense NumPy reference, and the marginal distributions of the sample."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import mixing, queries
from barwright.llm.mixing import Mixture, FixedWeights, Tempered
from tests.llm.corpus import (
    to_multiset,
    sort_by_id,
    get_physical_plan,
    prose,
    make_texts_df,
)

DOC_METADATA_SCHEMA = "doc_id long, source string, lang string, n_tokens long"
TARGETS = {"source": [0.2, 0.3, 0.5], "lang": [0.6, 0.4], "topic": [0.5, 0.5]}
SHARES = {
    name: FixedWeights({str(k): w for k, w in enumerate(ws)})
    for name, ws in TARGETS.items()
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed towards one source, with language and topic correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "greatest(0, id % 6 - 3) AS source",
        "int(pmod(hash(id, 1), 10) < 2 + 2 * source) AS lang",
        "int(pmod(hash(id, 2), 10) < 7 - source - 2 * lang) AS topic",
        "10 + pmod(hash(id, 3), 100) AS n_tokens",
    )


@pytest.mark.parametrize("task_cells", [100, 0], ids=["one task", "joins"])
def test_sampling_rates_match_dense_reference(corpus, task_cells):
    config = Mixture(SHARES, budget=0.1, tolerance=1e-6, task_cells=task_cells)
    cells = mixing.calibrate_sampling_rates(corpus, config).collect()
    tokens, rates = np.zeros((2, 3, 2, 2))
    for cell in cells:
        index = int(cell.source), int(cell.lang), int(cell.topic)
        tokens[index], rates[index] = cell.cell_tokens, cell.rate
    fitted = tokens.copy()
    for _ in range(200):
        for axis, shares in enumerate(TARGETS.values()):
            marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= 0.1 * tokens.sum() * np.reshape(shares, marginal.shape) / marginal
    np.testing.assert_allclose(rates, fitted / tokens, rtol=1e-5)


@pytest.mark.parametrize(
    ("budget", "max_copies"), [(0.3, 1), (1.5, 20)], ids=["capped", "repeats"]
)
def test_sample_matches_target_marginals(corpus, budget, max_copies):
    sample = mixing.sample_mixture(
        corpus, Mixture(SHARES, budget, max_copies)
    ).toPandas()
    target_tokens = budget * corpus.agg(F.sum("n_tokens")).first()[0]
    for name, shares in TARGETS.items():
        np.testing.assert_allclose(
            sample.groupby(name).n_tokens.sum() / target_tokens, shares, atol=0.015
        )
    assert sample.doc_id.is_unique == (max_copies == 1)


def test_temperature_weights_with_null_categories(spark):
    source_tokens = [("big", 900), (None, 100), ("idle", None), ("big", -7)]
    rows = [
        (k, source, None, tokens) for k, (source, tokens) in enumerate(source_tokens)
    ]
    config = Mixture({"source": Tempered(0.5), "lang": Tempered(1)}, budget=0.2)
    rates = mixing.with_copy_counts(
        spark.createDataFrame(rows, DOC_METADATA_SCHEMA), config
    )
    assert [row.rate for row in sort_by_id(rates)] == pytest.approx(
        [1 / 6, 0.5, 0.2, 1 / 6]
    )


def test_infeasible_targets_give_stable_rates_and_are_logged(spark, caplog):
    docs = spark.createDataFrame(
        [(1, "a", "en", 100), (2, "b", "de", 100)], DOC_METADATA_SCHEMA
    )
    config = Mixture(
        {
            "source": FixedWeights({"a": 4, "b": 1}),
            "lang": FixedWeights({"en": 1, "de": 1}),
        }
    )
    cells = sort_by_id(mixing.calibrate_sampling_rates(docs, config))
    assert [cell.rate for cell in cells] == pytest.approx([0.8, 0.2])
    assert "lang targets" in caplog.text and "source targets" not in caplog.text


def test_sampling_preserves_edge_case_rows(spark):
    expected_rows = [(None, None, "en", 5), (1, "a", None, 5), (1, "a", None, 5)]
    unlisted_rows = [(2, "other", "en", 5), (3, "idle", "en", 0)]
    docs = spark.createDataFrame(expected_rows + unlisted_rows, DOC_METADATA_SCHEMA)
    conflicting_columns = dict.fromkeys(
        ["rate", "n_copies", "cell", "row", "key_0", "tokens"], F.lit("mine")
    )
    config = Mixture({"source": FixedWeights({None: 1, "a": 2, "absent": 9})}, budget=1)
    sampled_df = mixing.sample_mixture(docs.withColumns(conflicting_columns), config)
    assert to_multiset(sampled_df) == to_multiset(
        (*row, *["mine"] * len(conflicting_columns)) for row in expected_rows
    )
    assert mixing.sample_mixture(docs.limit(0), config).isEmpty()


def test_word_counts_and_minhash_topics(spark):
    texts = [None, " ", "a b\nc", "Garden roses", "roses, garden", prose(0, 100_000)]
    docs = make_texts_df(spark, texts)
    features_df = docs.select("doc_id", mixing.count_words(), mixing.minhash_topic())
    _, word_counts, topics = zip(*sort_by_id(features_df))
    assert word_counts == (0, 0, 3, 2, 2, 100_000)
    assert (
        topics[:3] == (None,) * 3 and topics[3] == topics[4] and topics[5] in range(8)
    )


def test_mixes_sample_corpus_without_python_udfs_or_shuffle(spark, sample_dir):
    draws = queries.mixture_draws(spark, sample_dir)
    assert not any(
        node in get_physical_plan(draws)
        for node in ("Python", "Arrow", "hashpartitioning")
    )
    rows = draws.toPandas()
    assert rows.doc_id.is_unique and rows.probability.between(0, 1).all()
    assert np.average(rows.probability, weights=rows.n_tokens) == pytest.approx(
        0.5, abs=0.005
    )
