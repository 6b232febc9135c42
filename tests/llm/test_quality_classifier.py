"""Test the byte-level CNN against a loop-based reference, and its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.byte_network import (
    ByteNetwork,
    NetworkConfig,
    Weights,
    init_weights,
    loss_and_gradient,
)
from barwright.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, prose, make_texts_df

LABELS_SCHEMA = "doc_id long, quality int"
TINY_MODEL_CONFIG = NetworkConfig(filters=3, filter_bytes=3, chunk_bytes=8, hidden=2)


def make_random_weights(rng):
    return Weights(
        *(
            rng.normal(size=array.shape)
            for array in init_weights(TINY_MODEL_CONFIG, rng)
        )
    )


def junk(seed, words=80):
    """Generate low-quality test text by inserting symbols between the words of synthetic prose."""
    return prose(seed, words).replace(" ", "$$$ ")


def reference_probability(weights, text):
    data = list(text.encode())
    data += [256] * (8 - len(data))
    starts = [*range(0, len(data) - 8, 6), len(data) - 8]
    logits = []
    for start in starts:
        one_hot = np.eye(257)[data[start : start + 8]]
        conv_outputs = [
            np.einsum("pb,pbf->f", one_hot[k : k + 3], weights.filters)
            for k in range(6)
        ]
        activations = np.tanh(
            np.max(conv_outputs, axis=0) @ weights.hidden + weights.hidden_bias
        )
        logits.append(activations @ weights.output + weights.output_bias)
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_scores_match_reference_convolution():
    weights = make_random_weights(np.random.default_rng(0))
    texts = [prose(length, 80, "de")[:length] for length in [*range(24), 300]]
    scores = ByteNetwork(TINY_MODEL_CONFIG, weights, prior=0).probabilities(
        pa.array(texts)
    )
    np.testing.assert_allclose(
        scores, [reference_probability(weights, text) for text in texts]
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    weights = make_random_weights(np.random.default_rng(0))
    network = ByteNetwork(
        TINY_MODEL_CONFIG,
        weights._replace(filters=weights.filters.astype(np.float32)),
        0.3,
    )
    path = str(tmp_path / "quality.json")
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    network.save(spark, path)
    loaded = ByteNetwork.load(spark, path)
    np.testing.assert_array_equal(
        loaded.probabilities(texts), network.probabilities(texts)
    )
    with pytest.raises(FileExistsError):
        network.save(spark, path)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = make_random_weights(rng)
    labels = np.array([0, 1, 1])
    symbols = rng.integers(257, size=(8, 6))
    _, gradients = loss_and_gradient(weights, symbols, labels)
    for name, direction in make_random_weights(rng)._asdict().items():
        array = getattr(weights, name)
        perturbed = (
            weights._replace(**{name: array + h * direction}) for h in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            loss_and_gradient(w, symbols, labels)[0] for w in perturbed
        )
        derivative = (getattr(gradients, name) * direction).sum()
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(derivative, rel=1e-4)


def test_trains_on_edge_case_rows_and_scores_full_texts(spark):
    docs = make_texts_df(spark, [*((junk, prose)[k % 2](k) for k in range(60)), None])
    label_rows = [(k, k % 2) for k in range(61)] + [
        (0, 0),
        (None, 1),
        (3, None),
        (5, 7),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA).withColumn(
        "text", F.lit("mine")
    )
    model = fit_quality_model(
        docs.withColumn("label", F.lit(1)), labels, design=NetworkConfig(steps=100)
    )
    mostly_junk = prose(1, 5000) + junk(2, 400_000)
    mostly_prose = junk(2, 5000) + prose(1, 400_000)
    test_df = make_texts_df(
        spark, [junk(100), prose(100), mostly_junk, mostly_prose, *EDGE_CASE_TEXTS]
    )
    rows = sort_by_id(score_quality(test_df.withColumn("score", F.lit("mine")), model))
    assert [row.predicted for row in rows[:4]] == [0, 1, 0, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[4].score == pytest.approx(rows[5].score)

    retrained = fit_quality_model(
        docs.repartition(3), labels.repartition(5), design=NetworkConfig(steps=100)
    )
    assert all(map(np.array_equal, model.weights, retrained.weights))


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = make_texts_df(spark, ["one", None])
    model = fit_quality_model(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).filter("held_out")
    joined = scored.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    recalls = (
        joined.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)
