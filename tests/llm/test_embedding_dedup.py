"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm.embedding_dedup import CosineSearchConfig, group_near_duplicates
from barwright.llm.screening import find_candidate_rows, compute_sketches
from tests.llm.corpus import to_multiset, sort_by_id, reference_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Rotate unit `vectors` in random directions to the given cosine similarities."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_vectors_df(spark, matrix):
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()})
    return spark.createDataFrame(table)


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_exact_search_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    random_vectors = l2_normalize(rng.normal(size=(300, 6)))
    cluster = rotate_vectors(
        rng, np.tile(random_vectors[0], (150, 1)), rng.uniform(0.93, 1, 150)
    )
    matrix = rng.permutation(
        np.vstack([random_vectors, 3 * cluster, np.tile(random_vectors[1], (40, 1))])
    )
    is_similar = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.9
    roots = reference_connected_components(matrix, lambda a, b: is_similar[a, b])
    config = CosineSearchConfig(sigmas=math.inf, block_rows=block_rows)
    assert to_multiset(
        group_near_duplicates(make_vectors_df(spark, matrix), config)
    ) == to_multiset(
        (k, is_similar[k].sum() - 1, roots[k], roots[k] == k)
        for k in range(len(matrix))
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(4000, 64)))
    matrix = np.vstack(
        [originals, rotate_vectors(rng, originals, np.repeat([0.9001, 0.8999], 2000))]
    )
    expected_links = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    rows = sort_by_id(group_near_duplicates(make_vectors_df(spark, matrix)))
    actual_links = np.array([row.n_links for row in rows])
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() / expected_links.sum() >= 0.98


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
@pytest.mark.parametrize("width", [2, 64, 1536])
def test_candidate_filter_keeps_all_pairs_at_threshold(width, threshold):
    rng = np.random.default_rng(width)
    # Heavy tails make one component dominate, which is the worst case for rounding error.
    originals = l2_normalize(rng.standard_cauchy((200, width)))
    for pair in zip(originals, rotate_vectors(rng, originals, threshold)):
        assert find_candidate_rows(
            compute_sketches(np.array(pair)), np.array([0]), np.array([1]), threshold
        ).all()


def test_candidate_filter_excludes_vectors_with_only_self_matches():
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    sketches = compute_sketches(
        np.vstack([originals, rotate_vectors(rng, originals[:2], [0.95, 0.8])])
    )
    all_indices = np.arange(len(sketches))
    assert np.flatnonzero(
        find_candidate_rows(sketches, all_indices, all_indices, 0.9)
    ).tolist() == [0, 3000]
    assert not find_candidate_rows(sketches, all_indices, all_indices[:0], 0.9).any()


def test_handles_edge_case_vectors_and_rows(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0, 0.0]),
        (4, [0.0, -0.0, 0.0]),
        (5, [1.0, None, 0.0]),
        (6, [math.nan, 1.0, 0.0]),
        (7, [math.inf, 1.0, 0.0]),
        (8, [3.0, 1.0, 0.0]),
        (9, [3.0, 0.0, 1.0]),
        (10, [0.0, -1e300, 0.0]),
        (11, [0.0, -1e-300, 0.0]),
        (12, [3.0, 1.0]),
        (12, [3.0, 1.0]),
        (None, [6.0, 2.0]),
        (13, [1.0]),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("node", "id", "vector", "kept", "n_links")
    }
    result = group_near_duplicates(
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(conflicting_columns)
    )
    singletons = [(k, 0, k, True) for k in (1, 2, 3, 4, 5, 6, 7, 13)]
    at_threshold = [(8, 1, 8, True), (9, 1, 8, False)]
    extreme_magnitude = [(10, 1, 10, True), (11, 1, 10, False)]
    lower_dimension = [(12, 2, 12, True), (12, 2, 12, True), (None, 2, 12, False)]
    assert to_multiset(result) == to_multiset(
        singletons + at_threshold + extreme_magnitude + lower_dimension
    )


def test_handles_empty_input(spark):
    result = group_near_duplicates(spark.createDataFrame([], VECTORS_SCHEMA))
    assert (
        result.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.isEmpty()
    )
