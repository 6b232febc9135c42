"""Test SimHash fingerprints and the anchor join against pure-Python reference implementations."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from barwright.llm.covering import GOLAY, HAMMING, choose_code
from barwright.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    link_fingerprints,
)
from barwright.operators.components import find_connected_components
from barwright.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    reference_connected_components,
    get_physical_plan,
    prose,
    make_texts_df,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference():
    padded_text = "one" + " " * 600_000 + "two"
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        padded_text,
        f"{padded_text} three {padded_text}",
        prose(0, 60_000),
    ]:
        assert fingerprint((text or "").encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize("code", [GOLAY, HAMMING])
def test_each_fingerprint_has_exactly_one_home_anchor(spark, code):
    fingerprints = spark.range(2000).select(F.xxhash64("id").alias("node"))
    replicas = code.replicate(fingerprints, "node", 2).groupBy("node")
    summary = replicas.agg(
        F.count_if("is_home").alias("homes"), F.count("*").alias("copies")
    )
    min_homes, max_homes, mean_replicas = summary.agg(
        F.min("homes"), F.max("homes"), F.avg("copies")
    ).first()
    n_anchors = 2 ** (code.length - code.check_bits)
    assert (min_homes, max_homes) == (1, 1)
    assert mean_replicas == pytest.approx(
        code.share_per_anchor(2) * n_anchors, rel=0.02
    )


def test_larger_corpora_use_more_anchors():
    assert choose_code(10**8, 2, 1 << 20) == GOLAY
    assert choose_code(10**10, 2, 1 << 20) == HAMMING


@pytest.mark.parametrize(
    "rules",
    [
        SimHashConfig(),
        SimHashConfig(code=HAMMING),
        SimHashConfig(anchor_rows=8),
        SimHashConfig(max_distance=3),
    ],
    ids=["golay", "hamming", "split anchors", "three bits"],
)
def test_anchor_join_components_match_brute_force(spark, rules):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    while len(fingerprints) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(map(signed, set(fingerprints)))
    max_distance = rules.max_distance
    roots = reference_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance,
    )
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    assert to_multiset(
        find_connected_components(link_fingerprints(nodes, rules))
    ) == to_multiset(
        (fingerprints[k], fingerprints[root])
        for k, root in enumerate(roots)
        if root != k
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(k % 8, 600) + " tail" * (k // 16) for k in range(64)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    assert len(set(roots)) < len(set(fingerprints))
    docs = make_texts_df(spark, texts).withColumns(
        {"fingerprint": F.lit(1), "node": F.lit(2)}
    )
    expected = zip(range(len(texts)), map(signed, fingerprints), roots)
    assert to_multiset(group_near_duplicates(docs)) == to_multiset(expected)


def test_heavily_duplicated_text_uses_skew_join(spark, configure):
    # Simulate a large corpus: small tables are broadcast, but the fingerprints are not.
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text_expr = "IF(id % 10 = 0, string(id), 'the same words') AS text"
    groups = group_near_duplicates(
        spark.range(50_000).selectExpr("id AS doc_id", text_expr)
    )
    assert sum(row.component_id == 1 for row in groups.collect()) == 45_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(groups)


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    a, b, c, d, e = (prose(k) for k in range(5))
    expected_rows = [
        (1, a, "x"),
        (3, b, "x"),
        (None, c, "x"),
        (5, d, None),
        (6, e, "x"),
    ]
    duplicate_rows = [
        (2, a, "y"),
        (3, b, "x"),
        (None, c, "x"),
        (None, d, "y"),
        (6, a, "y"),
    ]
    docs = spark.createDataFrame(
        expected_rows + duplicate_rows, "doc_id long, text string, leads string"
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected_rows)


@pytest.mark.parametrize("different", [10, 4990], ids=["few stay", "few go"])
def test_avoids_shuffling_texts_when_few_keys_are_kept_or_dropped(
    spark, configure, different
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    text_expr = f"string(id % {different}) AS text"
    docs = materialize(
        spark.range(5001).selectExpr("nullif(id, 5000) AS doc_id", text_expr)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert to_multiset(deduplicated_df) == to_multiset(
        (k, str(k)) for k in range(different)
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_handles_empty_input(spark):
    docs = make_texts_df(spark, [])
    assert drop_near_duplicates(docs).collect() == []
