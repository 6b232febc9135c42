"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, to_multiset, prose

CLEAN_DOCS = [
    (k, prose(k, 200, lang), lang, "hot" if k % 4 else f"source {k % 8}", None)
    for k, lang in enumerate(list(SYLLABLES) * 100)
]
UNLABELLED_DOCS = [
    (300, prose(300, 50_000), None, None, None),
    (None, prose(301), "en", "hot", 1),
]
NO_LANGUAGE_DOCS = [
    (400, None, "en", "hot", 0),
    (401, "", None, None, 0),
    (402, "1 2 3 " * 30, "en", "hot", 0),
]
# Text deliberately degraded to fail the quality rules.
LOW_QUALITY_DOCS = [
    (500, prose(500, 5), "en", "hot", 0),
    (501, prose(501).replace(" ", "## "), "en", "hot", 0),
]
NEAR_DUPLICATE_TEXT = CLEAN_DOCS[3][1].title().replace(" ", "  ")
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (600, *CLEAN_DOCS[1][1:]),
    (601, NEAR_DUPLICATE_TEXT, "en", "hot", 0),
]


def test_each_stage_drops_expected_documents(spark):
    docs = spark.createDataFrame(
        CLEAN_DOCS
        + UNLABELLED_DOCS
        + NO_LANGUAGE_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS,
        DOCUMENTS_SCHEMA,
    )
    colliding_columns = (
        "score",
        "kept",
        "fingerprint",
        "topic",
        "n_tokens",
        "document",
        "token_ids",
    )
    docs = docs.withColumns({name: F.lit("mine") for name in colliding_columns})
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs, ""))
        )
    *filtered_dfs, tokens_df = stage_dfs
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    after_language, after_quality, after_dedup, after_mixing = (
        to_multiset(df.drop(*colliding_columns)) for df in filtered_dfs
    )
    assert after_language == to_multiset(
        CLEAN_DOCS + UNLABELLED_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS
    )
    assert after_quality == to_multiset(CLEAN_DOCS + UNLABELLED_DOCS + DUPLICATE_DOCS)
    assert after_dedup == to_multiset(CLEAN_DOCS + UNLABELLED_DOCS)
    assert after_mixing < after_dedup and len(after_mixing) > 100
    assert sum(row[3] == "hot" for row in after_mixing) / len(after_mixing) < 0.7
    assert to_multiset(tokens_df.select("doc_id", "round_trips")) == to_multiset(
        (row[0], True) for row in after_mixing
    )


@pytest.mark.parametrize(
    "rows", [[], NO_LANGUAGE_DOCS], ids=["no rows", "no survivors"]
)
def test_returns_empty_result_when_no_documents_remain(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
