"""Corpus pipeline: language and quality filtering, near-deduplication, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return a subset of `docs` with rows unchanged, extra columns included. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import bpe, language_id, mixing, quality_rules, simhash
from barwright.llm.columns import to_valid_utf8
from barwright.llm.queries import BALANCED_HALF_MIXTURE, load_tokenizer, read_table
from barwright.workspace import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts that are more likely than not in one of the languages learned from `lang`.

    Null texts and texts without letters are dropped. Unlabelled documents are classified like
    any other, but if no document has a label there are no known languages and all are dropped.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality_rules.filter_by_rules(docs, quality_rules.plan_cascade(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to a single row of the document with the lowest id."""
    return simhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the words, balanced by source, language and topic. Null is a category too."""
    features_df = docs.select(
        "doc_id",
        "source",
        "lang",
        mixing.minhash_topic().alias("topic"),
        mixing.count_words().alias("n_tokens"),
        F.struct("*").alias("document"),
    )
    return mixing.sample_mixture(features_df, BALANCED_HALF_MIXTURE).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and round-trip check. A null text has no tokens."""
    tokenizer = load_tokenizer()
    digest = F.sha2(to_valid_utf8("text"), 256).alias("text_sha256")
    texts_df = docs.select("doc_id", "lang", "source", "text", digest)
    tokenized_df = bpe.encode(texts_df, tokenizer, offsets=False, round_trip=True)
    return tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded_bytes", 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_prose),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_targets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
