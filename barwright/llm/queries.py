"""Queries that run the corpus operators with production settings, given `(spark, data_dir)`.

`data_dir` contains the `documents`, `labels`, `embeddings`, `pages` and `conversations` tables,
each stored as `NAME.parquet`. Every query processes its entire input table.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwright.llm import bpe, embedding_dedup, measures, mixing, quality_rules, simhash
from barwright.llm.extraction import extract_main_text
from barwright.llm.language_id import fit_language_model, identify_languages
from barwright.llm.quality_classifier import fit_quality_model, score_quality
from barwright.llm.warc import WarcArchive
from barwright.operators.partitioning import ensure_min_parallelism
from barwright.workspace import materialize, create_work_folder

RANK_FILE = "byte_bpe_50k.tiktoken"

# Sample half of all tokens, downweighting the largest sources, languages and topics.
BALANCED_HALF_MIXTURE = mixing.Mixture(
    {
        "source": mixing.Tempered(0.5),
        "lang": mixing.Tempered(0.7),
        "topic": mixing.Tempered(0.7),
    },
    budget=0.5,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning small tables to use all cores."""
    return ensure_min_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from `RANK_FILE` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.build_tokenizer(bpe.read_ranks(path))


def held_out() -> Column:
    """Return whether a document is in the 25% held out from training. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group and whether it is kept."""
    return embedding_dedup.group_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    held_out_flag = held_out().alias("held_out")
    return predictions_df.select(
        "doc_id", held_out_flag, "lang_pred", "score", "code_bits"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    report_measures = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    evaluated_df = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs), report=report_measures
    )
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    too_short = quality_rules.TOO_SHORT
    repetitive = quality_rules.REPETITIVE
    base_failed = too_short.rejects(word_count) | repetitive.rejects(
        repeat_count, word_count
    )
    measure_cols = (measure.__name__ for measure in report_measures)
    return evaluated_df.select(
        "doc_id", *measure_cols, base_failed.alias("base_failed"), "kept"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, token ID and decoded byte hashes, and last offset."""
    tokenizer = load_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    last_offset = F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).cast(
        "long"
    )
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        last_offset.alias("n_chars"),
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, probability and sampled flag under `BALANCED_HALF_MIXTURE`."""
    features_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "source",
        "lang",
        mixing.minhash_topic().alias("topic"),
        mixing.count_words().alias("n_tokens"),
    )
    copy_counts_df = mixing.with_copy_counts(
        materialize(features_df), BALANCED_HALF_MIXTURE
    )
    return copy_counts_df.selectExpr(
        *features_df.columns, "rate AS probability", "n_copies > 0 AS sampled"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a new WARC archive and read back payload size, digest and record metadata."""
    archive = WarcArchive(spark, create_work_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"), fetched_at=datetime.now(UTC))
    return archive.read_pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels_df.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group at Hamming distance <= 2."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
