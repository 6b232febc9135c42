"""Quality classifier: train a byte-level network on a sample and use it to score every document."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.byte_network import ByteNetwork, NetworkConfig, train
from barwright.llm.columns import to_valid_utf8, with_text_results
from barwright.llm.sampling import SampleLimits, count_by_label

TRAINING_SAMPLE = SampleLimits(rows=8000, text_bytes=24 << 20)


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    design: NetworkConfig = NetworkConfig(),
    sample_limits: SampleLimits = TRAINING_SAMPLE,
) -> ByteNetwork:
    """Train the classifier on a bounded sample of the documents labelled 0 or 1 in `labels_df`.

    Keys are sampled before joining to the texts, so the corpus is not shuffled. Rows with a null
    key or any other label are ignored, and null text is treated as empty. If either class has no
    examples, the model scores every text with the smoothed prior of label 1, which is 0.5 when
    there are no labels.
    """
    labelled_df = labels_df.select(
        F.col(key_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labelled_df = labelled_df.filter("id IS NOT NULL AND label IN (0, 1)")
    label_counts = count_by_label(labelled_df)
    texts = pa.array([], pa.string())
    targets = np.zeros(0)
    if label_counts:
        sampled_keys_df = F.broadcast(
            sample_limits.draw(labelled_df, "id", label_counts)
        )
        sample_df = docs.select(
            F.col(key_col).alias("id"), F.col(text_col).alias("text")
        ).join(sampled_keys_df, "id")
        train_df = sample_limits.within_bytes(
            sample_df.withColumn("text", to_valid_utf8("text")), len(label_counts)
        )
        table = train_df.toArrow().sort_by(
            [(c, "ascending") for c in ("draw", "label", "text")]
        )
        texts = table["text"].combine_chunks()
        targets = table["label"].to_numpy()
    prior_log_odds = math.log(
        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    )
    return ByteNetwork(design, train(texts, targets, design), prior_log_odds)


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, 1 if `score >= threshold` else 0.

    Every row is scored on its full text, without a shuffle, and the text is the only model input.
    Null text is scored as an empty string, which is a single chunk of padding. Existing `score`
    and `predicted` columns are replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(texts)
        return [scores, scores >= threshold]

    return with_text_results(docs, text_col, score_batch, "score double, predicted int")
