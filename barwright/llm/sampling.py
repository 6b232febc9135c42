"""Bounded, deterministic stratified sampling of labelled rows for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.columns import deterministic_uniform

MAX_LABELS = 1000


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each value of the `label` column, ordered by label."""
    counts = (
        df.groupBy("label").count().orderBy("label").limit(MAX_LABELS + 1).collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"the label column has more than {MAX_LABELS} different values"
        )
    return dict(map(tuple, counts))


@dataclass(frozen=True)
class SampleLimits:
    """Row and text byte limits for a training sample. Both are split evenly across labels."""

    rows: int
    text_bytes: int
    seed: int = 0

    def draw(self, df: DataFrame, key_col: str, label_counts: dict) -> DataFrame:
        """Return (label, key, draw) for each label's distinct keys with the lowest random `draw`.

        `label_counts` comes from `count_by_label`. The scan prefilters each label to about twice
        its quota, so the window ranks few rows even for very common labels.
        """
        rows_per_label = max(1, self.rows // len(label_counts))
        rates = [2 * rows_per_label / count for count in label_counts.values()]
        rate = F.map_from_arrays(F.lit(list(label_counts)), F.lit(rates))[
            F.col("label")
        ]
        draws_df = df.select(
            "label", key_col, deterministic_uniform(self.seed, key_col).alias("draw")
        )
        candidates_df = draws_df.filter(F.col("draw") < rate).distinct()
        rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", key_col))
        return (
            candidates_df.withColumn("rank", rank)
            .filter(F.col("rank") <= rows_per_label)
            .drop("rank")
        )

    def within_bytes(self, sample_df: DataFrame, num_labels: int) -> DataFrame:
        """Keep whole texts in `draw` order, through the one that reaches its label's byte budget."""
        window = Window.partitionBy("label").orderBy("draw", "text")
        size_bytes = F.octet_length("text")
        preceding_bytes = (
            F.sum(size_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - size_bytes
        )
        flagged_df = sample_df.withColumn(
            "fits", preceding_bytes < self.text_bytes / num_labels
        )
        return flagged_df.filter("fits").drop("fits")
