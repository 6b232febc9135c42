"""Per-host statistics for wrapper induction, aggregated in Spark over all pages of each host.

This module only processes outlines: a page's layout plus the hash and sizes of each of its texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.alignment import TemplateSlot, align_layouts
from barwright.operators.partitioning import repartition_by_keys
from barwright.workspace import materialize, scratch_folder

# Minimum fraction of pages on which a text or slot must be the same to count as constant.
CONSTANT_SHARE = 0.8

# Varying-character weights are scaled to integers so that their sum is independent of row order.
CHAR_WEIGHT_SCALE = 720_720

# Duplicates of a page have different `salt` values, so they do not all land in one task.
PAGE_KEY = ["host", "salt", "digest"]

# `leaf` and `box` (the container) are node indices, and `text` is a hash. Boilerplate has no box.
OUTLINE_SCHEMA = """host string, salt long, digest binary, content binary, signature string,
    leaves array<struct<leaf: int, place: int, text: long, chars: int, plain_chars: int,
        box: int, box_place: int>>"""

_LAYOUT = ["host", "layout"]
_SLOT = ["host", "slot"]


def compute_site_counts(outlines: DataFrame) -> DataFrame:
    """Compute host-wide statistics for the slots and texts of each page, keyed by `PAGE_KEY`.

    `size` is the host's distinct page count. `slots` and `repeats` are JSON arrays. `slots` holds
    [place, slot, pages, varying, recurring characters, total characters] for each layout position,
    in order. `repeats` holds [leaf, pages] for each leaf whose text appears on multiple pages.
    """
    with scratch_folder(outlines.sparkSession, "sites") as scratch_dir:
        outlines = outlines.withColumn("page", F.monotonically_increasing_id())
        outlines = materialize(outlines, f"{scratch_dir}/outlines")
        layouts = materialize(_align_host_layouts(outlines), f"{scratch_dir}/layouts")
        duplicates = materialize(
            _find_duplicate_pages(outlines), f"{scratch_dir}/copies"
        )
        pages = _with_layout_hash(outlines).join(duplicates, "page", "left")
        pages = pages.withColumn("counted", F.isnull("is_copy"))
        layout_counts = materialize(
            pages.filter("counted").groupBy(_LAYOUT).count(), f"{scratch_dir}/usage"
        )
        slot_counts = materialize(
            _count_pages_per_slot(layouts, layout_counts), f"{scratch_dir}/slots"
        )
        aligned_pages = pages.join(layouts, _LAYOUT)
        text_counts = materialize(
            _count_pages_per_text(aligned_pages).join(slot_counts, _SLOT),
            f"{scratch_dir}/texts",
        )
        container_weights = materialize(
            _compute_container_weights(aligned_pages, text_counts),
            f"{scratch_dir}/boxes",
        )
        repeats_json = F.to_json(F.flatten(F.collect_list("repeats"))).alias("repeats")
        return materialize(
            _with_layout_hash(outlines)
            .groupBy(*PAGE_KEY, "layout")
            .agg(F.min("page").alias("page"))
            .join(container_weights.groupBy("page").agg(repeats_json), "page", "left")
            .join(
                layout_counts.groupBy("host").agg(F.sum("count").alias("size")), "host"
            )
            .join(
                _aggregate_layout_counts(
                    layouts, slot_counts, text_counts, container_weights
                ),
                _LAYOUT,
            )
            .select(*PAGE_KEY, "size", "slots", "repeats")
            .fillna({"repeats": "[]"})
        )


def _with_layout_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("layout", F.unhex(F.sha2("signature", 256))).drop("signature")


def _align_host_layouts(outlines: DataFrame) -> DataFrame:
    """Map each layout position to a slot. A host's task receives only its distinct layouts."""

    def align_host(host_layouts: pa.Table) -> pa.Table:
        slot_ids: dict[TemplateSlot, int] = {}
        signatures = host_layouts["signature"].to_pylist()
        aligned = align_layouts(signatures)
        slots = [
            [slot_ids.setdefault(slot, len(slot_ids)) for slot in aligned[signature]]
            for signature in signatures
        ]
        return host_layouts.append_column(
            "slots", pa.array(slots, pa.list_(pa.int32()))
        )

    by_host = repartition_by_keys(
        outlines.select("host", "signature").distinct(), "host"
    ).groupBy("host")
    schema = "host string, signature string, slots array<int>"
    return _with_layout_hash(by_host.applyInArrow(align_host, schema)).hint("rebalance")


def _find_duplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return all pages except the first, ordered by digest, in each (host, content) group."""
    first_page = F.min(F.struct("digest", "page"))["page"].alias("page")
    canonical_pages = outlines.groupBy("host", "content").agg(first_page)
    return outlines.join(canonical_pages, "page", "left_anti").select(
        "page", F.lit(True).alias("is_copy")
    )


def _count_pages_per_slot(layouts: DataFrame, layout_counts: DataFrame) -> DataFrame:
    """Count the distinct `pages` that contain each slot."""
    slots = layouts.join(layout_counts, _LAYOUT).withColumn(
        "slot", F.explode(F.array_distinct("slots"))
    )
    return slots.groupBy(_SLOT).agg(F.sum("count").alias("pages"))


def _count_pages_per_text(aligned_pages: DataFrame) -> DataFrame:
    """Count the distinct pages (`seen`) and total characters (`chars`) for each text in a slot.

    Within a slot, texts that appear on only one page are merged into one row with a null text.
    """
    slot_texts_sql = "transform(leaves, leaf -> struct(slots[leaf.place] AS slot, leaf.text, leaf.chars))"
    # Deduplicate by sorting: on structs, array_distinct is quadratic in a page's leaf count.
    deduplicate_sql = "filter(fills, (fill, at) -> NOT fill <=> get(fills, at - 1))"
    return (
        aligned_pages.filter("counted")
        .selectExpr("host", f"explode(array(sort_array({slot_texts_sql}))) AS fills")
        .selectExpr("host", f"inline({deduplicate_sql}) AS (slot, text, chars)")
        .groupBy(*_SLOT, "text")
        .agg(F.count("*").alias("seen"), F.sum("chars").alias("chars"))
        .groupBy(*_SLOT, F.expr("IF(seen > 1, text, NULL)").alias("text"))
        .agg(F.max("seen").alias("seen"), F.sum("chars").alias("chars"))
    )


def _compute_container_weights(
    aligned_pages: DataFrame, text_counts: DataFrame
) -> DataFrame:
    """Compute the scaled `varying` character weight and recurring leaves per page and container."""
    leaves = aligned_pages.select(
        "host", "page", "counted", "slots", F.inline("leaves")
    ).withColumns(
        {"slot": F.expr("slots[place]"), "box_slot": F.expr("slots[box_place]")}
    )
    is_constant = F.col("seen") >= CONSTANT_SHARE * F.col("pages")
    weight = F.expr(
        f"greatest(1, plain_chars * {CHAR_WEIGHT_SCALE}L DIV coalesce(seen, 1))"
    )
    return (
        leaves.join(text_counts.filter("seen > 1"), [*_SLOT, "text"], "left")
        .groupBy("host", "page", "counted", "box", "box_slot")
        .agg(
            F.sum(F.when(is_constant, 0).otherwise(weight)).alias("varying"),
            F.collect_list(F.expr("IF(seen > 1, array(leaf, seen), NULL)")).alias(
                "repeats"
            ),
        )
        .withColumnRenamed("box_slot", "slot")
    )


def _aggregate_layout_counts(
    layouts: DataFrame,
    slot_counts: DataFrame,
    text_counts: DataFrame,
    container_weights: DataFrame,
) -> DataFrame:
    """Collect the slot statistics of each layout into a JSON array."""
    varying_weights = (
        container_weights.filter("counted AND slot IS NOT NULL")
        .groupBy(*_SLOT, "page")
        .agg(F.max("varying").alias("largest"))
        .groupBy(_SLOT)
        .agg(F.sum("largest").alias("varying"))
    )
    char_counts = text_counts.groupBy(_SLOT).agg(
        F.expr("sum(IF(seen > 1, chars, 0)) AS recurring"),
        F.sum("chars").alias("chars"),
    )
    slot_stats = F.array("place", "slot", "pages", "varying", "recurring", "chars")
    return (
        layouts.select(*_LAYOUT, F.posexplode("slots").alias("place", "slot"))
        .join(
            slot_counts.join(varying_weights, _SLOT, "left").join(
                char_counts, _SLOT, "left"
            ),
            _SLOT,
            "left",
        )
        .fillna(0)
        .groupBy(_LAYOUT)
        .agg(F.to_json(F.sort_array(F.collect_list(slot_stats))).alias("slots"))
    )
