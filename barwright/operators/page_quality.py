"""Data quality checks on feed responses: unreadable pages, parse failures and pagination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.pages import PAGE_KEY, page_rows
from barwright.schemas import BAR_FIELDS
from barwright.settings import HOUR, BARS_PER_PAGE


def _parse_failure_flags() -> dict[str, Column]:
    """Return a flag per bar field that is true when its raw cell is non-null and non-numeric."""
    return {
        name: F.expr(f"cells[{index}] IS NOT NULL AND {name} IS NULL")
        for index, name in enumerate(BAR_FIELDS)
    }


def inspect_page_rows(pages: DataFrame) -> DataFrame:
    """Return page rows with the raw cells replaced by `failed_fields`, a comma-separated list."""
    failed_fields = (
        F.when(is_failed, name) for name, is_failed in _parse_failure_flags().items()
    )
    return (
        page_rows(pages)
        .withColumn("failed_fields", F.concat_ws(",", *failed_fields))
        .drop("cells")
    )


def find_page_issues(inspected_rows: DataFrame) -> DataFrame:
    """Return one row per page and issue in `inspect_page_rows` output, with its `occurrences`.

    `issue` is "unreadable_page" (`detail` is the status), "skipped_row" for rows that are not
    bars, or "non_numeric_cell" (`detail` is the field). Duplicate pages are counted once.
    """
    is_unreadable = ~F.col("readable")
    is_skipped = F.expr("position IS NOT NULL AND open_time IS NULL")
    has_non_numeric = F.col("failed_fields") != ""
    status = F.coalesce(F.concat(F.lit("status "), "http_status"), F.lit("no reply"))
    issue_details = {
        "unreadable_page": F.when(is_unreadable, status),
        "skipped_row": F.when(is_skipped, ""),
        "non_numeric_cell": F.when(has_non_numeric, F.col("failed_fields")),
    }
    page_columns = ["symbol", *PAGE_KEY, "start_time", "end_time"]
    issues = (
        inspected_rows.filter(is_unreadable | is_skipped | has_non_numeric)
        .withColumns(issue_details)
        .unpivot([*page_columns, "position"], list(issue_details), "issue", "details")
        .select(
            "issue",
            *page_columns,
            F.explode(F.split("details", ",")).alias("detail"),
            "position",
        )
        .withColumn("detail", F.nullif("detail", F.lit("")))
    )
    # A page has at most 1,000 positions, so the collected set stays small.
    positions = F.collect_set(F.coalesce("position", F.lit(0)))
    return issues.groupBy(*issues.columns[:-1]).agg(
        F.size(positions).cast("long").alias("occurrences")
    )


def count_parse_failures(pages: DataFrame) -> DataFrame:
    """Count total, null and non-numeric cells, and pages with failures, per symbol and field."""
    failure_flags = _parse_failure_flags()
    counts = {"cells": F.count("cells")}
    for index, name in enumerate(BAR_FIELDS):
        counts[f"null_{name}"] = F.expr(
            f"count_if(cells IS NOT NULL AND cells[{index}] IS NULL)"
        )
        counts[f"failed_{name}"] = F.count_if(failure_flags[name])
    # Duplicate pages are identical, so dividing by the number of copies deduplicates the
    # counts without shuffling response bodies.
    per_page = (
        page_rows(pages)
        .groupBy("symbol", *PAGE_KEY)
        .agg(
            F.expr("count_if(position = 0) AS copies"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .filter("cells > 0")
    )
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.expr("sum(cells div copies) AS cells"),
            F.expr(f"sum(null_{name} div copies) AS null_cells"),
            F.expr(f"sum(failed_{name} div copies) AS failed_cells"),
            F.expr(f"count_if(failed_{name} > 0) AS failed_pages"),
        )
        for name in BAR_FIELDS
    ]
    per_symbol = per_page.groupBy("symbol").agg(F.array(*field_stats).alias("fields"))
    return per_symbol.select("symbol", F.inline("fields"))


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Classify each paginated fetch and count its pages, bars and duplicate bars.

    The outcome is "failed" if any page is unreadable. Otherwise it is "complete" if the
    request after the last page would start beyond the end of the range, and "short" if not.
    """
    distinct_rows = (
        page_rows(pages)
        .select(
            "symbol",
            *PAGE_KEY,
            "start_time",
            "end_time",
            "readable",
            "position",
            "open_time",
        )
        .distinct()
    )
    fetches = distinct_rows.groupBy("fetch_id", "symbol").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS page_count"),
        F.expr("count_if(NOT readable) AS failed_pages"),
        F.expr("count_if(readable AND position IS NULL) AS empty_pages"),
        F.count("open_time").alias("bars"),
        (F.count("open_time") - F.count_distinct("open_time")).alias("repeated_bars"),
        F.max(F.struct("page_no", "open_time", "start_time", "end_time")).alias("last"),
    )
    last_row = F.col("last")
    reached_end = F.coalesce(
        last_row["open_time"] > last_row["end_time"] - HOUR,
        last_row["start_time"] > last_row["end_time"] - BARS_PER_PAGE * HOUR,
    )
    outcome = (
        F.when(F.col("failed_pages") > 0, "failed")
        .when(reached_end, "complete")
        .otherwise("short")
    )
    return fetches.withColumn("outcome", outcome).drop("last")
