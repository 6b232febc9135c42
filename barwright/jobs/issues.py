"""Data quality reporting for loads. Issues are recorded but never block a load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.page_quality import find_page_issues
from barwright.workspace import materialize, create_work_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IssueReport:
    """Data quality issues found during a load.

    Attributes:
        path: Directory containing the report table.
        details: The report table, with one row per page and issue, plus one row per gap.
        totals: Occurrence counts by issue and detail, e.g. `("non_numeric_cell", "volume"): 3`.
    """

    path: str
    details: DataFrame
    totals: dict[tuple[str, str | None], int]


def report_issues(
    page_rows: DataFrame, gaps: DataFrame | None = None, path: str | None = None
) -> IssueReport:
    """Write issues from inspected page rows and any gaps to a new directory, and log the totals."""
    issues = find_page_issues(page_rows)
    if gaps is not None:
        gap_issues = gaps.selectExpr(
            "'missing_hour' AS issue",
            "symbol",
            "start_time",
            "end_time",
            "kind AS detail",
            "missing_hours AS occurrences",
        )
        issues = issues.unionByName(gap_issues, allowMissingColumns=True)
    path = path or create_work_folder(page_rows.sparkSession, "issues")
    details = materialize(issues, path)
    count_rows = details.groupBy("issue", "detail").agg(F.sum("occurrences")).collect()
    totals = {
        (issue, detail): count for issue, detail, count in sorted(count_rows, key=str)
    }
    if totals:
        summaries = (
            f"{' '.join(filter(None, key))}: {count}" for key, count in totals.items()
        )
        logger.warning("Issues, listed in %s: %s", path, "; ".join(summaries))
    return IssueReport(path, details, totals)
