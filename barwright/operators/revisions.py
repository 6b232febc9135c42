"""Version history of bars (SCD Type 2), which an upsert would otherwise overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.bars import drop_null_keys, replace_nan_with_null
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.schemas import BAR_KEY, PRICE_COLUMNS
from barwright.settings import HOUR


def build_version_history(updates: DataFrame) -> DataFrame:
    """Return one row per version of each bar's prices, with its validity interval.

    A new version starts whenever an update's prices differ from those of the previously
    fetched update. `deliveries` counts the version's updates, and `is_correction` is true if
    it replaced a version that had been delivered after the bar's hour ended.
    """
    cleaned_updates = replace_nan_with_null(drop_null_keys(updates)).select(
        *BAR_KEY, "fetched_at", "update_id", *PRICE_COLUMNS
    )
    return apply_skew_aware_window(
        cleaned_updates, BAR_KEY, ["fetched_at", "update_id"], _compute_versions
    )


def _compute_versions(updates: DataFrame, ordering: WindowOps) -> DataFrame:
    window = ordering.window
    prices = F.struct(*PRICE_COLUMNS)
    flagged = ordering.sliding(
        ordering.gathered(updates).distinct(),
        before=1,
        after=1,
        begins=~prices.eqNullSafe(F.lag(prices).over(window)),
        previous_fetch=F.lag("fetched_at").over(window),
        is_last=F.lead("update_id").over(window).isNull(),
    )
    numbered = ordering.running(
        flagged,
        delivery_no=(F.sum, F.lit(1)),
        version_no=(F.sum, F.col("begins").cast("int")),
    )
    # A version ends just before the next version's first update, or with the bar's last update.
    version_bounds = ordering.sliding(
        numbered.filter("begins OR is_last"),
        after=1,
        bound=F.lead(F.struct("begins", "delivery_no", "fetched_at")).over(window),
    )
    return version_bounds.filter("begins").selectExpr(
        *BAR_KEY,
        "version_no",
        "unix_millis(fetched_at) AS valid_from",
        "IF(bound.begins, unix_millis(bound.fetched_at), NULL) AS valid_to",
        *PRICE_COLUMNS,
        "coalesce(bound.delivery_no - delivery_no, 0) + IF(bound.begins, 0, 1) AS deliveries",
        f"coalesce(unix_millis(previous_fetch) - {HOUR} >= open_time, false) AS is_correction",
    )
