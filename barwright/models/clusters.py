"""K-means clustering of symbols by their hourly volatility profiles."""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.analytics.intraday import relative_bar_range
from barwright.functions import clock
from barwright.functions.quantiles import array_mean
from barwright.operators.bars import filter_valid_ohlc
from barwright.operators.percentiles import compute_exact_percentiles
from barwright.operators.series import sum_over_batches
from barwright.settings import DEFAULT_RULES, SessionRules
from barwright.workspace import materialize

_HOURS_PER_DAY = 24

# K-means stops once at most this fraction of symbols would be reassigned.
_CONVERGENCE_THRESHOLD = 0.005


@dataclass(frozen=True)
class ClusteringResult:
    """Each symbol's cluster and centroid distance, and each cluster's size and mean profile."""

    members: DataFrame
    clusters: DataFrame


def compute_hourly_profiles(
    bars: DataFrame, min_bars: int = 10, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each symbol's median relative bar range by local hour, normalized to a mean of one.

    A symbol needs at least `min_bars` valid bars in every hour. `peak_hour` is the hour with the
    highest median.
    """
    bar_ranges = filter_valid_ohlc(bars).select(
        "symbol",
        clock.local_hour("open_time", rules).alias("hour"),
        relative_bar_range().alias("value"),
    )
    medians = compute_exact_percentiles(
        bar_ranges, ["symbol", "hour"], "value", {"median": 0.5}, count="bars"
    )
    return (
        medians.where(F.col("bars") >= min_bars)
        .groupBy("symbol")
        .agg(F.expr("sort_array(collect_list(struct(hour, median))).median AS medians"))
        .withColumn("level", array_mean("medians"))
        .where((F.size("medians") == _HOURS_PER_DAY) & (F.col("level") > 0))
        .selectExpr(
            "symbol",
            "int(array_position(medians, array_max(medians)) - 1) AS peak_hour",
            "transform(medians, median -> median / level) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> ClusteringResult:
    """Cluster profiles with k-means, initialized from equal-width buckets of `peak_hour`.

    Every iteration that reassigns a symbol lowers the sum of squared distances, so the algorithm
    always converges and the result is no worse than the initial assignment. No random seed is needed.
    """
    profiles = materialize(profiles)
    previous, centres = None, None
    for iteration in itertools.count():
        compute_stats = functools.partial(
            _compute_cluster_stats,
            centres=centres,
            previous=previous,
            clusters=clusters,
        )
        stats = sum_over_batches(
            profiles, compute_stats, (clusters, _HOURS_PER_DAY + 2)
        )
        sums = stats[:, :_HOURS_PER_DAY]
        sizes = stats[:, -2:-1]
        num_reassigned = stats[:, -1].sum()
        if iteration and num_reassigned <= _CONVERGENCE_THRESHOLD * sizes.sum():
            break
        means = np.divide(sums, sizes, out=np.full_like(sums, np.inf), where=sizes > 0)
        previous, centres = centres, means

    # At this point, `centres` holds the means of the clusters assigned using `previous`.
    def assign_batch(batch: pd.DataFrame) -> pd.DataFrame:
        cluster_ids = _assign_clusters(batch, previous, clusters)
        distance = np.linalg.norm(
            np.stack(batch["profile"]) - centres[cluster_ids], axis=1
        )
        return batch.assign(cluster_id=cluster_ids, distance=distance)

    assignments = profiles.mapInPandas(
        lambda batches: map(assign_batch, batches),
        f"{profiles.schema.toDDL()}, cluster_id int, distance double",
    )
    mean_profile = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(_HOURS_PER_DAY))
    )
    summary = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("symbols"), mean_profile.alias("mean_profile")
    )
    return ClusteringResult(assignments.drop("profile"), summary)


def _assign_clusters(
    batch: pd.DataFrame, centres: np.ndarray | None, clusters: int
) -> np.ndarray:
    """Assign each profile to its nearest centroid, or its peak-hour bucket if `centres` is None."""
    if centres is None:
        return batch["peak_hour"].to_numpy() * clusters // _HOURS_PER_DAY
    return np.linalg.norm(np.stack(batch["profile"])[:, None] - centres, axis=2).argmin(
        axis=1
    )


def _compute_cluster_stats(
    batch: pd.DataFrame,
    centres: np.ndarray | None,
    previous: np.ndarray | None,
    clusters: int,
) -> np.ndarray:
    """Return each cluster's profile sum, member count and number of newly assigned members."""
    cluster_ids = _assign_clusters(batch, centres, clusters)
    is_reassigned = cluster_ids != _assign_clusters(batch, previous, clusters)
    row_stats = np.column_stack(
        [np.stack(batch["profile"]), np.ones(len(batch)), is_reassigned]
    )
    return np.eye(clusters)[cluster_ids].T @ row_stats
