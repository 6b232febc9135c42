"""Nearest-neighbour search for each symbol's latest range pattern in other symbols' histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.quantiles import array_mean
from barwright.models.neighbours import CANDIDATES_PER_CELL, find_nearest_neighbours
from barwright.operators.rolling import session_window_spec, trailing_values
from barwright.workspace import materialize


def extract_range_patterns(sessions: DataFrame, length: int) -> DataFrame:
    """Return each rolling window of `length` ranges with a positive mean, normalized by that mean.

    `next_ratio` is the next session's range on the same scale, or null if there is no next session.
    """
    window = session_window_spec()
    return (
        sessions.withColumns(
            {
                "ranges": trailing_values("range", length),
                "next_range": F.lead("range").over(window),
            }
        )
        .withColumn("level", array_mean("ranges"))
        .filter((F.size("ranges") == length) & (F.col("level") > 0))
        .select(
            "symbol",
            "open_time",
            F.expr("transform(ranges, x -> x / level) AS vector"),
            F.expr("next_range / level AS next_ratio"),
            F.lead("open_time").over(window).isNull().alias("is_latest"),
        )
    )


def find_analogs(
    sessions: DataFrame,
    length: int = 10,
    num_neighbours: int = 5,
    cell_candidates: int = CANDIDATES_PER_CELL,
) -> DataFrame:
    """Find the `num_neighbours` patterns from other symbols nearest to each symbol's latest one.

    Each match includes `next_ratio`, the normalized range of the session that followed it.
    """
    patterns = materialize(extract_range_patterns(sessions, length))
    queries = patterns.filter("is_latest").select("symbol", "vector")
    candidates = patterns.filter("next_ratio IS NOT NULL").select(
        "symbol", "vector", F.struct("open_time", "next_ratio").alias("payload")
    )
    return find_nearest_neighbours(
        queries, candidates, num_neighbours, cell_candidates
    ).selectExpr(
        "symbol",
        "position",
        "match_symbol",
        "payload.open_time AS match_time",
        "distance",
        "payload.next_ratio",
    )
