"""Detect, summarise and fill gaps in hourly bars, and plan backfill requests.

Each symbol's hours are aggregated map-side into 64-bit masks, so a shuffle moves one row per
64 hours and no join against a grid of expected hours is needed. Gaps are stored as inclusive
ranges (symbol, start_time, end_time). A symbol can have at most one gap for every two hours,
which bounds their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.bars import filter_hour_aligned_bars, replace_nan_with_null
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.operators.partitioning import repartition_by_keys
from barwright.operators.series import collect_series
from barwright.schemas import PRICE_COLUMNS
from barwright.settings import HOUR, BARS_PER_PAGE

_MASK_HOURS = 64
_CHUNK_HOURS = 1_024


def split_ranges(ranges: DataFrame, hours: int) -> DataFrame:
    """Split inclusive ranges into adjacent chunks of at most `hours`, dropping empty ranges."""
    step = hours * HOUR
    chunk_starts = F.sequence("start_time", "end_time", F.lit(step).cast("long"))
    return (
        ranges.where("start_time <= end_time")
        .withColumn("start_time", F.explode(chunk_starts))
        .withColumn("end_time", F.least("end_time", F.col("start_time") + (step - 1)))
    )


def build_hourly_grid(ranges: DataFrame) -> DataFrame:
    """Expand each inclusive range into one row per hourly step, as `open_time`.

    Long ranges are split and repartitioned first, so no single task explodes a full history.
    """
    chunks = repartition_by_keys(split_ranges(ranges, _CHUNK_HOURS), *ranges.columns)
    open_times = F.sequence("start_time", "end_time", F.lit(HOUR).cast("long"))
    return chunks.withColumn("open_time", F.explode(open_times)).drop(
        "start_time", "end_time"
    )


def _mask_bit_index(time_col: str) -> Column:
    return clock.steps_between(clock.floor_to(time_col, _MASK_HOURS * HOUR), time_col)


def _mask_start(time_col: str) -> Column:
    """Return the time of bit 0, keeping the sub-hour offset so off-hour bars get separate masks."""
    return F.col(time_col) - _mask_bit_index(time_col) * HOUR


def _build_hour_masks(bars: DataFrame) -> DataFrame:
    bit_positions = bars.select(
        "symbol",
        _mask_start("open_time").alias("mask_start"),
        _mask_bit_index("open_time").alias("bit"),
    )
    return bit_positions.groupBy("symbol", "mask_start").agg(
        F.expr("bit_or(shiftleft(1L, int(bit))) AS mask")
    )


def find_contiguous_ranges(bars: DataFrame) -> DataFrame:
    """Return runs of consecutive hourly bars, split into adjacent ranges at mask boundaries."""
    # A run starts at a set bit whose next lower bit is clear. After shifting that bit down to
    # position 0, adding one clears exactly the bits of the run.
    run_length = "bit_count(coalesce(rest & ~try_add(rest, 1L), rest))"
    return (
        _build_hour_masks(bars)
        .withColumn("bit", F.expr(f"explode(sequence(0, {_MASK_HOURS - 1}))"))
        .where("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
        .withColumn("rest", F.expr("shiftrightunsigned(mask, bit)"))
        .selectExpr(
            "symbol",
            f"mask_start + bit * {HOUR}L AS start_time",
            f"mask_start + (bit + {run_length} - 1) * {HOUR}L AS end_time",
        )
    )


def find_gaps(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the maximal runs of expected hours that have no bar.

    Args:
        bars: Any DataFrame with `symbol` and `open_time` columns.
        ranges: One inclusive range per symbol. Bars are expected at hourly steps from its
            start; bars not aligned to those steps are ignored.

    Returns:
        symbol, start_time, end_time, missing_hours and `kind`: "leading", "inner", "trailing"
        or "whole", depending on which ends of the range the gap includes.
    """
    expected_ranges = ranges.where("start_time <= end_time").select(
        "symbol",
        F.col("start_time").alias("first_hour"),
        clock.floor_to("end_time", HOUR, F.col("start_time")).alias("last_hour"),
    )
    runs = (
        find_contiguous_ranges(bars)
        .join(expected_ranges, "symbol")
        .where(clock.is_whole_hour(F.col("start_time") - F.col("first_hour")))
        .where("end_time >= first_hour AND start_time <= last_hour")
    )
    # Add a sentinel run just past the end of each range so that trailing gaps are detected.
    sentinel = F.col("last_hour") + HOUR
    runs = runs.unionByName(
        expected_ranges.withColumns({"start_time": sentinel, "end_time": sentinel})
    )
    previous_end = F.lag("end_time").over(
        Window.partitionBy("symbol").orderBy("start_time")
    )
    gaps = runs.withColumns(
        {
            "start_time": F.coalesce(previous_end + HOUR, "first_hour"),
            "end_time": F.col("start_time") - HOUR,
        }
    ).where("start_time <= end_time")
    is_leading = F.expr("start_time = first_hour")
    is_trailing = F.expr("end_time = last_hour")
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    gap_hours = clock.hour_count("start_time", "end_time")
    return gaps.select(
        "symbol",
        "start_time",
        "end_time",
        gap_hours.alias("missing_hours"),
        kind.alias("kind"),
    )


def missing_hours(gaps: DataFrame) -> DataFrame:
    """Return one row per missing hour, as epoch milliseconds and as UTC wall-clock time."""
    return build_hourly_grid(gaps.select("symbol", "start_time", "end_time")).select(
        "symbol",
        F.col("open_time").alias("missing_ms"),
        clock.wall_time("open_time").alias("missing_time"),
    )


def summarise_gaps(gaps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return gap counts and bounds per symbol. Counts are zero for symbols without gaps."""
    gap_stats = gaps.groupBy("symbol").agg(
        F.sum("missing_hours").alias("missing_hours"),
        F.count("*").alias("gaps"),
        F.max("missing_hours").alias("longest_gap"),
        F.min("start_time").alias("first_missing"),
        F.max("end_time").alias("last_missing"),
    )
    expected_hours = clock.hour_count("start_time", "end_time").alias("expected_hours")
    summary = ranges.select("symbol", expected_hours).join(gap_stats, "symbol", "left")
    return summary.fillna(0, ["missing_hours", "gaps", "longest_gap"])


def _build_gap_masks(gaps: DataFrame) -> DataFrame:
    """Return one row per gap and overlapping mask, with the missing hours set in `gap_mask`."""
    step = F.lit(_MASK_HOURS * HOUR).cast("long")
    mask_starts = F.sequence(_mask_start("start_time"), "end_time", step)
    first_bit = f"int(greatest((start_time - mask_start) div {HOUR}, 0))"
    last_bit = f"int(least((end_time - mask_start) div {HOUR}, {_MASK_HOURS - 1}))"
    gap_mask = F.expr(f"shiftleft(-1L, {first_bit}) & ~shiftleft(-2L, {last_bit})")
    return gaps.withColumn("mask_start", F.explode(mask_starts)).withColumn(
        "gap_mask", gap_mask
    )


def with_repairable_hours(gaps: DataFrame, candidate_bars: DataFrame) -> DataFrame:
    """Add `repairable_hours`, the number of hours in each gap that `candidate_bars` covers."""
    return (
        _build_gap_masks(gaps)
        .join(_build_hour_masks(candidate_bars), ["symbol", "mask_start"], "left")
        .groupBy(*gaps.columns)
        .agg(
            F.expr("sum(bit_count(coalesce(mask, 0L) & gap_mask)) AS repairable_hours")
        )
    )


def filter_bars_in_gaps(bars: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the bars that open exactly on one of their symbol's missing hours."""
    join_keys = ["symbol", "mask_start"]
    gap_masks = (
        _build_gap_masks(gaps)
        .groupBy(*join_keys)
        .agg(F.bit_or("gap_mask").alias("gap_mask"))
    )
    return (
        bars.withColumn("mask_start", _mask_start("open_time"))
        .join(gap_masks, join_keys)
        .where(F.getbit("gap_mask", _mask_bit_index("open_time").cast("int")) == 1)
        .select(*bars.columns)
    )


def _cover_gaps_with_requests(
    gaps: Iterable[tuple[int, int]], hours: int
) -> list[list[int]]:
    """Greedily cover time-sorted gaps, returning [start, end, missing hours] per request."""
    requests: list[list[int]] = []
    for start, end in gaps:
        while start <= end:
            if not requests or start >= requests[-1][0] + hours * HOUR:
                requests.append([start, start, 0])
            request = requests[-1]
            request[1] = min(end, request[0] + (hours - 1) * HOUR)
            request[2] += (request[1] - start) // HOUR + 1
            start = request[1] + HOUR
    return requests


def plan_requests(gaps: DataFrame, hours: int = BARS_PER_PAGE) -> DataFrame:
    """Plan the fewest requests of at most `hours` that cover each symbol's gaps.

    Each request starts at the earliest uncovered hour and so depends on the previous request.
    A symbol's gaps are therefore processed sequentially, in a single pass.
    """
    columns = ["symbol", "request_no", "start_time", "end_time", "missing_hours"]

    def plan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            requests = [
                (symbol, request_no, *request)
                for symbol, starts, ends in batch.itertuples(index=False)
                for request_no, request in enumerate(
                    _cover_gaps_with_requests(zip(starts, ends), hours), start=1
                )
            ]
            yield pd.DataFrame(requests, columns=columns)

    return collect_series(gaps, "start_time", "end_time").mapInPandas(
        plan_partition,
        "symbol string, request_no int, start_time long, end_time long, missing_hours long",
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill an hourly series from each symbol's first hour-aligned bar through its last.

    Missing hours are flagged as `filled`, with the last known close as all four prices and
    zero volume. Prices never come from a later bar, which avoids look-ahead bias.
    """
    is_filled = F.col("hours_since_bar") > 0

    def fill_column(name: str, fill_value: Column) -> Column:
        return F.when(is_filled, fill_value).otherwise(F.col(name)).alias(name)

    def forward_fill(series: DataFrame, window_ops: WindowOps) -> DataFrame:
        known_close = F.when(
            F.col("close_price").isNotNull(), F.struct("open_time", "close_price")
        )
        series = window_ops.running(series, last_known=(F.max, known_close))
        next_open_time = F.lead("open_time").over(window_ops.window)
        series = window_ops.sliding(series, after=1, next_time=next_open_time)
        gap_hours = F.coalesce(
            clock.steps_between("open_time", "next_time") - 1, F.lit(0)
        )
        chunk_starts = F.sequence(F.lit(0).cast("long"), gap_hours, F.lit(_CHUNK_HOURS))
        chunks = series.withColumn("piece", F.explode(chunk_starts))
        hour_offsets = F.sequence(
            "piece", F.least(F.col("piece") + (_CHUNK_HOURS - 1), gap_hours)
        )
        return chunks.withColumn("hours_since_bar", F.explode(hour_offsets)).select(
            "symbol",
            (F.col("open_time") + F.col("hours_since_bar") * HOUR).alias("open_time"),
            *(
                fill_column(name, F.col("last_known.close_price"))
                for name in PRICE_COLUMNS
            ),
            fill_column("volume", F.lit(0.0)),
            is_filled.alias("filled"),
            "hours_since_bar",
        )

    hourly_bars = replace_nan_with_null(
        filter_hour_aligned_bars(bars).select(
            "symbol", "open_time", *PRICE_COLUMNS, "volume"
        )
    )
    return apply_skew_aware_window(hourly_bars, ["symbol"], ["open_time"], forward_fill)


def compute_hourly_coverage(bars: DataFrame) -> DataFrame:
    """Count, per hour, the active symbols and how many of them are missing a bar.

    A symbol is active from its first hour-aligned bar through its last. Each run and gap
    emits a +1 delta at its start and a -1 delta after its end. Ranges restart in every block
    of hours they cross, so the running sums can be partitioned by block without a global sort.
    """
    hourly_bars = filter_hour_aligned_bars(bars)
    block_ms = _CHUNK_HOURS * HOUR
    next_start = F.lead("start_time").over(
        Window.partitionBy("symbol").orderBy("start_time")
    )
    intervals = (
        find_contiguous_ranges(hourly_bars)
        .withColumns({"next_start": next_start, "after": F.col("end_time") + HOUR})
        .selectExpr(
            "stack(2, start_time, after, 0, after, next_start, 1) AS (since, until, gap)"
        )
        .where("since < until")
    )
    block_starts = F.sequence(
        clock.floor_to("since", block_ms), F.col("until") - 1, F.lit(block_ms)
    )
    deltas = (
        intervals.withColumn("block", F.explode(block_starts))
        .selectExpr(
            "block",
            "stack(2, greatest(since, block), 1, gap, IF(since >= block, gap, 0),"
            " until, -1, -gap, 0) AS (open_time, active, missing, newly_missing)",
        )
        .where(F.col("open_time") < F.col("block") + block_ms)
        .groupBy("open_time")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("active", "missing", "newly_missing")
            )
        )
    )
    time_range = hourly_bars.selectExpr(
        "min(open_time) AS start_time", "max(open_time) AS end_time"
    )
    running_window = Window.partitionBy(clock.floor_to("open_time", block_ms)).orderBy(
        "open_time"
    )
    return (
        build_hourly_grid(time_range)
        .join(deltas, "open_time", "left")
        .fillna(0)
        .select(
            "open_time",
            F.sum("active").over(running_window).alias("active_symbols"),
            F.sum("missing").over(running_window).alias("missing_symbols"),
            "newly_missing",
        )
        .withColumn("missing_share", F.try_divide("missing_symbols", "active_symbols"))
    )
