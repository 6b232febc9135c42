"""Batch evaluation of a request log, with each response computed as of its request time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.bars import drop_null_keys, replace_nan_with_null
from barwright.operators.ordered import WindowOps, apply_skew_aware_window
from barwright.operators.sessions import price_aggregates, with_move_and_range
from barwright.schemas import BAR_KEY, PRICE_COLUMNS
from barwright.settings import (
    DAY,
    DEFAULT_HISTORY_DAYS,
    DEFAULT_RULES,
    MAX_HISTORY_DAYS,
    SessionRules,
)
from barwright.workspace import materialize

HISTORY_ENDPOINT = "/statistics"
LIVE_ENDPOINT = "/today"

# Number of consecutive sessions per block in the range join.
_BLOCK_SESSIONS = 16


def with_request_time_bounds(
    requests: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Derive each request's local date and time, and the time bounds used for loads and reads."""
    request_time = F.col("clock_ms")
    return (
        requests.select("request_id", F.unix_millis("requested_at").alias("clock_ms"))
        .distinct()
        .withColumns(
            {
                "local_iso": clock.local_iso(request_time, rules),
                "local_date": clock.local_date(request_time, rules),
                "session_start": clock.session_start(request_time, rules),
                "last_completed_hour": clock.last_completed_hour(request_time),
                "history_start": clock.default_history_start(request_time, rules),
            }
        )
        .withColumns(
            {
                "expected_hours": clock.hour_count(
                    "history_start", "last_completed_hour"
                ),
                "live_start": clock.live_context_start(request_time, rules),
            }
        )
    )


def parse_days(text: Column) -> Column:
    """Parse the `days` parameter: the default if absent, otherwise null unless an integer from 1 to 365."""
    days = F.regexp_extract(text, r"\A0*+([0-9]{1,3})\z", 1).try_cast("int")
    return F.when(text.isNull(), DEFAULT_HISTORY_DAYS).when(
        days <= MAX_HISTORY_DAYS, days
    )


def answer_history_requests(
    requests: DataFrame, sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each history request and summarise its matching sessions.

    Requests are deduplicated by symbol, session and `days`, so each result is computed once.
    A hot symbol therefore causes no skew until the final join, where adaptive query execution
    splits the skewed partitions. That requires both sides of the join to come directly from
    a shuffle, which is why the results are materialized first.
    """
    query_keys = ["symbol", "cutoff", "days_asked"]
    history_requests = (
        requests.filter(F.col("endpoint") == HISTORY_ENDPOINT)
        .select(
            "request_id",
            "symbol",
            clock.session_start(F.unix_millis("requested_at"), rules).alias("cutoff"),
            parse_days(F.col("days_text")).alias("days_asked"),
        )
        .distinct()
    )
    results = materialize(
        _join_prior_sessions(
            history_requests.select(*query_keys).dropna().distinct(), sessions
        )
        .groupBy(*query_keys)
        .agg(
            F.count("*").alias("session_count"),
            F.max("open_time").alias("newest_open"),
            F.min("open_time").alias("oldest_open"),
            F.avg("range").alias("mean_range"),
            F.max_by("volatility", "open_time").alias("newest_volatility"),
        )
    )
    return history_requests.join(results, query_keys, "left").selectExpr(
        "request_id",
        "IF(days_asked IS NULL, 'invalid', 'ok') AS outcome",
        "days_asked",
        "IF(days_asked IS NULL, NULL, coalesce(session_count, 0)) AS session_count",
        "newest_open",
        "oldest_open",
        "mean_range",
        "newest_volatility",
    )


def _join_prior_sessions(queries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each query to its symbol's last `days_asked` sessions before `cutoff`.

    Queries and sessions are unioned into one timeline to count the sessions before each query.
    This turns "the last N sessions" into a range of session numbers. The range join is then
    bucketed by block, so each query is matched against few sessions outside its range.
    """
    timeline = queries.withColumn("open_time", F.col("cutoff") - 1).unionByName(
        sessions.select(*BAR_KEY, "volatility", "range"), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("open_time")
    numbered = timeline.withColumn(
        "session_no", F.count_if(F.col("cutoff").isNull()).over(cumulative_window)
    )
    numbered = materialize(numbered)
    numbered_sessions = numbered.filter("cutoff IS NULL").selectExpr(
        *BAR_KEY,
        "volatility",
        "range",
        "session_no",
        f"session_no div {_BLOCK_SESSIONS} AS block",
    )
    query_ranges = numbered.filter("cutoff IS NOT NULL AND session_no > 0").selectExpr(
        *queries.columns,
        "greatest(session_no - days_asked + 1, 1) AS first_no",
        "session_no AS last_no",
    )
    blocks_expr = f"explode(sequence(first_no div {_BLOCK_SESSIONS}, last_no div {_BLOCK_SESSIONS}))"
    return (
        query_ranges.withColumn("block", F.expr(blocks_expr))
        .join(numbered_sessions, ["symbol", "block"])
        .filter("session_no BETWEEN first_no AND last_no")
    )


def answer_live_requests(
    requests: DataFrame, updates: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the current session's prices for each live request, as of the request time.

    Joining a hot symbol's requests directly to its updates would explode the row count. This
    uses an as-of join instead: each request adds one probe row to the timeline of each bar in
    its session, and a running maximum forward-fills the latest version onto every probe.
    """
    live_requests = (
        requests.filter(F.col("endpoint") == LIVE_ENDPOINT)
        .select(
            "request_id",
            "symbol",
            F.col("requested_at").alias("moment"),
            clock.session_start(F.unix_millis("requested_at"), rules).alias(
                "session_start"
            ),
        )
        .distinct()
    )
    bar_session_start = clock.session_start("open_time", rules)
    visible_updates = replace_nan_with_null(drop_null_keys(updates)).filter(
        F.unix_millis("fetched_at") - DAY < bar_session_start
    )
    bars = visible_updates.select(
        *BAR_KEY, bar_session_start.alias("session_start")
    ).distinct()
    probes = (
        live_requests.join(bars, ["symbol", "session_start"])
        .filter("open_time <= unix_millis(moment)")
        .select(*BAR_KEY, "moment", "request_id")
    )
    versions = visible_updates.select(
        *BAR_KEY,
        F.col("fetched_at").alias("moment"),
        F.struct("fetched_at", "update_id", *PRICE_COLUMNS).alias("version"),
    )

    def forward_fill_versions(timeline: DataFrame, window_ops: WindowOps) -> DataFrame:
        filled = window_ops.running(
            window_ops.gathered(timeline).distinct(), shown=(F.max, F.col("version"))
        )
        matched_probes = filled.filter("request_id IS NOT NULL AND shown IS NOT NULL")
        return matched_probes.select("request_id", "open_time", "shown.*")

    # Versions have a null request_id, so they sort before probes with the same timestamp.
    timeline = versions.unionByName(materialize(probes), allowMissingColumns=True)
    as_of_bars = apply_skew_aware_window(
        timeline, BAR_KEY, ["moment", "request_id"], forward_fill_versions
    )
    aggregates = {"bars": F.count("*")} | price_aggregates()
    results = as_of_bars.groupBy("request_id").agg(
        *(c.alias(name) for name, c in aggregates.items())
    )
    responses = live_requests.select("request_id", "session_start").join(
        results, "request_id", "left"
    )
    return with_move_and_range(responses.fillna(0, ["bars"]))
