"""DuckDB reference queries for the exact results of `barwright.plans.reports`."""

from barwright.plans import shared_sql as sql

_REQUESTS = (
    "(SELECT DISTINCT *, epoch_us(requested_at) // 1000 AS clock_ms FROM read_requests)"
)

CLOCK_BOUNDS = f"""
SELECT request_id, clock_ms,
    strftime({sql.to_moscow_time("clock_ms")}, '%Y-%m-%dT%H:%M:%S+03:00') AS moscow_iso,
    {sql.to_moscow_time("clock_ms")}::DATE AS moscow_date,
    {sql.period_start("clock_ms")} AS session_start,
    epoch_ms(date_trunc('hour', epoch_ms(clock_ms)) - INTERVAL 1 HOUR) AS last_completed_hour,
    epoch_ms(make_timestamp(year({sql.to_moscow_time("last_completed_hour")}) - 2, 12, 31, 8, 0, 0))
        AS history_start,
    (last_completed_hour - history_start) // {sql.HOUR} + 1 AS expected_hours,
    epoch_ms(epoch_ms(clock_ms)::DATE - 40 + INTERVAL 8 HOUR) AS live_start
FROM {_REQUESTS}
"""

STATISTICS_REQUESTS = f"""
WITH asked AS (
    SELECT *, CASE WHEN days_text IS NULL THEN 30
        WHEN regexp_full_match(days_text, '[0-9]+') AND try_cast(days_text AS INT) BETWEEN 1 AND 365
        THEN try_cast(days_text AS INT) END AS days_asked
    FROM {_REQUESTS} WHERE endpoint = '/statistics'
), answers AS (
    SELECT request_id, open_time, volatility, "range" FROM asked JOIN {sql.SESSIONS} USING (symbol)
    WHERE open_time + {sql.DAY} <= clock_ms
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY open_time DESC) <= days_asked
)
SELECT request_id, IF(days_asked IS NULL, 'invalid', 'ok') AS outcome, days_asked,
    IF(days_asked IS NULL, NULL, count(open_time)) AS session_count,
    max(open_time) AS newest_open, min(open_time) AS oldest_open, avg("range") AS mean_range,
    arg_max(volatility, open_time) AS newest_volatility
FROM asked LEFT JOIN answers USING (request_id)
GROUP BY request_id, days_asked
"""

LIVE_REQUESTS = f"""
WITH asked AS (
    SELECT *, {sql.period_start("clock_ms")} AS session_start
    FROM {_REQUESTS} WHERE endpoint = '/today'
), shown AS (
    SELECT request_id, open_time, {sql.PRICES}
    FROM asked JOIN (SELECT *, {sql.SESSION_START} AS session_start FROM {sql.UPDATES})
        USING (symbol, session_start)
    WHERE fetched_at <= requested_at AND open_time <= clock_ms
    QUALIFY row_number()
        OVER (PARTITION BY request_id, open_time ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT *, {sql.MOVE_AND_RANGE} FROM (
    SELECT request_id, session_start, count(open_time) AS bars, {sql.PRICE_AGGREGATES}
    FROM asked LEFT JOIN shown USING (request_id) GROUP BY ALL
)
"""


def _ohlc_as_of_each_bar(window_start: str) -> str:
    """Aggregate OHLC per symbol from `window_start` through each bar's open time (`moment`)."""
    return f"""(
        SELECT symbol, moment AS open_time, {sql.PRICES}, {sql.MOVE_AND_RANGE}, bars FROM (
            SELECT symbol, moment, count(*) AS bars, {sql.PRICE_AGGREGATES}
            FROM (
                SELECT symbol, open_time AS moment,
                    unnest([{sql.SESSION_START}, {sql.SESSION_START} - {sql.DAY}]) AS nearby
                FROM hourly_bars
            ) JOIN (SELECT *, {sql.SESSION_START} AS nearby FROM {sql.BARS}) USING (symbol, nearby)
            WHERE open_time BETWEEN {window_start} AND moment GROUP BY ALL
        )
    )"""


TRAILING_DAY_RANGE = f"SELECT * FROM {_ohlc_as_of_each_bar(f'moment - {sql.DAY} + 1')}"

_RUNNING_STATISTICS = ", ".join(
    f"IF(len({prefix}) >= {size - 1},"
    f' {aggregate.format(f"{prefix}[-{size - 1}:] || [running.{metric}]")}, NULL)'
    f" AS {prefix}_{name}_{size}"
    for prefix, metric in (("vol", "volatility"), ("ran", "range"))
    for size in (7, 30)
    for name, aggregate in (
        ("ma", "list_avg({})"),
        ("median", "list_median({})"),
        ("p90", "list_aggregate({}, 'quantile_cont', 0.9)"),
    )
)

LIVE_SESSION_HISTORY = f"""
SELECT symbol, open_time, session_start, volatility, "range", {_RUNNING_STATISTICS}
FROM (
    SELECT *, {sql.SESSION_START} AS session_start FROM {_ohlc_as_of_each_bar(sql.period_start("moment"))}
    WHERE {sql.HAS_PRICES}
) running JOIN (
    SELECT symbol, open_time AS session_start,
        list(volatility) OVER earlier AS vol, list("range") OVER earlier AS ran
    FROM {sql.SESSIONS}
    WINDOW earlier AS ({sql.BY_SYMBOL} ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING)
) USING (symbol, session_start)
"""

_SESSIONS_BY_HOUR = sql.aggregate_ohlc(
    f"(SELECT *, unnest(generate_series(0, 23))::INT AS open_hour FROM {sql.BARS})",
    start=sql.period_start("open_time", origin=f"(open_hour - 3) * {sql.HOUR}"),
    keys="symbol, open_hour",
)

OPENING_HOUR_COMPARISON = f"""
SELECT symbol, open_hour, count(*) AS sessions, avg(volatility) AS mean_volatility,
    avg("range") AS mean_range, median("range") AS median_range, max("range") AS max_range
FROM {_SESSIONS_BY_HOUR} GROUP BY ALL
"""

INTRADAY_PROFILE = f"""
WITH placed AS (
    SELECT symbol, isodow({sql.to_moscow_time("open_time")})::INT AS d,
        hour({sql.to_moscow_time("open_time")})::INT AS h, (high_price - low_price) / open_price AS x
    FROM {sql.VALID_OHLC_BARS}
)
SELECT cells.*, mean_value / nullif(overall, 0) AS intensity
FROM (
    SELECT symbol, coalesce(d, -1) AS day_of_week, coalesce(h, -1) AS hour_of_day,
        count(*) AS bars, avg(x) AS mean_value
    FROM placed GROUP BY symbol, CUBE (d, h)
) cells JOIN (SELECT symbol, avg(x) AS overall FROM placed GROUP BY symbol) USING (symbol)
"""

RANGE_BUILD_UP = f"""
SELECT symbol, hours_elapsed, count(*) AS sessions,
    avg((high - low) / (top - bottom)) AS mean_share,
    median((high - low) / (top - bottom)) AS median_share,
    count(*) FILTER (high = top) AS high_in_place, count(*) FILTER (low = bottom) AS low_in_place
FROM (
    SELECT symbol, count(*) OVER so_far::INT AS hours_elapsed, count(*) OVER whole AS size,
        max(high_price) OVER so_far AS high, min(low_price) OVER so_far AS low,
        max(high_price) OVER whole AS top, min(low_price) OVER whole AS bottom
    FROM {sql.VALID_OHLC_BARS} WHERE open_time % {sql.HOUR} = 0
    WINDOW whole AS (PARTITION BY symbol, {sql.SESSION_START}), so_far AS (whole ORDER BY open_time)
)
WHERE size = 24 AND top > bottom GROUP BY ALL
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, period AS open_time, count(*) AS bars, sqrt(sum(r * r)) AS realized,
    sqrt(coalesce(sum(r * r) FILTER (r < 0), 0)) AS downside,
    sqrt(sum(ln(high_price / low_price) ** 2 / (4 * ln(2)))) AS range_based,
    max(r * r) / nullif(sum(r * r), 0) AS largest_share
FROM (SELECT *, {sql.SESSION_START} AS period, ln(close_price / open_price) AS r FROM {sql.VALID_OHLC_BARS})
GROUP BY symbol, period
"""


def _with_trailing_window(metric: str, size: int = 30) -> str:
    """Add the metric as `y` and its previous `size` values as `earlier`; drop partial windows."""
    return f"""(
        SELECT *, '{metric}' AS metric, {size} AS window_size, "{metric}" AS y,
            list("{metric}")
                OVER ({sql.BY_SYMBOL} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING) AS earlier
        FROM {sql.SESSIONS} QUALIFY len(earlier) = {size}
    )"""


def _trailing_percentile(percentile: int) -> str:
    return f"list_aggregate(earlier, 'quantile_cont', {percentile / 100})"


SESSION_BANDS = f"""
SELECT symbol, open_time, metric, y AS metric_value,
    {", ".join(f"{_trailing_percentile(k)} AS p{k}" for k in (10, 25, 75, 90))},
    CASE WHEN {sql.greater_with_tolerance("y", "p90")} THEN 'extreme' WHEN {sql.greater_with_tolerance("y", "p75")} THEN 'high'
        WHEN {sql.greater_with_tolerance("p10", "y")} THEN 'quiet' WHEN {sql.greater_with_tolerance("p25", "y")} THEN 'low'
        ELSE 'normal' END AS band,
    len(list_filter(earlier, lambda x: {sql.greater_with_tolerance("y", "x")}))::INT AS exceeded
FROM ({_with_trailing_window("volatility")} UNION ALL {_with_trailing_window("range")})
"""

_REGIMES = f"""(
    SELECT symbol, open_time, y, CASE WHEN {sql.greater_with_tolerance("y", _trailing_percentile(75))} THEN 'high'
        WHEN {sql.greater_with_tolerance(_trailing_percentile(25), "y")} THEN 'low' ELSE 'normal' END AS regime,
        row_number() OVER ({sql.BY_SYMBOL}) AS place
    FROM {_with_trailing_window("range")}
)"""

REGIME_STREAKS = f"""
SELECT symbol, min(open_time) AS start_time, max(open_time) AS end_time, regime,
    count(*) AS sessions, max(y) AS max_range,
    lead(regime) OVER (PARTITION BY symbol ORDER BY min(open_time)) AS next_regime
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, regime ORDER BY open_time) AS streak
    FROM {_REGIMES}
)
GROUP BY symbol, regime, streak
"""

REGIME_TRANSITIONS = f"""
WITH regimes AS {_REGIMES}, cells AS (
    FROM unnest([1, 5]) h(horizon), unnest(['low', 'normal', 'high']) f(from_regime),
        unnest(['low', 'normal', 'high']) t(to_regime)
), moves AS (
    SELECT a.symbol, b.place - a.place AS steps, a.regime AS source, b.regime AS target
    FROM regimes a JOIN regimes b ON a.symbol = b.symbol AND b.place - a.place IN (1, 5)
)
SELECT horizon, from_regime, to_regime, count(symbol) AS pairs,
    count(symbol) / nullif(sum(count(symbol)) OVER (PARTITION BY horizon, from_regime), 0)
        AS probability
FROM cells LEFT JOIN moves ON steps = horizon AND source = from_regime AND target = to_regime
GROUP BY horizon, from_regime, to_regime
"""

BAND_CALIBRATION = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, {size} AS window_size, {k} AS percentile, count(*) AS cases,
        avg((NOT {sql.greater_with_tolerance("y", "q")})::INT) AS coverage,
        avg(greatest({k / 100} * (y - q), ({k / 100} - 1) * (y - q)) / open_price) AS mean_loss
    FROM (SELECT *, {_trailing_percentile(k)} AS q FROM {_with_trailing_window(metric, size)}) WHERE open_price > 0
    """
    for metric in ("volatility", "range")
    for size in (5, 7, 14, 30)
    for k in (10, 25, 50, 75, 90)
)

SMOOTHED_RANGES = f"""
SELECT symbol, open_time, true_range,
    list_reduce(moves, lambda mean, x: mean + (x - mean) * 2 / 15) AS vol_ema,
    list_reduce(ranges, lambda mean, x: mean + (x - mean) * 2 / 15) AS ran_ema,
    IF(len(true_ranges) < 14, NULL, list_reduce(
        [list_avg(true_ranges[:14])] || true_ranges[15:], lambda mean, x: (13 * mean + x) / 14
    )) AS atr_14
FROM (
    SELECT *, list(volatility) OVER so_far AS moves, list("range") OVER so_far AS ranges,
        list(true_range) OVER so_far AS true_ranges
    FROM (
        SELECT *, lag(close_price) OVER ({sql.BY_SYMBOL}) AS previous,
            greatest(high_price, previous) - least(low_price, previous) AS true_range
        FROM {sql.SESSIONS}
    )
    WINDOW so_far AS ({sql.BY_SYMBOL})
)
"""

VOLATILITY_LEADERS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY open_time ORDER BY value DESC, symbol)::INT AS place
    FROM {sql.RELATIVE_SESSIONS}
)
SELECT t.open_time, t.place AS position, t.symbol, t.value AS relative_range,
    (t.close_price - t.open_price) / t.open_price AS relative_move, y.place AS previous_position
FROM ranked t LEFT JOIN ranked y ON y.symbol = t.symbol AND y.open_time = t.open_time - {sql.DAY}
WHERE t.place <= 10
"""

MARKET_BREADTH = f"""
SELECT quote_asset, open_time, count(*) AS symbols,
    count(*) FILTER (close_price > open_price) AS rising,
    count(*) FILTER (close_price < open_price) AS falling,
    count(*) FILTER (broke_out) AS breakouts,
    median("range" / open_price) FILTER (open_price > 0) AS median_relative_range,
    quantile_cont("range" / open_price, 0.9) FILTER (open_price > 0) AS p90_relative_range
FROM {sql.SESSIONS} JOIN instruments USING (symbol)
LEFT JOIN (
    SELECT symbol, open_time, {sql.greater_with_tolerance("y", _trailing_percentile(90))} AS broke_out
    FROM {_with_trailing_window("range")}
) USING (symbol, open_time)
GROUP BY ALL
"""

MONTHLY_VOLATILITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS group_kind, {name} AS group_name,
        date_trunc('month', epoch_ms(open_time))::DATE AS month_start,
        count(*) AS sessions, count(DISTINCT symbol) AS symbols, avg(value) AS mean_value,
        median(value) AS median_value, quantile_cont(value, 0.9) AS p90_value,
        max(value) AS max_value
    FROM {sql.RELATIVE_SESSIONS} LEFT JOIN instruments USING (symbol)
    WHERE {name} IS NOT NULL GROUP BY ALL
    """
    for kind, name in (("symbol", "symbol"), ("sector", "sector"), ("market", "'all'"))
)


def _sector_correlations(series: str, min_overlap: int) -> str:
    """Correlate `value` for same-sector symbol pairs sharing at least `min_overlap` open times."""
    return f"""
    WITH listed AS (
        SELECT sector, symbol, open_time, value FROM {series} JOIN instruments USING (symbol)
    )
    SELECT sector, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_sessions,
        IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
            corr(a.value, b.value), NULL)
            AS correlation
    FROM listed a JOIN listed b USING (sector, open_time) WHERE a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= {min_overlap}
    """


SECTOR_RANGE_CORRELATION = _sector_correlations(sql.RELATIVE_SESSIONS, 20)

_HOURLY_RETURNS = f"(SELECT *, (close_price - open_price) / open_price AS value FROM {sql.VALID_OHLC_BARS})"

COMOVING_GROUPS = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM ({_sector_correlations(_HOURLY_RETURNS, 100)}) WHERE correlation >= 0.4
), reach AS (
    SELECT symbol, symbol AS member FROM instruments
    UNION SELECT symbol, far FROM reach JOIN linked ON near = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE near = symbol) AS links
FROM reach GROUP BY symbol
"""
