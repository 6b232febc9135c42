"""DuckDB reference queries for the exact values that the approximate reports estimate."""

from barwright.plans import shared_sql as sql

# Relative bar ranges per quote asset and month, with an all-time rollup.
RANGES_BY_PERIOD = f"""
SELECT quote_asset, coalesce(period, 'all') AS period_name, list(x) AS xs FROM (
    SELECT quote_asset, strftime(epoch_ms(open_time), '%Y-%m') AS period,
        (high_price - low_price) / open_price AS x
    FROM {sql.VALID_OHLC_BARS} JOIN instruments USING (symbol)
) GROUP BY quote_asset, ROLLUP (period)
"""

# Bar ranges over a trailing 90-day window, per symbol and session.
TRAILING_RANGES = f"""
SELECT symbol, period, flatten(list(xs) OVER (
    PARTITION BY symbol ORDER BY period RANGE 89 * {sql.DAY} PRECEDING
)) AS xs
FROM (
    SELECT symbol, {sql.SESSION_START} AS period, list(high_price - low_price) AS xs
    FROM {sql.VALID_OHLC_BARS} GROUP BY ALL
)
"""

# Load delays in seconds, grouped by session start.
LOAD_DELAYS = f"""
SELECT {sql.SESSION_START} AS session_start,
    list((epoch_us(loaded_at) - (open_time + {sql.HOUR}) * 1000) / 1e6) AS xs
FROM hourly_bars GROUP BY ALL
"""

# Exact distinct counts of symbols and bars per fetch date, and of bars over the trailing week.
DISTINCT_COUNTS = """
WITH dated AS (
    SELECT symbol, open_time, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
    FROM bar_updates WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)
SELECT fetch_date, count(*) AS deliveries, count(DISTINCT symbol) AS symbols,
    count(DISTINCT (symbol, open_time)) AS bars,
    (
        SELECT count(DISTINCT (symbol, open_time)) FROM dated week
        WHERE week.fetch_date BETWEEN dated.fetch_date - 6 AND dated.fetch_date
    ) AS week_bars
FROM dated GROUP BY fetch_date
"""
