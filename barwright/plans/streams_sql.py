"""DuckDB reference queries for `barwright.plans.streams`, run in batch over the full input."""

from barwright.plans import shared_sql as sql

_SESSION_COLUMNS = f'symbol, open_time, {sql.PRICES}, volatility, "range", bars'

STREAM_INGEST = f"SELECT {sql.BAR_COLUMNS}, fetch_id FROM {sql.DEDUPED_FINISHED_BARS}"

STREAM_FIRST_DELIVERY = f"""
SELECT {sql.BAR_COLUMNS}, update_id FROM {sql.first_per_bar(sql.FINISHED_UPDATES, "update_id")}
"""

STREAM_SESSION_OHLC = f"""
SELECT {_SESSION_COLUMNS} FROM {sql.aggregate_ohlc(sql.BARS, extras="count(*) AS bars")}
WHERE open_time + {sql.DAY} <= (SELECT max(open_time) FROM hourly_bars)
"""

STREAM_LIVE_SESSION = f"""
SELECT {_SESSION_COLUMNS} FROM {sql.aggregate_ohlc(sql.latest_updates(sql.UPDATES), extras="count(*) AS bars")}
QUALIFY row_number() OVER ({sql.BY_SYMBOL} DESC) = 1
"""

STREAM_SESSION_METRICS = f"""
SELECT * FROM {sql.session_statistics(sql.upsert_bars(sql.latest_updates(sql.FINISHED_UPDATES)))}
"""

STREAM_GAP_ALERTS = f"""
WITH loads AS (
    SELECT symbol, open_time, epoch_us(loaded_at) AS loaded
    FROM hourly_bars WHERE open_time % {sql.HOUR} = 0
), hours AS (
    SELECT symbol, open_time, loaded,
        min(loaded)
            OVER ({sql.BY_SYMBOL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
        min(loaded) OVER ({sql.BY_SYMBOL} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    FROM (
        SELECT symbol,
            unnest(generate_series(min(open_time), max(open_time), {sql.HOUR})) AS open_time
        FROM loads GROUP BY symbol
    ) LEFT JOIN loads USING (symbol, open_time)
)
SELECT symbol, open_time, greatest(earlier, later) // 1000 AS raised_time,
    loaded // 1000 AS resolved_time
FROM hours
WHERE earlier IS NOT NULL AND later IS NOT NULL
    AND (loaded IS NULL OR loaded > greatest(earlier, later))
"""

STREAM_BREAKOUT_ALERTS = f"""
WITH running AS (
    SELECT symbol, {sql.SESSION_START} AS session_start, update_id,
        max(high_price) OVER so_far - min(low_price) OVER so_far AS running_range
    FROM {sql.UPDATES} WINDOW so_far AS (PARTITION BY symbol, {sql.SESSION_START} ORDER BY update_id)
), thresholds AS (
    SELECT symbol, session_start, quantile_cont("range", 0.9) AS threshold
    FROM (
        FROM (SELECT DISTINCT symbol, session_start FROM running) JOIN {sql.SESSIONS} USING (symbol)
        WHERE open_time < session_start
        QUALIFY row_number() OVER (PARTITION BY symbol, session_start ORDER BY open_time DESC) <= 30
    )
    GROUP BY ALL HAVING count(*) = 30
)
SELECT * FROM running JOIN thresholds USING (symbol, session_start)
WHERE {sql.greater_with_tolerance("running_range", "threshold")}
QUALIFY row_number() OVER (PARTITION BY symbol, session_start ORDER BY update_id) = 1
"""

STREAM_FEED_HEALTH = f"""
SELECT (epoch_us(fetched_at) // 1000 // {sql.HOUR} - back) * {sql.HOUR} AS window_start,
    count(*) AS page_count, count(*) FILTER (body_rows IS NULL) AS failed_pages,
    count(*) FILTER (http_status = 429) AS throttled_pages,
    count(DISTINCT symbol) FILTER (body_rows IS NULL) AS failed_symbols,
    count(*) FILTER (len(body_rows) = 0) AS empty_pages,
    coalesce(sum(len(body_rows)), 0)::BIGINT AS rows_delivered
FROM (SELECT *, unnest(generate_series(0, 5)) AS back FROM {sql.PAGES})
GROUP BY ALL
"""
