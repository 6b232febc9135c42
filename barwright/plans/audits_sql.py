"""DuckDB reference queries for `barwright.plans.audits`."""

from barwright.plans import shared_sql as sql

_EXPECTED_HOURS = f"""(
    SELECT *, unnest(generate_series(first_hour, last_hour, {sql.HOUR})) AS open_time
    FROM {sql.EXPECTED_RANGES}
)"""
_MISSING_HOURS = (
    f"(FROM {_EXPECTED_HOURS} ANTI JOIN hourly_bars USING (symbol, open_time))"
)
_MISSING_BY_GAP = f"""(
    SELECT *, open_time - {sql.HOUR} * row_number() OVER ({sql.BY_SYMBOL}) AS gap FROM {_MISSING_HOURS}
)"""
_HOUR_ALIGNED_BARS = f"(FROM {sql.BARS} WHERE open_time % {sql.HOUR} = 0)"
_ACTIVE_HOURS = f"""(
    SELECT symbol, unnest(generate_series(min(open_time), max(open_time), {sql.HOUR})) AS open_time
    FROM {_HOUR_ALIGNED_BARS} GROUP BY symbol
)"""

INTEGRITY_AUDIT = f"""
SELECT symbol, min_ts, max_ts, total_rows, expected_rows, verdict FROM {sql.AUDIT}
"""

BACKFILL_RANGE = f"""
SELECT symbol,
    CASE WHEN load_from > last_hour THEN 'up_to_date' WHEN verdict = 'ok' THEN 'delta'
        ELSE 'full' END AS load_mode,
    load_from AS start_time, last_hour AS end_time,
    len(generate_series(load_from, last_hour, {sql.HOUR})) AS hours_to_load
FROM {sql.LOAD_PLAN}
"""

MISSING_BARS = f"""
SELECT symbol, open_time AS missing_ms, epoch_ms(open_time) AS missing_time FROM {_MISSING_HOURS}
"""

GAP_SUMMARY = f"""
SELECT symbol, len(generate_series(first_hour, last_hour, {sql.HOUR})) AS expected_hours,
    coalesce(sum(size), 0)::BIGINT AS missing_hours, count(size) AS gaps,
    coalesce(max(size), 0) AS longest_gap, min(since) AS first_missing, max(until) AS last_missing
FROM {sql.EXPECTED_RANGES} LEFT JOIN (
    SELECT symbol, gap, count(*) AS size, min(open_time) AS since, max(open_time) AS until
    FROM {_MISSING_BY_GAP} GROUP BY ALL
) USING (symbol)
GROUP BY symbol, first_hour, last_hour
"""

GAP_RANGES = f"""
SELECT symbol, min(open_time) AS start_time, max(open_time) AS end_time, count(*) AS missing_hours,
    CASE WHEN start_time = first_hour AND end_time + {sql.HOUR} > last_hour THEN 'whole'
        WHEN start_time = first_hour THEN 'leading'
        WHEN end_time + {sql.HOUR} > last_hour THEN 'trailing'
        ELSE 'inner' END AS kind,
    count(spare) AS repairable_hours
FROM {_MISSING_BY_GAP}
LEFT JOIN (SELECT DISTINCT symbol, open_time, true AS spare FROM {sql.PAGE_BARS})
    USING (symbol, open_time)
GROUP BY symbol, gap, first_hour, last_hour
"""

REFETCH_PLAN = f"""
WITH RECURSIVE missing AS MATERIALIZED {_MISSING_HOURS}, starts AS (
    SELECT symbol, 1 AS request_no, min(open_time) AS start_time FROM missing GROUP BY symbol
    UNION ALL
    SELECT symbol, request_no + 1, min(open_time) FROM starts JOIN missing USING (symbol)
    WHERE open_time >= start_time + 1000 * {sql.HOUR} GROUP BY symbol, request_no
)
SELECT symbol, request_no, start_time, max(open_time) AS end_time, count(*) AS missing_hours
FROM starts JOIN missing USING (symbol)
WHERE open_time >= start_time AND open_time < start_time + 1000 * {sql.HOUR}
GROUP BY ALL
"""

GAP_FILL = f"""
SELECT symbol, open_time,
    {", ".join(f"IF(filled, carried, {name}) AS {name}" for name in sql.FIELDS[1:5])},
    IF(filled, 0, volume) AS volume, filled, (open_time - bar_time) // {sql.HOUR} AS hours_since_bar
FROM (
    SELECT *, loaded_at IS NULL AS filled,
        last_value(close_price IGNORE NULLS) OVER ({sql.BY_SYMBOL}) AS carried,
        max(open_time) FILTER (loaded_at IS NOT NULL) OVER ({sql.BY_SYMBOL}) AS bar_time
    FROM {_ACTIVE_HOURS} LEFT JOIN {_HOUR_ALIGNED_BARS} USING (symbol, open_time)
)
"""

HOURLY_COVERAGE = f"""
SELECT open_time, count(symbol) AS active_symbols, count(*) FILTER (missing) AS missing_symbols,
    count(*) FILTER (missing AND NOT was_missing) AS newly_missing,
    missing_symbols / nullif(active_symbols, 0) AS missing_share
FROM (
    SELECT unnest(generate_series(min(open_time), max(open_time), {sql.HOUR})) AS open_time
    FROM {_HOUR_ALIGNED_BARS}
) LEFT JOIN (
    SELECT symbol, open_time, loaded_at IS NULL AS missing,
        lag(loaded_at IS NULL) OVER ({sql.BY_SYMBOL}) AS was_missing
    FROM {_ACTIVE_HOURS} LEFT JOIN hourly_bars USING (symbol, open_time)
) USING (open_time)
GROUP BY open_time
"""

SESSION_COMPLETENESS = f"""
WITH placed AS (SELECT *, {sql.SESSION_START} AS session_start FROM {sql.BARS})
SELECT symbol, session_start, count(open_time) AS bars,
    count(*) FILTER (open_time % {sql.HOUR} = 0 AND {sql.HAS_PRICES}) AS good_hours,
    count(*) FILTER (epoch_us(loaded_at) > (session_start + {sql.DAY} + 300000) * 1000)
        AS late_bars,
    CASE WHEN bars = 0 THEN 'empty'
        WHEN 0 IN (count(open_price), count(high_price), count(low_price), count(close_price))
            THEN 'dropped'
        WHEN good_hours = 24 THEN 'complete'
        ELSE 'partial' END AS session_state
FROM (
    SELECT symbol,
        unnest(generate_series(min(session_start), max(session_start), {sql.DAY})) AS session_start
    FROM placed GROUP BY symbol
) LEFT JOIN placed USING (symbol, session_start)
GROUP BY symbol, session_start
"""

PRICE_SPIKES = f"""
SELECT symbol, open_time, spread, baseline, spread / baseline AS ratio
FROM (
    SELECT *, median(spread) OVER recent AS baseline, count(*) OVER recent AS predecessors
    FROM (
        SELECT *, greatest({sql.PRICES}) - least({sql.PRICES}) AS spread
        FROM {sql.BARS} WHERE {sql.HAS_PRICES}
    )
    WINDOW recent AS ({sql.BY_SYMBOL} ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
)
WHERE predecessors = 48 AND baseline > 0 AND {sql.greater_with_tolerance("spread", "10 * baseline")}
"""

_PRICES_MATCH = " AND ".join(
    f"coalesce(abs(f.{name} - s.{name}) <= 1e-9 * greatest(abs(f.{name}), abs(s.{name})),"
    f" f.{name} IS NULL AND s.{name} IS NULL)"
    for name in sql.FIELDS[1:5]
)

FEED_STORE_RECONCILE = f"""
SELECT symbol, {sql.SESSION_START} AS session_start,
    count(*) FILTER (state = 'same') AS same_bars,
    count(*) FILTER (state = 'other') AS different_bars,
    count(*) FILTER (state = 'feed') AS feed_only, count(*) FILTER (state = 'store') AS store_only
FROM (
    SELECT symbol, open_time,
        CASE WHEN loaded_at IS NULL THEN 'feed' WHEN fetch_id IS NULL THEN 'store'
            WHEN {_PRICES_MATCH} THEN 'same' ELSE 'other' END AS state
    FROM {sql.DEDUPED_FINISHED_BARS} f FULL JOIN {sql.BARS} s USING (symbol, open_time)
)
GROUP BY ALL
"""

_CELLS = ", ".join(
    f"{{field_name: '{name}', raw: cells[{index}], parsed: {name} IS NOT NULL}}"
    for index, name in enumerate(sql.FIELDS, start=1)
)

NUMERIC_COERCE = f"""
SELECT symbol, cell.field_name AS field_name, count(*) AS cells,
    count(*) FILTER (cell.raw IS NULL) AS null_cells,
    count(*) FILTER (cell.raw IS NOT NULL AND NOT cell.parsed) AS failed_cells,
    count(DISTINCT (fetch_id, page_no)) FILTER (cell.raw IS NOT NULL AND NOT cell.parsed)
        AS failed_pages
FROM (SELECT symbol, fetch_id, page_no, unnest([{_CELLS}]) AS cell FROM {sql.PAGE_ROWS})
GROUP BY ALL
"""

FETCH_PAGING_AUDIT = f"""
WITH page_bars AS {sql.PAGE_BARS}, fetches AS (
    SELECT fetch_id, symbol, count(*) AS page_count,
        count(*) FILTER (body_rows IS NULL) AS failed_pages,
        count(*) FILTER (len(body_rows) = 0) AS empty_pages,
        arg_max(coalesce(newest + {sql.HOUR}, start_time + 1000 * {sql.HOUR}) > end_time, page_no)
            AS reached
    FROM {sql.PAGES} LEFT JOIN (
        SELECT fetch_id, page_no, max(open_time)::HUGEINT AS newest FROM page_bars GROUP BY ALL
    ) USING (fetch_id, page_no)
    GROUP BY ALL
)
SELECT fetch_id, symbol, page_count, failed_pages, empty_pages, count(open_time) AS bars,
    count(open_time) - count(DISTINCT open_time) AS repeated_bars,
    CASE WHEN failed_pages > 0 THEN 'failed' WHEN reached THEN 'complete'
        ELSE 'short' END AS outcome
FROM fetches LEFT JOIN page_bars USING (fetch_id, symbol)
GROUP BY ALL
"""
