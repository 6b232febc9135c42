"""DuckDB reference queries for `barwright.plans.loading`."""

from barwright.plans import shared_sql as sql

_PLANNED_LOAD = f"""(
    FROM {sql.deduplicate_page_bars(sql.PAGE_BARS)} JOIN {sql.LOAD_PLAN} USING (symbol)
    WHERE open_time BETWEEN load_from AND last_hour
)"""

INGEST_BACKFILL = f"SELECT * FROM {sql.upsert_bars(_PLANNED_LOAD)}"

GAP_REPAIR = f"""
SELECT {sql.BAR_COLUMNS}, fetch_id
FROM {sql.DEDUPED_FINISHED_BARS} JOIN {sql.EXPECTED_RANGES} USING (symbol)
ANTI JOIN hourly_bars USING (symbol, open_time)
WHERE open_time BETWEEN first_hour AND last_hour AND (open_time - first_hour) % {sql.HOUR} = 0
"""

UPSERT_SINK = f"""
SELECT {sql.BAR_COLUMNS},
    CASE WHEN NOT loaded THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS action
FROM {sql.upsert_bars(sql.latest_updates(sql.FINISHED_UPDATES))}
LEFT JOIN (SELECT symbol, open_time, true AS known FROM hourly_bars) USING (symbol, open_time)
"""

DATABASE_UPSERT = (
    f"SELECT {sql.BAR_COLUMNS} FROM {sql.upsert_bars(sql.DEDUPED_FINISHED_BARS)}"
)

_MERGED_FIELDS = [
    f"IF(s.symbol IS NULL, t.{name}, s.{name}) AS {name}" for name in sql.FIELDS[:5]
]
_MERGED_FIELDS += [f"t.{name}" for name in sql.FIELDS[5:]]

KEYED_MERGE = f"""
SELECT coalesce(s.symbol, t.symbol) AS symbol, {", ".join(_MERGED_FIELDS)},
    CASE WHEN s.symbol IS NULL THEN 'target' WHEN t.symbol IS NULL THEN 'source'
        ELSE 'both' END AS origin
FROM {sql.BARS} t FULL JOIN {sql.latest_updates(sql.UPDATES)} s
    ON s.symbol = t.symbol AND s.open_time = t.open_time
"""

TABLE_REPLACE_RANGE_SCAN = f"""
SELECT {sql.BAR_COLUMNS}, row_number() OVER ({sql.BY_SYMBOL}) AS bar_no
FROM {sql.BARS} WHERE open_time >= {sql.epoch_ms("2023-12-21 08:00:00")}
"""

DECODED_PAGES = f"""
SELECT fetch_id, page_no, position, {sql.BAR_COLUMNS},
    row_number() OVER (PARTITION BY fetch_id, symbol, open_time ORDER BY page_no, position) = 1
        AS is_first
FROM {sql.PAGE_BARS}
"""

BAR_VALIDATION = f"""
SELECT update_id, symbol, open_time, reasons = '' AS valid, reasons
FROM (
    SELECT DISTINCT update_id, symbol, open_time, concat_ws(',',
        IF(symbol IS NULL OR open_time IS NULL, 'missing_key', NULL),
        IF(symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments),
            'unknown_symbol', NULL),
        IF(open_time % {sql.HOUR} <> 0, 'off_hour', NULL),
        IF(close_time <> open_time + 3599999, 'bad_close_time', NULL),
        IF({sql.HAS_PRICES}, NULL, 'missing_price'),
        IF(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0,
            'non_positive_price', NULL),
        IF(high_price < open_price OR high_price < low_price OR high_price < close_price
            OR low_price > open_price OR low_price > close_price, 'price_order', NULL),
        IF(volume < 0 OR volume < taker_buy_base_asset_volume, 'bad_volume', NULL)
    ) AS reasons
    FROM {sql.replace_nan_with_null("bar_updates")}
)
"""

BAR_REVISIONS = f"""
WITH marked AS (
    SELECT *, [{sql.PRICES}] IS DISTINCT FROM lag([{sql.PRICES}]) OVER delivery AS begins,
        bool_or({sql.IS_FINISHED})
            OVER (delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was_finished
    FROM {sql.UPDATES}
    WINDOW delivery AS (PARTITION BY symbol, open_time ORDER BY fetched_at, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins)
        OVER (PARTITION BY symbol, open_time ORDER BY fetched_at, update_id) AS version_no
    FROM marked
), versions AS (
    SELECT symbol, open_time, version_no, min(epoch_us(fetched_at)) // 1000 AS valid_from,
        {sql.PRICES}, count(*) AS deliveries,
        bool_or(begins AND was_finished IS TRUE) AS is_correction
    FROM numbered GROUP BY ALL
)
SELECT symbol, open_time, version_no, valid_from,
    lead(valid_from) OVER (PARTITION BY symbol, open_time ORDER BY version_no) AS valid_to,
    {sql.PRICES}, deliveries, is_correction
FROM versions
"""

HISTORY_RETENTION = f"""
SELECT symbol,
    count(*) FILTER (expired) AS archived_bars, count(*) FILTER (NOT expired) AS kept_bars,
    min(open_time) FILTER (NOT expired) AS first_kept,
    max(open_time) FILTER (expired) AS last_archived
FROM (
    SELECT *, (open_time < first_hour) IS TRUE AS expired
    FROM hourly_bars LEFT JOIN {sql.EXPECTED_RANGES} USING (symbol)
)
GROUP BY symbol
"""
