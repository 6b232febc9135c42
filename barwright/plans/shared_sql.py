"""Shared subqueries and expressions for the DuckDB reference queries.

The reference queries favor readability over performance. They define their own constants
instead of importing the library's, so that a bug in either implementation shows up as a
result mismatch.
"""

HOUR = "3600000::BIGINT"
DAY = "86400000::BIGINT"

FIELDS = (
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)
INTEGER_FIELDS = ("open_time", "close_time", "number_of_trades")
BAR_COLUMNS = ", ".join(["symbol", *FIELDS])
PRICES = "open_price, high_price, low_price, close_price"


def epoch_ms(timestamp: str) -> str:
    """Convert a UTC timestamp literal to epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{timestamp}')"


def period_start(time_ms: str, length: str = DAY, origin: str = f"8 * {HOUR}") -> str:
    """Floor `time_ms` to the start of its period (the session by default)."""
    return f"({time_ms} - (({time_ms} - ({origin})) % ({length}) + ({length})) % ({length}))"


def greater_with_tolerance(left: str, right: str) -> str:
    """Build a `left > right` predicate with a relative tolerance of 1e-9."""
    return f"({left} - {right} > 1e-9 * greatest(abs({left}), abs({right})))"


def replace_nan_with_null(table: str) -> str:
    """Replace NaN with null in the double columns of a bars table."""
    double_fields = (name for name in FIELDS if name not in INTEGER_FIELDS)
    replacements = ", ".join(
        f"IF(isnan({name}), NULL, {name}) AS {name}" for name in double_fields
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


CURRENT_SESSION = epoch_ms("2024-01-30 08:00:00")
SESSION_START = period_start("open_time")
IS_FINISHED = f"epoch_us(fetched_at) >= (open_time::HUGEINT + {HOUR}) * 1000"

BARS = replace_nan_with_null("hourly_bars")
UPDATES = f"""(
    SELECT DISTINCT * FROM {replace_nan_with_null("bar_updates")}
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)"""
FINISHED_UPDATES = f"(FROM {UPDATES} WHERE {IS_FINISHED})"
VALID_OHLC_BARS = f"""(
    FROM {BARS} WHERE low_price > 0
    AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
)"""

PRICE_AGGREGATES = """
    first(open_price ORDER BY open_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY open_time) FILTER (close_price IS NOT NULL) AS close_price"""
MOVE_AND_RANGE = (
    'abs(open_price - close_price) AS volatility, high_price - low_price AS "range"'
)
HAS_PRICES = "open_price + high_price + low_price + close_price IS NOT NULL"


def aggregate_ohlc(
    bars: str, start: str = SESSION_START, keys: str = "symbol", extras: str = ""
) -> str:
    """Aggregate bars to OHLC by `keys` and the period `start` expression (sessions by default)."""
    return f"""(
        SELECT * RENAME (period AS open_time), {MOVE_AND_RANGE}
        FROM (
            SELECT {keys}, {start} AS period, {PRICE_AGGREGATES}, {extras} FROM {bars} GROUP BY ALL
        )
        WHERE {HAS_PRICES}
    )"""


SESSIONS = aggregate_ohlc(BARS)
RELATIVE_SESSIONS = f"""(
    SELECT *, "range" / open_price AS value FROM {SESSIONS} WHERE open_price > 0
)"""
BY_SYMBOL = "PARTITION BY symbol ORDER BY open_time"


def session_statistics(bars: str) -> str:
    """Aggregate bars into sessions and add the 48 rolling statistics."""
    quantiles = {"median": 0.5, "p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    columns = []
    for prefix, metric in (("vol", "volatility"), ("ran", '"range"')):
        aggregates = {"ma": f"avg({metric})"}
        aggregates |= {
            name: f"quantile_cont({metric}, {p})" for name, p in quantiles.items()
        }
        for size in (5, 7, 14, 30):
            window = f"OVER ({BY_SYMBOL} ROWS {size - 1} PRECEDING)"
            columns += [
                f"IF(count(*) {window} = {size}, {aggregate} {window}, NULL) AS {prefix}_{name}_{size}"
                for name, aggregate in aggregates.items()
            ]
    return f"(SELECT *, {', '.join(columns)} FROM {aggregate_ohlc(bars)})"


def latest_closed_sessions(sessions: str, limit: int) -> str:
    """Select the latest `limit` closed sessions per symbol, ranked by `recency`."""
    return f"""(
        SELECT *, row_number() OVER ({BY_SYMBOL} DESC)::INT AS recency
        FROM {sessions} WHERE open_time < {CURRENT_SESSION} QUALIFY recency <= {limit}
    )"""


def first_per_bar(table: str, order_by: str) -> str:
    """Deduplicate on (symbol, open_time), keeping the first row by `order_by`."""
    row_number = (
        f"row_number() OVER (PARTITION BY symbol, open_time ORDER BY {order_by})"
    )
    return f"(FROM {table} QUALIFY {row_number} = 1)"


def latest_updates(updates: str) -> str:
    """Select the latest update for each bar."""
    return first_per_bar(updates, "fetched_at DESC, update_id DESC")


def deduplicate_page_bars(page_bars: str) -> str:
    """Deduplicate page bars, keeping each bar's first occurrence in its latest fetch."""
    return first_per_bar(page_bars, "fetch_id DESC, page_no, position")


def upsert_bars(new_bars: str) -> str:
    """Upsert whole rows into the stored bars. `loaded` flags the rows from `new_bars`."""
    combined = f"(SELECT {BAR_COLUMNS}, true AS loaded FROM {new_bars} UNION ALL SELECT {BAR_COLUMNS}, false FROM {BARS})"
    return first_per_bar(combined, "loaded DESC")


def _parse_numeric_cell(index: int, name: str) -> str:
    text = f"trim(cells[{index + 1}], ' ')"
    if name in INTEGER_FIELDS:
        return f"IF(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF(regexp_full_match({text}, '{decimal_pattern}') AND isfinite({value}), {value}, NULL)"


# Deduplicated pages with parsed `body_rows`, which is null for failed or malformed responses.
PAGES = """(
    SELECT * EXCLUDE (parts), IF(
        len(list_filter(parts, lambda part: json_type(part) = 'ARRAY')) = len(parts), parts, NULL
    ) AS body_rows
    FROM (
        SELECT * EXCLUDE (body, document),
            IF(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS parts
        FROM (
            SELECT DISTINCT *, IF(http_status = 200 AND json_valid(body), body, NULL) AS document
            FROM feed_pages
        )
    )
)"""

PAGE_ROWS = f"""(
    SELECT *, {", ".join(f"{_parse_numeric_cell(index, name)} AS {name}" for index, name in enumerate(FIELDS))}
    FROM (
        SELECT * EXCLUDE (body_rows), (generate_subscripts(body_rows, 1) - 1)::INT AS position,
            json_extract_string(unnest(body_rows), '$[*]') AS cells
        FROM {PAGES}
    )
    WHERE len(cells) = 12
)"""
PAGE_BARS = f"(FROM {PAGE_ROWS} WHERE open_time IS NOT NULL)"
DEDUPED_FINISHED_BARS = deduplicate_page_bars(f"(FROM {PAGE_BARS} WHERE {IS_FINISHED})")

EXPECTED_RANGES = f"""(
    SELECT symbol, coalesce(history_start, {epoch_ms("2022-12-31 08:00:00")}) AS first_hour,
        {epoch_ms("2024-01-30 14:00:00")} AS last_hour
    FROM instruments
)"""

# Deduplicated page bars within each instrument's expected time range.
FEED_HISTORIES = f"""(
    SELECT {BAR_COLUMNS} FROM {deduplicate_page_bars(PAGE_BARS)} JOIN {EXPECTED_RANGES} USING (symbol)
    WHERE open_time BETWEEN first_hour AND last_hour
)"""


def to_moscow_time(time_ms: str) -> str:
    """Convert epoch milliseconds to Moscow local time."""
    return f"(epoch_ms({time_ms}) + INTERVAL 3 HOUR)"


AUDIT = f"""(
    SELECT *, (max_ts - min_ts) // {HOUR} + 1 AS expected_rows,
        CASE WHEN total_rows = 0 THEN 'empty'
            WHEN {to_moscow_time("min_ts")}::DATE <> {to_moscow_time("first_hour")}::DATE THEN 'wrong_start'
            WHEN total_rows <> expected_rows THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
    FROM (
        SELECT symbol, first_hour, last_hour, min(open_time) AS min_ts, max(open_time) AS max_ts,
            count(open_time) AS total_rows
        FROM {EXPECTED_RANGES} LEFT JOIN hourly_bars USING (symbol) GROUP BY ALL
    )
)"""

LOAD_PLAN = f"""(
    SELECT symbol, verdict, IF(verdict = 'ok', max_ts + {HOUR}, first_hour) AS load_from, last_hour
    FROM {AUDIT}
)"""
