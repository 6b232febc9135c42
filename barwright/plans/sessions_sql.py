"""DuckDB reference queries for `barwright.plans.sessions`."""

from barwright.plans import shared_sql as sql

_ON_TIME = f"epoch_us(loaded_at) <= 1000 * {sql.epoch_ms('2024-01-20 08:05:00')}"
_ON_TIME_BARS = f"(FROM {sql.BARS} WHERE {_ON_TIME})"
_ALL_STATISTICS = sql.session_statistics(sql.BARS)
_MOSCOW_TIME_STRING = (
    f"strftime({sql.to_moscow_time('open_time')}, '%Y-%m-%dT%H:%M:%S')"
)


def _sessions_after_incremental_run(initial_bars: str, is_news: str = "true") -> str:
    """Build the sessions table from `initial_bars`, then refresh it incrementally from all bars.

    The refresh only processes symbols with a bar in the lookback context that matches the
    `is_news` predicate.
    """
    context_bars = f"""(
        FROM {sql.BARS} LEFT JOIN marks USING (symbol)
        WHERE mark IS NULL OR open_time >= mark - 40 * {sql.DAY}
        QUALIFY bool_or({is_news}) OVER (PARTITION BY symbol)
    )"""
    combined_runs = (
        "(SELECT *, 1 AS run_no FROM first_run UNION ALL SELECT *, 2 FROM second_run)"
    )
    return f"""
    WITH first_run AS {sql.session_statistics(initial_bars)},
    marks AS (SELECT symbol, max(open_time) AS mark FROM first_run GROUP BY symbol),
    second_run AS (
        SELECT * EXCLUDE (mark)
        FROM {sql.session_statistics(context_bars)} LEFT JOIN marks USING (symbol)
        WHERE mark IS NULL OR open_time >= mark
    )
    SELECT * FROM {sql.first_per_bar(combined_runs, "run_no DESC")}
    """


SESSION_METRICS = f"SELECT * FROM {_ALL_STATISTICS}"

INCREMENTAL_REFRESH = _sessions_after_incremental_run(
    _ON_TIME_BARS, is_news=f"NOT {_ON_TIME}"
)

_KEY_AND_METRICS = "symbol, open_time, list_value(*COLUMNS('price$|^vol|^ran'))"

REFRESH_DRIFT = f"""
SELECT symbol, open_time,
    CASE WHEN kept IS NULL THEN 'missing' WHEN rebuilt IS NULL THEN 'surplus'
        WHEN differing[1] <= 4 THEN 'prices' ELSE 'statistics' END AS drift,
    IF(kept IS NULL OR rebuilt IS NULL, NULL, len(differing))::INT AS differing_values
FROM (
    SELECT *, list_filter(generate_series(1, 54), lambda i: coalesce(
        {sql.greater_with_tolerance("kept[i]", "rebuilt[i]")} OR {sql.greater_with_tolerance("rebuilt[i]", "kept[i]")},
        kept[i] IS DISTINCT FROM rebuilt[i]
    )) AS differing
    FROM (SELECT {_KEY_AND_METRICS} AS kept FROM ({INCREMENTAL_REFRESH}))
    FULL JOIN (SELECT {_KEY_AND_METRICS} AS rebuilt FROM {_ALL_STATISTICS}) USING (symbol, open_time)
)
WHERE len(differing) > 0
"""

_EARLY_BARS = (
    f"(FROM {sql.BARS} WHERE open_time < {sql.epoch_ms('2024-01-20 14:00:00')})"
)

DATABASE_SESSION_REFRESH = f"""
SELECT * EXCLUDE (run_no) REPLACE ({sql.to_moscow_time("open_time")} AS open_time)
FROM ({_sessions_after_incremental_run(_EARLY_BARS)})
"""

LATE_BAR_REPAIR = f"""
SELECT rebuilt.*,
    CASE WHEN old_prices IS NULL THEN 'new' WHEN old_prices = [{sql.PRICES}] THEN 'same_prices'
        ELSE 'prices' END AS change_kind
FROM {_ALL_STATISTICS} rebuilt
JOIN (
    SELECT symbol, min(open_time) AS earliest FROM hourly_bars WHERE NOT {_ON_TIME} GROUP BY symbol
) USING (symbol)
LEFT JOIN (
    SELECT symbol, open_time, [{sql.PRICES}] AS old_prices FROM {sql.aggregate_ohlc(_ON_TIME_BARS)}
) USING (symbol, open_time)
WHERE open_time + {sql.DAY} > earliest
"""

RECENT_STATISTICS = f"SELECT * FROM {sql.latest_closed_sessions(_ALL_STATISTICS, 30)}"

SESSIONS_JSON_EXPORT = f"""
SELECT symbol, 'ok' AS status, count(*) OVER (PARTITION BY symbol) AS record_count,
    recency - 1 AS position, * EXCLUDE (symbol, recency) REPLACE ({_MOSCOW_TIME_STRING} AS open_time)
FROM {sql.latest_closed_sessions(_ALL_STATISTICS, 365)}
"""

_LIVE_BARS = f"""(
    FROM {sql.deduplicate_page_bars(sql.PAGE_BARS)}
    WHERE open_time BETWEEN {sql.epoch_ms("2023-12-21 08:00:00")} AND {sql.epoch_ms("2024-01-30 15:30:00")}
)"""

LIVE_SESSION = f"""
SELECT * REPLACE ({_MOSCOW_TIME_STRING} || '+03:00' AS open_time)
FROM (
    FROM {sql.session_statistics(_LIVE_BARS)} QUALIFY row_number() OVER ({sql.BY_SYMBOL} DESC) = 1
)
"""

DAILY_CYCLE = f"""
SELECT * EXCLUDE (recency) FROM {sql.latest_closed_sessions(sql.session_statistics(sql.FEED_HISTORIES), 30)}
"""

_EXTREME_AGGREGATES = """count(*) AS bars,
    first(open_time ORDER BY high_price DESC NULLS LAST, open_time) AS high_time,
    first(open_time ORDER BY low_price NULLS LAST, open_time) AS low_time"""

SESSION_OHLC = f"""
SELECT symbol, open_time, {sql.PRICES}, volatility, "range", bars, high_time, low_time
FROM {sql.aggregate_ohlc(sql.BARS, extras=_EXTREME_AGGREGATES)}
"""

_ZONED_SESSIONS = sql.aggregate_ohlc(
    f"{sql.BARS}, session_calendars",
    start="(timezone(time_zone, timezone('UTC', epoch_ms(open_time))) - to_hours(open_hour))::DATE",
    keys="calendar_name, symbol",
    extras="count(*) AS bars",
)

CALENDAR_SESSIONS = f"""
SELECT calendar_name, symbol, open_time AS session_date, bars, {sql.PRICES}, volatility, "range",
    IF(count(*) OVER recent = 7, avg(volatility) OVER recent, NULL) AS vol_ma_7,
    IF(count(*) OVER recent = 7, avg("range") OVER recent, NULL) AS ran_ma_7
FROM {_ZONED_SESSIONS}
WINDOW recent AS (PARTITION BY calendar_name, symbol ORDER BY open_time ROWS 6 PRECEDING)
"""

_SHIFTED_OPEN_TIME = "epoch_ms(open_time) - INTERVAL 8 HOUR"
_PERIOD_STARTS = {
    "4h": "epoch_ms(time_bucket(INTERVAL 4 HOUR, epoch_ms(open_time)))",
    "week": f"epoch_ms(date_trunc('week', {_SHIFTED_OPEN_TIME}) + INTERVAL 8 HOUR)",
    "month": f"epoch_ms(date_trunc('month', {_SHIFTED_OPEN_TIME}) + INTERVAL 8 HOUR)",
}

MULTI_PERIOD_BARS = " UNION ALL ".join(f"""
    SELECT '{size}' AS bar_size, symbol, open_time, {sql.PRICES}, volatility, "range", volume, bars
    FROM {sql.aggregate_ohlc(sql.BARS, start, extras="sum(volume) AS volume, count(*) AS bars")}
    """ for size, start in _PERIOD_STARTS.items())

SESSION_VOLUME_FLOW = f"""
SELECT symbol, period AS open_time, sum(volume) FILTER (volume >= 0) AS volume,
    (sum(number_of_trades) FILTER (number_of_trades >= 0))::BIGINT AS number_of_trades,
    sum(quote_asset_volume) FILTER (quoted) / sum(volume) FILTER (quoted) AS vwap,
    sum(taker_buy_base_asset_volume) FILTER (taken) / sum(volume) FILTER (taken) AS taker_share
FROM (
    SELECT *, {sql.SESSION_START} AS period, volume > 0 AND quote_asset_volume >= 0 AS quoted,
        volume > 0 AND taker_buy_base_asset_volume BETWEEN 0 AND volume AS taken
    FROM {sql.BARS}
)
GROUP BY symbol, period
"""

CUSTOM_ROLLING_STATISTICS = " UNION ALL ".join(f"""
    SELECT symbol, open_time, 'relative_{metric}' AS metric, {size} AS window_size,
        avg(x) OVER recent AS mean_value, quantile_cont(x, 0.05) OVER recent AS p05,
        quantile_cont(x, 0.5) OVER recent AS p50, quantile_cont(x, 0.95) OVER recent AS p95,
        max(x) OVER recent AS p100
    FROM (SELECT *, "{metric}" / open_price AS x FROM {sql.RELATIVE_SESSIONS})
    WINDOW recent AS ({sql.BY_SYMBOL} ROWS {size - 1} PRECEDING)
    QUALIFY count(*) OVER recent = {size}
    """ for metric in ("volatility", "range") for size in (3, 20, 90))

CALENDAR_WINDOW_STATISTICS = f"""
SELECT s.symbol, s.open_time, window_days, count(*) AS sessions,
    avg(e.volatility) AS vol_ma, median(e.volatility) AS vol_median,
    quantile_cont(e.volatility, 0.9) AS vol_p90,
    avg(e.range) AS ran_ma, median(e.range) AS ran_median, quantile_cont(e.range, 0.9) AS ran_p90
FROM (SELECT *, unnest([5, 7, 14, 30]) AS window_days FROM {sql.SESSIONS}) s
JOIN {sql.SESSIONS} e ON e.symbol = s.symbol
    AND e.open_time <= s.open_time AND e.open_time > s.open_time - window_days * {sql.DAY}
GROUP BY ALL
"""
