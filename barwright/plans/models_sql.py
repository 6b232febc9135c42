"""DuckDB reference queries for the model inputs used by `barwright.plans.models`."""

from barwright.plans import shared_sql as sql

# Log relative range of every session with a positive range.
LOG_RANGES = f"""
SELECT symbol, open_time, ln(value) AS x FROM {sql.RELATIVE_SESSIONS} WHERE value > 0 ORDER BY ALL
"""

_EARLY_BARS = f"count_if(open_time - {sql.SESSION_START} < 6 * {sql.HOUR}) AS early"

# Sessions with enough history to forecast, with their relative range and its 14 lagged values.
FORECAST_CASES = f"""
SELECT symbol, open_time, "range" / open_price AS y, early > 0 AS has_early_bar,
    list("range" / open_price)
        OVER ({sql.BY_SYMBOL} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS earlier
FROM {sql.aggregate_ohlc(sql.VALID_OHLC_BARS, extras=_EARLY_BARS)}
QUALIFY len(earlier) = 14
"""

# Squared hourly log returns of the symbols eligible for a GARCH model.
SQUARED_MOVES = f"""
SELECT symbol, list(ln(close_price / open_price) ** 2 ORDER BY open_time) AS squares
FROM {sql.VALID_OHLC_BARS} GROUP BY symbol HAVING len(squares) >= 500 AND list_max(squares) > 0
"""

# Median relative range for each of the 24 hours of the day, for symbols eligible for clustering.
HOURLY_MEDIANS = f"""
SELECT symbol, list(x ORDER BY h) AS medians FROM (
    SELECT symbol, hour({sql.to_moscow_time("open_time")}) AS h,
        median((high_price - low_price) / open_price) AS x
    FROM {sql.VALID_OHLC_BARS} GROUP BY ALL HAVING count(*) >= 10
) GROUP BY symbol HAVING count(*) = 24 AND max(x) > 0 ORDER BY symbol
"""
