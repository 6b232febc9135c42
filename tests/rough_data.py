"""Generate a small data folder covering every edge case allowed in the input tables.

All data is synthetic, and the malformed responses are corrupted on purpose.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from barwright.schemas import BAR_FIELDS, DOUBLE, PRICE_COLUMNS
from barwright.settings import DAY, HOUR, MINUTE
from tests.building import (
    bar,
    cells,
    instrument,
    ms_to_datetime,
    parse_epoch_ms,
    make_feed_page,
    write_data_folder,
)

NOW = parse_epoch_ms("2024-01-30 15:30")
LAST_HOUR = parse_epoch_ms("2024-01-30 14:00")

# Symbol -> (days of history, fraction of hours with a bar).
# Some symbols differ only by case, padding or Unicode script.
HISTORY_SPECS = {
    "AB": (62, 1.0),
    "ab": (48, 0.95),
    "AB ": (45, 0.9),
    "": (125, 0.08),
    "Ａ": (40, 0.5),
    "😀": (40, 0.5),
    "O'X\\\"": (36, 0.3),
    "FLAT": (36, 0.3),
    "SOUND": (3, 1.0),
    "UNLISTED": (4, 0.7),
}

EDGE_CASE_CELLS = (
    None,
    "",
    "NaN",
    "Infinity",
    "12,5",
    "１２",
    " 7.5 ",
    "+8",
    "1e2",
    "1e999",
    ".5",
    "5.",
    "1d",
    "0x10",
    "7\n",
    "\t7",
    True,
    [1],
    {"a": 1},
    "9223372036854775808",
    2.5,
    "-3",
)

MALFORMED_BODIES = (
    None,
    "",
    "null",
    "{}",
    "[1]",
    "[null]",
    '[""]',
    "[[1],2]",
    "[[1]] junk",
    "[[1]]]",
    "[[1]],[]]",
    "[['1']]",
    "[[01]]",
    "[[1",
    "<html></html>",
    '"[[1]]"',
)

DAYS_PARAM_VALUES = (
    None,
    None,
    "1",
    "7",
    "16",
    "17",
    "365",
    "366",
    "0",
    "007",
    "0" * 40 + "9",
    "9" * 300,
    "",
    " 7",
    "7\n",
    "-5",
    "7.5",
    "٧",
)


def write_dirty_data(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    market_shocks = {
        hour: rng.gauss(0, 1) for hour in range(LAST_HOUR - 130 * DAY, NOW, HOUR)
    }
    clean_bars = {
        symbol: _generate_history(rng, symbol, days, market_shocks)
        for symbol, (days, _) in HISTORY_SPECS.items()
    }
    tables = {
        "instruments": _generate_instruments(clean_bars),
        "hourly_bars": _generate_stored_bars(rng, clean_bars),
        "bar_updates": _add_duplicates(rng, _generate_updates(rng, clean_bars)),
        "feed_pages": _add_duplicates(rng, _pages(rng, clean_bars)),
        "read_requests": _add_duplicates(rng, _generate_requests(rng)),
        "session_calendars": [
            {"calendar_name": name, "time_zone": zone, "open_hour": hour}
            for name, zone, hour in (
                ("home", "Europe/Moscow", 11),
                ("same as home", "Europe/Moscow", 11),
                ("repeated hour", "America/New_York", 1),
                ("skipped hour", "Australia/Sydney", 2),
                ("quarter offset", "Asia/Kathmandu", 23),
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_data_folder(folder, **tables)


def _generate_history(
    rng: random.Random, symbol: str, days: int, market_shocks: dict[int, float]
) -> list[dict]:
    price = rng.choice([0.00042, 3.5, 41_000.0])
    bars = []
    for hour in range(LAST_HOUR - days * DAY, NOW, HOUR):
        volatility = (
            0.0 if symbol == "FLAT" else 0.006 * (1.5 + math.sin(hour / DAY / 3))
        )
        close = price * math.exp(volatility * (market_shocks[hour] + rng.gauss(0, 1)))
        high = max(price, close) * (1 + volatility * rng.random())
        low = min(price, close) * (1 - volatility * rng.random())
        bars.append(
            bar(hour, (price, high, low, close), symbol, volume=rng.uniform(1, 9))
        )
        price = close
    return bars


def _maybe_corrupt_row(rng: random.Random, row: dict, probability: float) -> dict:
    if row["symbol"] == "FLAT" or rng.random() > probability:
        return row
    double_column = rng.choice(
        [name for name, data_type in BAR_FIELDS.items() if data_type == DOUBLE]
    )
    corruptions = (
        {double_column: None},
        {double_column: math.nan},
        {double_column: 0.0},
        {double_column: -1.0},
        {"high_price": row["low_price"], "low_price": row["high_price"]},
        {"high_price": row["high_price"] * 3},
        {"close_time": None, "number_of_trades": -2},
        dict.fromkeys(PRICE_COLUMNS),
    )
    return row | rng.choice(corruptions)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_instruments(clean_bars: dict[str, list[dict]]) -> list[dict]:
    first_open_times = {
        symbol: bars[0]["open_time"] for symbol, bars in clean_bars.items()
    }
    return [
        instrument("AB", first_open_times["AB"]),
        instrument("ab", first_open_times["ab"] + 33 * DAY),
        instrument("AB ", first_open_times["AB "] + 30 * MINUTE, quote_asset=""),
        instrument("", None),
        instrument("Ａ", first_open_times["Ａ"] - DAY, sector=""),
        instrument("😀", first_open_times["😀"], sector=""),
        instrument("O'X\\\"", first_open_times["O'X\\\""], sector=None),
        instrument("FLAT", NOW + DAY),
        instrument("SOUND", first_open_times["SOUND"]),
        instrument("NO BARS", LAST_HOUR),
    ]


def _generate_stored_bars(
    rng: random.Random, clean_bars: dict[str, list[dict]]
) -> list[dict]:
    stored_bars = []
    for symbol, bars in clean_bars.items():
        for row in bars[: -6 if symbol == "SOUND" else -1]:
            age_days = (NOW - row["open_time"]) // DAY
            if rng.random() > HISTORY_SPECS[symbol][1] or (
                symbol == "" and 14 < age_days < 30
            ):
                continue
            row = _maybe_corrupt_row(rng, row, 0.03)
            if symbol == "ab" and age_days in (9, 10, 11):
                row = row | {"high_price": math.nan}
            if symbol == "😀" or rng.random() < 0.06:
                delay_ms = rng.choice([5 * MINUTE, 3 * HOUR, 9 * DAY, 50 * DAY])
                loaded_at_ms = (
                    NOW
                    if symbol == "😀"
                    else min(NOW, row["open_time"] + HOUR + delay_ms)
                )
                row = row | {
                    "loaded_at": ms_to_datetime(loaded_at_ms, rng.choice([0, 1]))
                }
            stored_bars.append(row)
            if symbol != "SOUND" and rng.random() < 0.03:
                offset_ms = rng.choice([1, 30 * MINUTE])
                stored_bars.append(row | {"open_time": row["open_time"] + offset_ms})
    return stored_bars


def _generate_updates(
    rng: random.Random, clean_bars: dict[str, list[dict]]
) -> list[dict]:
    updates = []
    for symbol, bars in clean_bars.items():
        for row in bars[-40:] + rng.sample(bars, 12):
            for _ in range(rng.choice([1, 2, 9])):
                fetch_offset_ms = rng.choice(
                    [-MINUTE, 20 * MINUTE, HOUR - 1, HOUR, 3 * HOUR, 2 * DAY]
                )
                update = _maybe_corrupt_row(rng, row, 0.3) | {
                    "fetched_at": ms_to_datetime(
                        row["open_time"] + fetch_offset_ms, rng.choice([0, 0, 999])
                    )
                }
                if rng.random() < 0.04:
                    off_hour = {"open_time": row["open_time"] + 1}
                    update |= rng.choice(
                        [{"symbol": None}, {"open_time": None}, off_hour]
                    )
                updates.append(update)
    rng.shuffle(updates)
    # For two symbols, the latest updates set every high price in the most recent session to null.
    bar_keys = {
        (row["symbol"], row["open_time"]) for row in updates if row["open_time"]
    }
    for symbol, hour in sorted(key for key in bar_keys if key[0] in ("SOUND", "AB")):
        if hour >= parse_epoch_ms("2024-01-30 08:00"):
            updates.append(
                bar(
                    hour,
                    (1, None, 1, 1),
                    symbol,
                    fetched_at=ms_to_datetime(NOW + 3 * DAY),
                )
            )
    return [row | {"update_id": 2**60 + 257 * i} for i, row in enumerate(updates)]


def _pages(rng: random.Random, clean_bars: dict[str, list[dict]]) -> list[dict]:
    def make_feed_row(row: dict) -> list:
        row_cells = [str(cell) if rng.random() < 0.7 else cell for cell in cells(row)]
        row_cells[4] = row["close_price"] * rng.choice([1, 1, 1 + 1e-12, 1.001])
        if rng.random() < 0.1:
            row_cells[rng.randrange(12)] = rng.choice(EDGE_CASE_CELLS)
        return (
            rng.choice([row_cells[:11], row_cells + [0], []])
            if rng.random() < 0.02
            else row_cells
        )

    pages = []
    for symbol, bars in clean_bars.items():
        for num_bars in (1_100, 30, 1):
            fetch_id, recent_bars = len(pages), bars[-num_bars:]
            fetched_at = ms_to_datetime(NOW - rng.choice([0, 30 * MINUTE, 7 * HOUR]))
            off_hour_bars = [
                row | {"open_time": row["open_time"] + 30 * MINUTE}
                for row in recent_bars[::9]
            ]
            for page_no, offset in enumerate(range(0, len(recent_bars), 700)):
                rows = (
                    recent_bars[offset : offset + 703]
                    + rng.choices(recent_bars, k=2)
                    + off_hour_bars[offset:]
                )
                pagination = {
                    "page_no": page_no,
                    "start_time": recent_bars[offset]["open_time"],
                }
                body = [make_feed_row(row) for row in rows]
                pages.append(
                    make_feed_page(
                        fetch_id, body, symbol, fetched_at=fetched_at, **pagination
                    )
                )
    valid_body = json.dumps([cells(clean_bars["AB"][-5])])
    responses = [
        (200, body)
        for body in (*MALFORMED_BODIES, "[]", " [ ] ", "[[]]", f"\n{valid_body} ")
    ]
    for status, body in responses + [
        (429, valid_body),
        (429, None),
        (502, "[]"),
        (None, valid_body),
    ]:
        fields = {
            "http_status": status,
            "start_time": LAST_HOUR - rng.choice([0, 999, 1_000]) * HOUR,
            "fetched_at": ms_to_datetime(LAST_HOUR - rng.randrange(20) * HOUR),
        }
        pages.append(
            make_feed_page(len(pages), body, rng.choice(["AB", "ab", ""]), **fields)
        )
    return pages


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": 7 * i - 100,
            "requested_at": ms_to_datetime(
                LAST_HOUR - rng.randrange(rng.choice([40, 40, 1_500])) * HOUR,
                rng.choice([0, -1, 999, 25 * MINUTE * 1_000]),
            ),
            "endpoint": rng.choice(
                ["/statistics", "/today", "/statistics", "/today", "/Today"]
            ),
            "symbol": rng.choice([*HISTORY_SPECS, "AB", "AB", None, "NOBODY"]),
            "days_text": rng.choice(DAYS_PARAM_VALUES),
        }
        for i in range(600)
    ]
