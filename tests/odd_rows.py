"""Small input tables of edge-case rows. All data, including the corrupt records, is synthetic."""

import json
import math
from datetime import datetime, timedelta

import numpy as np

from tests.support import CSV_HEADER, NOON, day, generate_random_walk, make_raw_bar

FIELDS = CSV_HEADER.split(",")
LATE_FETCH_TIME = datetime(2026, 3, 1)
EDGE_CASE_SYMBOLS = (
    "long.x",
    "LONG.X ",
    "LONG_X",
    "",
    'a,"b"/c=%41',
    "#股票\n",
    "X" * 300,
)


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "daily_bars": _make_daily_bars(),
        "index_bars": _make_index_bars(),
        "watchlist": [
            ("LONG.X", "20240105", None, "IDX"),
            ("HALT.X", "junk", "2025/06/30", "IDX"),
            ("FLAT.X", "2024-02-01", "20240101", "IDX"),
            ("DIRTY.X", "", "20240231", "UNKNOWN"),
            ("long.x", None, None, ""),
            ("NO.BARS", "20240110", "20240110", "IDX"),
        ],
        "api_responses": _make_responses(),
        "csv_files": _files(),
        "saved_forecasts": _make_forecasts(),
        "trade_calendar": [
            (day(i), i % 7 < 5 and i % 31 != 0) for i in range(3, 400) if i != 93
        ],
    }


def make_response(
    response_id: int, body, symbol="A", status=200, api="daily", at=NOON
) -> tuple:
    """Build an ``api_responses`` row, serializing ``body`` to JSON if it is a dict."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return (response_id, api, symbol, "20240101", "20261231", at, status, body_text)


def make_success_body(items, fields=FIELDS) -> dict:
    """Build the response body of a successful API call."""
    return {"code": 0, "data": {"fields": fields, "items": items}}


def make_csv_export(bars: list[tuple], **extra_columns: list) -> str:
    """Serialize ``daily_bars`` rows to CSV text, appending any extra columns."""
    rows = [
        [*bar[2:10], *extra_values]
        for bar, *extra_values in zip(bars, *extra_columns.values())
    ]
    return "\n".join(
        ",".join(map(str, row)) for row in [[*FIELDS, *extra_columns], *rows]
    )


def _make_daily_bars() -> list[tuple]:
    long_bars = generate_random_walk("LONG.X", 420, seed=1, first_id=1000)
    halted_bars = generate_random_walk("HALT.X", 420, seed=2, first_id=2000)
    dirty_bars = [
        list(bar) for bar in generate_random_walk("DIRTY.X", 150, seed=3, first_id=3000)
    ]
    for row_idx, col_idx, value in [
        (0, 6, None),
        (30, 6, math.nan),
        (31, 6, math.inf),
        (60, 6, 0.0),
        (85, 3, 0.0),
        (88, 8, None),
        (120, 6, -4.0),
        (130, 7, -math.inf),
    ]:
        dirty_bars[row_idx][col_idx] = value
    flat_bars = [
        make_raw_bar(4000 + i, "FLAT.X", str(day(i)), vol=float(i % 9 > 4))
        for i in range(40)
    ]
    rally_bars = [
        make_raw_bar(4100 + i, "FLAT.X", str(day(45 + i)), close=11.0 + i)
        for i in range(25)
    ]
    duplicate_bars = [
        make_raw_bar(1, "LONG.X", " 2024/03/01 ", LATE_FETCH_TIME, close=21.5),
        make_raw_bar(2, "DIRTY.X", "2024-05-29T15:00:00", LATE_FETCH_TIME, close=None),
        *(
            make_raw_bar(5000 + i, "LONG.X", "2024-03-01", close=float(i % 3))
            for i in range(500)
        ),
    ]
    invalid_dates = (
        None,
        "",
        "2024011",
        "17.03.2025",
        "2025-02-30",
        "2024-0101",
        "20240101x",
    )
    return [
        *long_bars[:400],
        *(
            (*bar[:-1], LATE_FETCH_TIME + timedelta(hours=i))
            for i, bar in enumerate(long_bars[400:])
        ),
        *halted_bars[:265],
        *halted_bars[290:],
        *map(tuple, dirty_bars),
        *flat_bars,
        *rally_bars,
        *duplicate_bars,
        *(
            make_raw_bar(6000 + i, "HALT.X", raw_date)
            for i, raw_date in enumerate(invalid_dates)
        ),
        *(
            make_raw_bar(6100 + i, symbol, "20240301", LATE_FETCH_TIME)
            for i, symbol in enumerate(EDGE_CASE_SYMBOLS)
        ),
        make_raw_bar(6200, "NO.DATES", "n/a", datetime(2024, 6, 30, 23, 59)),
        make_raw_bar(6201, "long.x", None),
        make_raw_bar(6202, "LONG_X", "22000101"),
    ]


def _make_index_bars() -> list[tuple]:
    bars = generate_random_walk("IDX", 420, seed=4, first_id=10)
    invalid_bars = [
        make_raw_bar(1, "IDX", "2024-02-10", close=None),
        make_raw_bar(2, "X", ""),
    ]
    return [*bars[:100], *bars[102:], *invalid_bars]


def _make_responses() -> list[tuple]:
    def make_history_body(symbol: str, seed: int, n_bars: int = 380) -> dict:
        return make_success_body(
            [
                list(bar[2:10])
                for bar in reversed(generate_random_walk(symbol, n_bars, seed))
            ]
        )

    item = ["20240102", 1, 2.5, "3", " 4e1 ", None, "n/a", "NaN"]
    bodies = [
        make_success_body([item, [20240103, 9], [*item, "surplus"]]),
        make_success_body([["x", *reversed(item)]], ["board", *reversed(FIELDS)]),
        make_success_body([]),
        {"code": 0},
        {"code": 0, "data": [1]},
        {"code": 0, "data": {"fields": FIELDS, "items": "none"}},
        {"code": 0, "data": {"fields": "none", "items": [item]}},
        {"code": 7, "msg": 'wait, "please" 稍候'},
        {"code": "0", "msg": 12},
        {"code": 0.5, "msg": None},
        {},
        make_success_body([item], FIELDS[:-1]),
        make_success_body([item, ["20240230"]]),
        make_success_body([[20240102.0, 1]]),
        make_success_body([item, None]),
        make_success_body([[]]),
        None,
        "",
        "[]",
        "<html></html>",
        json.dumps(make_success_body([item]))[:-3],
        json.dumps(make_success_body([item])) + " trailing",
        json.dumps(make_success_body([["2024-01-02", 7]]), indent=2),
    ]
    rows = [
        make_response(i, body, at=NOON - timedelta(days=i % 2))
        for i, body in enumerate(bodies)
    ]
    return [
        *rows,
        *rows[:9],
        make_response(50, make_success_body([item]), status=None),
        make_response(51, make_success_body([item]), status=429),
        make_response(52, make_success_body([item]), api="index_daily"),
        make_response(53, make_success_body([item]), symbol="long.x"),
        make_response(60, make_history_body("LONG.X", 1), "LONG.X"),
        make_response(61, make_history_body("DIRTY.X", 3, 340), "DIRTY.X"),
        make_response(62, make_history_body("IDX", 4, 370), "IDX", api="index_daily"),
    ]


def _files() -> list[tuple]:
    bars = generate_random_walk("LONG.X", 345, seed=1)
    turnover_rates = ["" if i == 50 else math.sin(i) for i in range(len(bars))]
    quoted_header = ",".join(f'"{name}"' for name in FIELDS)
    csv_texts = [
        make_csv_export(
            bars, turnover_rate=turnover_rates, note=["7", "checked"] * len(bars)
        ),
        f"\ufeff\r\n{quoted_header},note\r\n\r\n"
        '2024/01/02, 1.5 ,+2.,.5,1e3,"1,204.50","",inf,"a,""b"""\r\n',
        f"{','.join(reversed(FIELDS))},close,,x,x\n"
        "1,2,3,4,5,6,7,20240102,8,9,10,11\n9,9,9,9,9,9,9,2024-01-02",
        f"ts_code,{CSV_HEADER}\nOTHER,20240103,12.5d,１２,1e999\nOTHER,20260103,1,2,3,4,5,6,7,8,9",
        f"{CSV_HEADER},turnover_rate",
        f"{CSV_HEADER}\n20240102,1,1,1,1,1,1,1\n{CSV_HEADER}",
        f"{CSV_HEADER}\n,1,1,1,1,1,1,1",
        f"{CSV_HEADER}\n \n",
        f"{CSV_HEADER.title()}\n20240102,1,1,1,1,1,1,1",
        "trade_date, open,close\n20240102,1,1",
        "",
        "\n\n",
    ]
    rows = [
        (i, "LONG.X", NOON + timedelta(days=i % 2), text)
        for i, text in enumerate(csv_texts)
    ]
    redelivered_rows = [
        (20, "LONG.X", NOON, csv_texts[2]),
        (21, "NEW.X", NOON, csv_texts[3]),
    ]
    return [*rows, *redelivered_rows, (22, "", NOON, "")]


def _make_forecasts() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [
        (
            run_id,
            symbol,
            fold,
            day(10 * fold + i),
            *rng.uniform(9, 11, 4).tolist(),
            NOON,
        )
        for run_id, symbol in enumerate(["A", "A", "B", *EDGE_CASE_SYMBOLS])
        for fold in (1, 2, 4)
        for i in range(3 + fold)
    ]
    edge_case_rows = [
        (2, "B", 5, day(50), math.nan, 1.0, 1.0, 1.0, LATE_FETCH_TIME),
        (2, "B", 5, day(51), 1.0, math.inf, None, 1.0, LATE_FETCH_TIME),
        (20, "ZERO", 1, day(1), 0.0, 1.0, 0.0, -1.0, NOON),
        (21, "TIE", 1, day(1), 10.0, 11.0, 11.0, 9.0, NOON),
        (21, "TIE", 2, day(2), 10.0, 10.0, 10.0, 10.0, NOON),
        (21, "TIE", 3, day(3), 0.0, 2.0, 2.0, 2.0, NOON),
    ]
    return [*rows, *rows[:20], *edge_case_rows, *edge_case_rows]
