"""Generate small input tables of edge cases: nulls, ties, boundary values, duplicates and corrupted text.

All data is synthetic, including the malformed vendor responses. The only constraints it satisfies
are the tables' keys and required columns.
"""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import (
    NOON,
    TODAY,
    days_ago,
    make_download,
    make_flat_bar,
    make_raw_row,
    make_stock,
)

LONG_MAX = 2**63 - 1
SYMBOLS = [
    "^ORVEXA",
    "AAA",
    "aaa",
    "Aaa",
    "ÉTÉ",
    "été",
    "物産",
    "𝒳.X",
    "ＺＺ",
    "X" * 20,
    "B B",
    "a|b",
]
SYMBOLS += [f"S{number}" for number in range(12)]
UNKNOWN_SYMBOLS = ["AAA ", "NOPE", "", "Y" * 21]
SECTORS = [
    None,
    "",
    "Unclassified",
    "Metals",
    "metals",
    " Metals",
    "Cafés",
    "Banks",
    "Banks",
]
COMPANY_NAMES = [
    "100% Pure",
    "A_B Ltd",
    "Société Ångpanna",
    "MÜHLEN & Sons",
    "Same Ltd",
    "Same Ltd",
    "",
]
EDGE_CASE_CELLS = [
    "",
    " ",
    "NaN",
    "nan",
    "n/a",
    "inf",
    "-",
    "1e15",
    "1e19",
    "1_000",
    "0x10",
    "1.5d",
    "1e",
    ".",
]
EDGE_CASE_CELLS += [
    "+7.",
    ".5",
    "-0.00005",
    "10.00005",
    " 9.99994 ",
    "1.234567e2",
    "12e-1",
    "-1234.9",
    "\t5",
]
EDGE_CASE_CELLS += [
    "9999999999.99994",
    "9999999999.99995",
    str(LONG_MAX),
    str(LONG_MAX + 1),
    "0.99999999",
]
BAD_DATES = [
    "2026-02-30",
    "2026-3-1",
    "09/03/2026",
    "NaT",
    "",
    "20260301",
    "2026-13-01",
]
HEADERS = [
    ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"],
    [" volume ", " CLOSE", "low|X", "High|X|Y", "open", " Date "],
    ["Datetime", "Adj Close", "Close", "close", "High", "Low", "Open", "Volume"],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    builders = {
        "stocks": _stocks,
        "listings": _generate_listings,
        "raw_prices": _generate_raw_prices,
        "warehouse_prices": _generate_warehouse_prices,
        "vendor_downloads": _generate_downloads,
        "vendor_panels": _generate_panels,
        "ingestion_log": _generate_run_log,
        "quality_log": _generate_check_log,
        "run_requests": _generate_run_requests,
        "watchlist": _generate_watchlist,
        "api_requests": _generate_api_requests,
    }
    tables = {name: list(build(rng)) for name, build in builders.items()}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: Random):
    """Pick from a small set of timestamps so ties are common. Many fall on or near a day or hour boundary."""
    days = rng.choice([0, 1, 2, 7, 8, 10, 15, 20, 38, 60])
    jitter = timedelta(microseconds=rng.choice([0, 0, -1, 1, 500_000]))
    return NOON + timedelta(days=-days, hours=rng.choice([0, 11, 12, 12])) + jitter


def _random_batch_id(rng: Random) -> str:
    return f"batch-{min(rng.randrange(40), rng.randrange(40))}"


def _stocks(rng: Random):
    for stock_id, symbol in enumerate(SYMBOLS, -1):
        yield make_stock(
            stock_id,
            symbol,
            company_name=rng.choice(COMPANY_NAMES),
            sector=rng.choice(SECTORS),
            exchange=rng.choice([None, "XN"]),
            is_active=symbol not in ("AAA", "S11"),
        )


def _generate_listings(rng: Random):
    for listing_id in range(60):
        yield {
            "listing_id": listing_id,
            "symbol": rng.choice(
                [None, "AAA", "aAa", "NEW", "𝒳" * 20, *UNKNOWN_SYMBOLS]
            ),
            "company_name": rng.choice([None, "n" * 150, "n" * 151, *COMPANY_NAMES]),
            "sector": rng.choice(["s" * 100, "s" * 101, *SECTORS]),
            "exchange": rng.choice([None, "XN", "e" * 50, "e" * 51]),
        }


def _corrupt_bar(rng: Random, bar: dict) -> dict:
    field = rng.choice(["open", "high", "low", "close", "volume"])
    return {**bar, field: rng.choice([None, 0, -3, 1, 500])}


def _generate_closes(rng: Random, symbol: str) -> list:
    if symbol == "S0":
        return [
            rng.choice(["0.0001", "0.0003", "1", "9999999999.9999"]) for _ in range(80)
        ]
    if symbol == "S1":
        return [10] * 80
    if symbol in ("S2", "S3", "S4", "S5"):
        return [20 + day % 7 if rng.random() < 0.8 else 21.5 for day in range(80)]
    factors = ["1", "1", "1", "1", "1.01", "0.9873", "1.0211", "0.99"] * 4
    factors += ["1.4", "0.6", "0.5", "2.2", "1.8", "3", "0.1", "10"]
    closes = [Decimal(100)]
    for _ in range({"S6": 0, "S7": 3}.get(symbol, 79)):
        closes.append(round(closes[-1] * Decimal(rng.choice(factors)), 4))
    return closes


def _generate_raw_prices(rng: Random):
    ids = count(-5)
    for day in (date.min, date(1582, 10, 10), date.max):
        yield make_raw_row(next(ids), "S8", day, 100)
    for symbol in [name for name in SYMBOLS if name != "S10"] + UNKNOWN_SYMBOLS[:2]:
        interval_days = 6 if symbol == "S8" else 1
        volumes = (
            [LONG_MAX, -LONG_MAX, 1, None]
            if symbol == "S7"
            else [100] * 8 + [None, -101]
        )
        for age, close in enumerate(
            _generate_closes(rng, symbol), 4 if symbol == "S9" else -1
        ):
            bar = make_flat_bar(
                days_ago(age * interval_days), close, volume=rng.choice(volumes)
            )
            is_hot_key = symbol == "^ORVEXA" and age == 3
            for _ in range(
                900 if is_hot_key else rng.choice([0] + [1] * 12 + [2, 2, 4])
            ):
                metadata = {
                    "ingested_at": _random_timestamp(rng),
                    "batch_id": _random_batch_id(rng),
                }
                values = _corrupt_bar(rng, bar) if rng.random() < 0.08 else bar
                yield {
                    "id": next(ids),
                    "symbol": symbol,
                    "source": rng.choice("ab"),
                    **metadata,
                    **values,
                }


def _generate_warehouse_prices(rng: Random):
    for price_id in range(400):
        bar = make_flat_bar(
            days_ago(rng.randrange(-2, 25)), rng.choice([10, 10, 100, None])
        )
        metadata = {
            "price_id": price_id,
            "stock_id": rng.randrange(8, 26),
            "loaded_at": _random_timestamp(rng),
        }
        yield {**metadata, **(_corrupt_bar(rng, bar) if rng.random() < 0.3 else bar)}


def _generate_csv_body(rng: Random, header: list[str], days: list[date]) -> str:
    def generate_cell(name: str, day: date) -> str:
        if "date" in name.lower():
            valid_dates = [
                str(day),
                f" {day} ",
                f"{day}T22:00:00-04:00",
                f"{day} 00:00:00+05:30",
            ]
            return rng.choice(BAD_DATES if rng.random() < 0.1 else valid_dates)
        return rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.15 else "10"

    lines = [header]
    for day in days:
        cells = [generate_cell(name, day) for name in header]
        lines.append(rng.choice([cells] * 12 + [cells[:-1], cells + [""], [], [" "]]))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(",".join(cells) for cells in lines) + rng.choice(
        ["", line_ending]
    )


def _generate_downloads(rng: Random):
    malformed_bodies = [
        None,
        "",
        "\n",
        "<html>\nclosed, sorry\n</html>",
        ",".join(HEADERS[0]),
    ]
    malformed_bodies += [
        "Date,Open,Close\n2026-03-09,1,1",
        ",".join(HEADERS[0]) + "\nnothing",
    ]
    for download_id in range(160):
        days = [
            days_ago(rng.choice([-1, 0, 1, 2, 7, 8, 68, 69, 72, 160, 161, 365, 366]))
            for _ in "a" * 12
        ]
        body = (
            rng.choice(malformed_bodies)
            if rng.random() < 0.3
            else _generate_csv_body(rng, rng.choice(HEADERS), days)
        )
        row = make_download(
            download_id,
            rng.choice(SYMBOLS + UNKNOWN_SYMBOLS),
            body,
            batch_id=_random_batch_id(rng),
            run_mode=rng.choice(["INCREMENTAL", "BACKFILL", "BACKFILL_RANGE"]),
            start_date=days_ago(rng.choice([7, 160])),
            end_date=days_ago(rng.choice([-1, 1])),
            fetched_at=_random_timestamp(rng),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_panels(rng: Random):
    yield {"panel_id": -1, "fetched_at": NOON, "body": None}
    yield {"panel_id": 0, "fetched_at": NOON, "body": ""}
    fields = ["Open", " HIGH ", "low", "Close", "close", "Adj Close", "Volume"]
    for panel_id in range(1, 12):
        names = [
            f"{field}|{symbol}"
            for field in fields
            for symbol in ("AAA", "aaa", " a|b ", "物産")
        ]
        header = ["Date", *rng.sample([*names, "Close", "note"], len(names))]
        days = [days_ago(rng.randrange(5)) for _ in range(10)]
        yield {
            "panel_id": panel_id,
            "fetched_at": NOON,
            "body": _generate_csv_body(rng, header, days),
        }


def _generate_run_log(rng: Random):
    prefixes = [
        "window INCREMENTAL 2026-03-01 -> 2026-03-08; ",
        "window A_B 2026-02-30 -> 2026-03-08; ",
    ]
    prefixes += [
        "window daily 2026-03-01 -> 2026-03-08; ",
        " window X 2026-03-01 -> 2026-03-08; ",
        "",
    ]
    suffixes = [
        "all symbols ok",
        "failed symbols: ",
        "failed symbols: AAA, aaa,, AAA ,S10",
    ]
    suffixes += [
        "failed symbols: S1, failed symbols: S2",
        "failed symbols: " + "S3, NOPE, " * 250,
    ]
    for log_id in range(3, 45):
        counts = {
            name: rng.randrange(9)
            for name in ("symbols_total", "symbols_ok", "symbols_failed")
        }
        message = (rng.choice(prefixes) + rng.choice(suffixes))[:2000]
        yield {
            "log_id": log_id,
            "batch_id": f"batch-{log_id}",
            "run_started_at": _random_timestamp(rng),
            "run_ended_at": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                ]
            ),
            "rows_inserted": rng.choice([0, 2**31 - 1]),
            "status": rng.choice(
                ["RUNNING", "SUCCESS", "SUCCESS", "PARTIAL", "FAILED", "success"]
            ),
            "message": rng.choice([None, message, message, message]),
            **counts,
        }


def _generate_check_log(rng: Random):
    for check_id in range(4000):
        yield {
            "check_id": check_id,
            "batch_id": None if rng.random() < 0.02 else _random_batch_id(rng),
            "check_name": rng.choice("abcdefghijkA"),
            "check_target": "prices",
            "failed_records": rng.choice([0, 2**31 - 1]),
            "severity": rng.choice(["ERROR", "WARN", "error"]),
            "passed": rng.random() < 0.9,
            "details": rng.choice([None, "text"]),
            "checked_at": _random_timestamp(rng),
        }


def _generate_run_requests(rng: Random):
    dates = [
        None,
        None,
        None,
        "",
        "  ",
        "2026-03-01 09:00",
        "2026-03-01\n",
        " 2026-02-01 ",
        "2027-06-01",
    ]
    dates += [*BAD_DATES[:2], *(str(days_ago(days)) for days in (-1, 0, 0, 9, 40, 400))]
    for request_id in range(300):
        symbols = ",".join(
            rng.choices([*SYMBOLS, " s1 ", " ", "nope"], k=rng.randrange(1, 7))
        )
        yield {
            "request_id": request_id,
            "run_date": rng.choice([TODAY, TODAY, days_ago(30)]),
            "start_text": rng.choice(dates),
            "end_text": rng.choice(dates),
            "symbols_text": rng.choice(
                [None, "", "  ", " , ,", symbols, symbols, symbols, symbols]
            ),
            "raw_is_empty": rng.random() < 0.5,
        }


def _generate_watchlist(rng: Random):
    ids = count(10)
    for user_id in range(20):
        for stock_id in rng.sample(
            range(-1, 26), 27 if user_id < 2 else rng.randrange(1, 8)
        ):
            entry = {
                "user_id": user_id,
                "stock_id": stock_id,
                "added_on": _random_timestamp(rng),
            }
            yield {"watchlist_id": next(ids), **entry}
    yield {"watchlist_id": 1, "user_id": 30, "stock_id": 99, "added_on": NOON}


def _generate_api_requests(rng: Random):
    routes = [
        "watch_add",
        "watch_add",
        "watch_remove",
        "detail",
        "history",
        "search",
        "list",
    ]
    search_texts = [
        None,
        "",
        " ",
        "%",
        "_",
        "a",
        " LTD ",
        "é",
        "e",
        "société ång",
        "mühlen & sons",
        "s1",
    ]
    search_texts += ["aaasame", "same ltd x", "𝒳", "x" * 20, "x" * 21]
    for call_id in range(1200):
        is_hot_key = rng.random() < 0.3
        row = {
            "call_id": call_id,
            "user_id": 0 if is_hot_key else rng.randrange(24),
            "requested_at": _random_timestamp(rng),
            "route": rng.choice(routes),
            "symbol": (
                "aaa"
                if is_hot_key
                else rng.choice([None, "  ", " s1 ", *SYMBOLS[:14], *UNKNOWN_SYMBOLS])
            ),
            "history_days": rng.choice([None, 0, 1, 30, 90, 3650, 3651, -(2**31)]),
            "search_text": rng.choice(search_texts),
            "sector": rng.choice(["s" * 101, *SECTORS]),
            "sort_by": rng.choice(
                [None, "symbol", "company", "sector", "close", "return", "Close"]
            ),
            "sort_order": rng.choice([None, "asc", "desc", "desc", "DESC"]),
        }
        yield from [row] * rng.choice([1, 1, 1, 2])
