"""Tests for load window planning, symbol resolution and run status."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barhouse.operators.grading import grade_downloads, run_status
from barhouse.plans.ingest import plan_window, requested_symbols
from barhouse.plans.reports import LoadWindow, RequestRejected
from barhouse.schemas import LONG, STOCKS, VENDOR_DOWNLOADS, table
from tests.support import (
    TODAY,
    days_ago,
    make_download,
    make_dataframe,
    make_response_body,
    make_stock,
    values,
)

NEW_YEAR = date(2026, 1, 1)


@pytest.mark.parametrize(
    "start, end, raw_is_empty, window",
    [
        (None, None, True, ("BACKFILL", days_ago(365), TODAY)),
        (None, None, False, ("INCREMENTAL", days_ago(7), TODAY)),
        ("", "  ", False, ("INCREMENTAL", days_ago(7), TODAY)),
        ("2026-01-01", " 2026-01-01 ", True, ("BACKFILL_RANGE", NEW_YEAR, NEW_YEAR)),
        (NEW_YEAR, None, False, ("BACKFILL_RANGE", NEW_YEAR, TODAY)),
        (None, NEW_YEAR, False, ("BACKFILL_RANGE", date(2025, 1, 1), NEW_YEAR)),
        (NEW_YEAR, days_ago(-30), False, ("BACKFILL_RANGE", NEW_YEAR, TODAY)),
        (None, days_ago(-30), False, ("BACKFILL_RANGE", days_ago(335), TODAY)),
    ],
)
def test_plan_window_resolves_mode_and_dates(spark, start, end, raw_is_empty, window):
    assert plan_window(spark, TODAY, start, end, raw_is_empty) == LoadWindow(*window)


@pytest.mark.parametrize(
    "start, end, error",
    [
        ("01/02/2026", "nonsense", "bad_start"),
        (None, "2026-02-30", "bad_end"),
        (days_ago(-1), None, "future_start"),
        (None, days_ago(-366), "future_start"),
        (days_ago(1), days_ago(2), "start_after_end"),
    ],
)
def test_plan_window_rejects_invalid_dates(spark, start, end, error):
    with pytest.raises(RequestRejected, match=error):
        plan_window(spark, TODAY, start, end, raw_is_empty=False)


@pytest.fixture
def stocks(spark):
    rows = [
        make_stock(1, "AAA"),
        make_stock(2, "Bbb"),
        make_stock(3, "OLD", is_active=False),
    ]
    return make_dataframe(spark, STOCKS, rows)


@pytest.mark.parametrize(
    "symbols, resolved",
    [
        (None, ["AAA", "Bbb"]),
        (" ", ["AAA", "Bbb"]),
        (" bbb ,aaa,BBB", ["Bbb", "AAA"]),
        (["aaa"], ["AAA"]),
        (",", []),
    ],
)
def test_symbols_are_resolved_in_request_order(stocks, symbols, resolved):
    actual = values(requested_symbols(stocks, symbols), "place", "symbol")
    assert [symbol for _, symbol in actual] == resolved


def test_every_unknown_symbol_is_reported(stocks):
    symbols = [f"X{n}" for n in range(25)]
    with pytest.raises(RequestRejected, match="25 unknown") as exc_info:
        requested_symbols(stocks, symbols)
    assert str(symbols) in str(exc_info.value) and exc_info.value.names.count() == 25


def test_unknown_and_inactive_symbols_are_rejected(stocks):
    with pytest.raises(RequestRejected, match=r"\['TYPO', 'OLD'\]"):
        requested_symbols(stocks, "AAA,typo,OLD")
    with pytest.raises(RequestRejected, match="OLD"):
        requested_symbols(stocks, stocks)


def test_run_status_is_partial_at_exactly_forty_percent_failures(spark):
    cases = {
        (0, 0): "FAILED",
        (0, 12): "SUCCESS",
        (4, 10): "PARTIAL",
        (401, 1000): "FAILED",
    }
    runs = make_dataframe(
        spark,
        table(failed=LONG, total=LONG),
        [{"failed": f, "total": t} for f, t in cases],
    )
    result = runs.withColumn("status", run_status(F.col("failed"), F.col("total")))
    assert {
        (f, t): status for f, t, status in values(result, "failed", "total", "status")
    } == cases


def test_outage_message_lists_symbols_in_request_order_and_is_truncated(spark):
    symbols = [chr(0x9000 - n) for n in range(1500)]
    rows = [make_download(n, symbol, None) for n, symbol in enumerate(symbols)]
    rows.append(make_download(2000, symbols[0], make_response_body({TODAY: 1})))
    summary = grade_downloads(make_dataframe(spark, VENDOR_DOWNLOADS, rows)).first()

    full_message = f"window INCREMENTAL 2026-03-03 -> 2026-03-10; failed symbols: {', '.join(symbols[1:])}"
    assert (summary.symbols_ok, summary.symbols_failed, summary.message) == (
        1,
        1499,
        full_message[:2000],
    )
