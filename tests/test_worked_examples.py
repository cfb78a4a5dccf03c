"""Tests for report queries on small datasets against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from barhouse.queries.catalog import all_queries
from tests.support import (
    NOON,
    TODAY,
    days_ago,
    make_download,
    make_raw_row,
    make_response_body,
    make_stock,
    values,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables.

    ``closes`` maps each symbol to its closing prices keyed by age in days. It populates the default
    ``raw_prices`` and ``stocks`` tables, with stock IDs starting at 1.
    """

    def run_query(name, columns, closes=(), **tables):
        bars = [
            (symbol, days_ago(age), close)
            for symbol in closes
            for age, close in closes[symbol].items()
        ]
        tables.setdefault(
            "raw_prices", [make_raw_row(n, *bar) for n, bar in enumerate(bars)]
        )
        tables.setdefault(
            "stocks", [make_stock(n, symbol) for n, symbol in enumerate(closes, 1)]
        )
        return values(
            all_queries()[name](spark, write_tables(tmp_path, **tables)),
            *columns.split()
        )

    return run_query


def index_closes_by_days_ago(*closes):
    return dict(enumerate(reversed(closes)))


def test_crossovers_ignore_days_with_equal_moving_averages(report):
    # The moving averages are equal for seven bars. Then the short average is above, equal, below, and above again.
    closes = {"A": index_closes_by_days_ago(*[10] * 7, 12, 8, 6, 20)}
    assert report(
        "average_crossovers", "trade_date direction days_since_previous", closes
    ) == [
        (days_ago(1), "down", None),
        (TODAY, "up", 1),
    ]


def test_backtest_lags_signal_by_one_day_and_treats_split_as_zero_return(report):
    closes = {"A": index_closes_by_days_ago(*[100] * 7, 110, 121, 96.8, 48.4, 60.5)}
    columns = "bar_count held_bars trades hold_value signal_value lowest_to_peak"
    assert report("trend_backtest", columns, closes) == [
        (12, 3, 1, approx(121), approx(88), approx(0.8))
    ]


def test_range_performance_includes_start_date(report):
    closes = {"A": {31: 200, 30: 100, 20: 150, 10: 120, 0: 180}}
    actual = report(
        "range_performance",
        "range_days bar_count range_high change_pct max_drawdown_pct",
        closes,
    )
    assert actual == [
        (30, 4, 180, 80, 20),
        *((days, 5, 200, -10, 50) for days in (90, 180, 365)),
    ]


def test_period_bars_handle_sunday_as_week_end_and_month_start(report):
    closes = {"A": {11: 5, 9: 7, 8: 6}}
    assert report(
        "period_bars", "grain period_start open high low close volume", closes
    ) == [
        ("month", date(2026, 2, 1), 5, 5, 5, 5, 100),
        ("month", date(2026, 3, 1), 7, 7, 6, 6, 200),
        ("week", date(2026, 2, 23), 5, 7, 5, 7, 200),
        ("week", date(2026, 3, 2), 6, 6, 6, 6, 100),
    ]


def test_split_ratio_tolerance_includes_exactly_ten_percent(report):
    closes = {
        "ON": index_closes_by_days_ago(22, 10, 30),
        "OFF": index_closes_by_days_ago(22.01, 10),
        "HUGE": index_closes_by_days_ago(21, 1),
    }
    actual = report(
        "split_adjusted_prices",
        "stock_id trade_date split_factor adjusted_close",
        closes,
    )
    assert [row[2:] for row in actual] == [
        (1, 33),
        (0.5, 30),
        (3, 30),
        (1, 22.01),
        (1, 10),
        (1, 21),
        (1, 1),
    ]


def test_beta_requires_thirty_return_pairs(report):
    # Daily returns alternate between +25% and -20% for the index, and +28% and -21.875% for the stock.
    closes = {
        "^ORVEXA": index_closes_by_days_ago(*[100, 125] * 15, 100),
        "A": index_closes_by_days_ago(*[100, 128] * 15, 100),
        "SHORT": index_closes_by_days_ago(*[128, 100] * 15),
        "FLAT": index_closes_by_days_ago(*[5] * 31),
    }
    assert report(
        "index_beta", "stock_id pair_count beta alpha correlation", closes
    ) == [
        (2, 30, approx(49.875 / 45), approx(28 - 25 * 49.875 / 45), approx(1)),
        (4, 30, 0, 0, None),
    ]


def test_outlier_return_is_included_in_breadth_but_excluded_from_sector_level(report):
    closes = {
        "A": index_closes_by_days_ago(100, 140, 126),
        "B": index_closes_by_days_ago(100, 50, 50),
    }
    actual = report(
        "sector_history",
        "trade_date advancers decliners avg_daily_return sector_level",
        closes,
    )
    assert [row[1:] for row in actual] == [
        (0, 0, None, 100),
        (1, 1, 40, approx(140)),
        (0, 1, -5, approx(133)),
    ]


def test_gap_counts_only_days_when_another_stock_traded(report):
    closes = {
        "A": dict.fromkeys([9, 8, 7, 4, 3, 0], 1),
        "B": {8: 1, 7: None, 5: None, 3: 1},
    }
    actual = report(
        "missing_trading_days",
        "symbol gap_start gap_end missing_days rejected_days",
        closes,
    )
    assert actual == [("B", days_ago(7), days_ago(4), 2, 1)]


def test_stale_price_detection_requires_five_consecutive_equal_closes(report):
    closes = {
        "A": {**index_closes_by_days_ago(1, 1, 1, 1, 2, 2, 2, 2, 1, 1, 1, 1, 1), 40: 1}
    }
    assert report(
        "frozen_prices", "first_date last_date total_volume ongoing", closes
    ) == [
        (days_ago(40), days_ago(9), 500, False),
        (days_ago(4), TODAY, 500, True),
    ]


def test_reverting_to_earlier_values_creates_new_version(report):
    rows = [
        make_raw_row(n, "A", TODAY, close)
        for n, close in enumerate([5, 5, None, None, 5])
    ]
    v2_valid_from, v3_valid_from = (
        NOON + timedelta(seconds=seconds) for seconds in (2, 4)
    )
    assert report(
        "bar_version_history",
        "version_no close valid_from valid_to deliveries",
        raw_prices=rows,
    ) == [
        (1, 5, NOON, v2_valid_from, 2),
        (2, None, v2_valid_from, v3_valid_from, 2),
        (3, 5, v3_valid_from, None, 1),
    ]


def test_run_duration_uses_lower_median_for_even_run_count(report):
    def make_run(age, duration_seconds, status):
        started_at = NOON - timedelta(days=age)
        ended_at = duration_seconds and started_at + timedelta(seconds=duration_seconds)
        return {
            "run_started_at": started_at,
            "run_ended_at": ended_at,
            "status": status,
        }

    runs = [
        make_run(5, 2.5, "FAILED"),
        *(make_run(2, n, "SUCCESS") for n in (40, 10, 30, 20)),
        make_run(0, None, "RUNNING"),
    ]
    runs = [{"log_id": n, **run} for n, run in enumerate(runs)]
    columns = "run_date runs running_runs median_seconds p95_seconds median_change"
    assert report("run_health_daily", columns, ingestion_log=runs) == [
        (days_ago(5), 1, 0, 3, 3, None),
        (days_ago(2), 4, 0, 20, 40, 17),
        (TODAY, 1, 1, None, None, None),
    ]


def test_failure_streak_spans_unchecked_days_and_resets_on_successful_retry(report):
    results = [
        (9, "a", 2),
        (4, None, 1),
        (4, None, 3),
        (3, "b", 7),
        (3, "b", 0),
        (0, "c", 1),
    ]
    checks = [
        {
            "check_id": n,
            "batch_id": batch_id,
            "check_name": "x",
            "failed_records": num_failed,
            "passed": not num_failed,
        }
        | {"checked_at": NOON - timedelta(days=age)}
        for n, (age, batch_id, num_failed) in enumerate(results)
    ]
    actual = report(
        "quality_trend",
        "check_date results failed_records failing_streak",
        quality_log=checks,
    )
    assert [row[1:] for row in actual] == [(1, 2, 1), (2, 4, 2), (1, 0, 0), (1, 1, 1)]


def test_window_slice_bounds_are_inclusive(report):
    parameters = [
        {},
        {
            "start_text": str(days_ago(8)),
            "end_text": str(days_ago(7)),
            "symbols_text": "a",
        },
        {"symbols_text": ","},
        {"symbols_text": "nobody"},
    ]
    requests = [
        {"request_id": n, "run_date": TODAY, "raw_is_empty": False, **p}
        for n, p in enumerate(parameters)
    ]
    closes = {"A": {9: 1, 8: 1, 7: None, 6: 1}, "B": {0: 1}}
    columns = "request_id bar_count symbols_found first_bar"
    assert report("window_slice", columns, closes, run_requests=requests) == [
        (0, 3, 2, days_ago(7)),
        (1, 2, 1, days_ago(8)),
        (2, 0, 0, None),
    ]


def test_watchlist_risk_includes_stock_from_day_after_it_was_added(report):
    closes = {
        "A": index_closes_by_days_ago(100, 110, 99, 99),
        "B": index_closes_by_days_ago(100, 50, 65, 52),
    }
    entries = [
        {
            "watchlist_id": n,
            "user_id": 7,
            "stock_id": n,
            "added_on": NOON - timedelta(days=age),
        }
        for n, age in ((1, 3), (2, 2))
    ]
    columns = "return_days mean_return volatility worst_return worst_date"
    actual = report("watchlist_risk", columns, closes, watchlist=entries)
    assert actual == [(3, Decimal("3.3333"), approx(20 / 3**0.5), -10, TODAY)]


def test_empty_response_counts_as_neither_error_nor_success(report):
    valid_body = make_response_body({TODAY: 1})
    attempts = [
        ("A", valid_body, 1),
        ("B", None, 1),
        ("B", valid_body, 2),
        ("C", "", 1),
        ("C", None, 2),
        ("C", None, 3),
    ]
    downloads = [
        make_download(n, symbol, body, attempt=attempt)
        for n, (symbol, body, attempt) in enumerate(attempts)
    ]
    columns = "requests attempts errors served_at_once saved_by_retry never_served"
    assert report("download_retries", columns, vendor_downloads=downloads) == [
        (3, 6, 3, 1, 1, 1)
    ]


def test_point_in_time_lookup_includes_rows_ingested_at_or_before_request_time(report):
    versions = [(days_ago(1), 10), (TODAY, 20), (TODAY, None), (days_ago(1), 11)]
    rows = [make_raw_row(n, "A", *version) for n, version in enumerate(versions, 1)]
    base_request = {"user_id": 7, "route": "detail", "symbol": "a"}
    requests = [
        {"call_id": n, "requested_at": NOON + timedelta(seconds=n), **base_request}
        for n in range(5)
    ]
    tables = {
        "stocks": [make_stock(1, "A")],
        "raw_prices": rows,
        "api_requests": requests,
    }
    assert report(
        "point_in_time_quotes",
        "call_id seen_close seen_return seen_avg_7d verdict",
        **tables
    ) == [
        (0, None, None, None, "no_data"),
        (1, 10, None, 10, "corrected"),
        (2, 20, 100, 15, "withdrawn"),
        (3, 10, None, 10, "corrected"),
        (4, 11, None, 11, "confirmed"),
    ]
