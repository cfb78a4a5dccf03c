"""Tests for the data quality gate and model validation."""

import pytest

from barhouse.operators.quality import CHECKS, evaluate_checks
from barhouse.plans.build import build_models
from barhouse.plans.gate import run_gate
from barhouse.plans.reports import RunFailed
from barhouse.schemas import METRICS, PRICES, RAW_PRICES, RUN_LOG, STOCKS
from tests.support import (
    NOON,
    TODAY,
    days_ago,
    make_flat_bar,
    make_dataframe,
    make_raw_row,
    make_stock,
    values,
)


def make_price_row(trade_date=TODAY, close=10, **overrides):
    return make_flat_bar(trade_date, close, **{"stock_id": 1, **overrides})


def run_checks(spark, prices, returns=(-40, 40, None)):
    metrics_df = make_dataframe(
        spark, METRICS, [{"daily_return": value} for value in returns]
    )
    stocks_df = make_dataframe(spark, STOCKS, [make_stock(1, "AAA")])
    return evaluate_checks(
        make_dataframe(spark, PRICES, prices), metrics_df, stocks_df, TODAY
    )


@pytest.mark.parametrize(
    "failing, tables",
    [
        ([], {"prices": [make_price_row(days_ago(5))]}),
        ([("warehouse_not_empty", 1)], {"prices": []}),
        ([("metrics_not_empty", 1)], {"prices": [make_price_row()], "returns": []}),
        ([("no_duplicate_prices", 1)], {"prices": [make_price_row()] * 3}),
        ([("no_null_close", 1)], {"prices": [make_price_row(close=None)]}),
        ([("prices_positive", 1)], {"prices": [make_price_row(low=0)]}),
        ([("high_low_consistent", 1)], {"prices": [make_price_row(open=11, low=None)]}),
        ([("no_future_dates", 1)], {"prices": [make_price_row(days_ago(-1))]}),
        (
            [("orphan_prices", 2)],
            {"prices": [make_price_row(stock_id=2), make_price_row(stock_id=None)]},
        ),
        (
            [("extreme_daily_move", 2)],
            {"prices": [make_price_row()], "returns": [-40.0001, 41]},
        ),
        ([("data_freshness", 1)], {"prices": [make_price_row(days_ago(6))]}),
    ],
)
def test_each_violation_fails_only_the_matching_check(spark, failing, tables):
    results_df = run_checks(spark, **tables)
    assert (
        values(results_df.where("NOT passed"), "check_name", "failed_records")
        == failing
    )


def test_errors_fail_the_gate_after_all_results_are_logged(spark, warehouse):
    with pytest.raises(
        RunFailed, match=r"gate failed: no_null_close \(1\), orphan_prices \(1\)"
    ):
        run_gate(
            warehouse,
            run_checks(spark, [make_price_row(close=None, stock_id=2)]),
            "manual",
        )
    assert values(warehouse.check_log.read(), "batch_id") == ["manual"] * len(CHECKS)


def test_warnings_are_logged_under_latest_batch_without_failing(spark, warehouse):
    runs = [
        {"batch_id": f"batch {n}", "log_id": n, "run_started_at": NOON} for n in (2, 1)
    ]
    warehouse.run_log.append(make_dataframe(spark, RUN_LOG, runs))
    gate_report = run_gate(
        warehouse, run_checks(spark, [make_price_row(days_ago(9))])
    ).gate
    assert (gate_report.batch_id, gate_report.checks_passed, gate_report.warnings) == (
        "batch 2",
        9,
        {"data_freshness": 1},
    )


def test_failed_model_test_skips_downstream_models(spark, warehouse):
    raw_df = make_dataframe(spark, RAW_PRICES, [make_raw_row(1, "AAA", TODAY, 10)])
    with pytest.raises(RunFailed, match="unique on stocks.symbol"):
        build_models(
            warehouse,
            raw_df,
            make_dataframe(spark, STOCKS, [make_stock(1, "AAA"), make_stock(2, "AAA")]),
            TODAY,
        )
    assert warehouse.prices.is_empty()

    warehouse.prices.append(make_dataframe(spark, PRICES, [make_price_row(stock_id=7)]))
    with pytest.raises(RunFailed, match="relationships on warehouse_prices.stock_id"):
        build_models(
            warehouse,
            raw_df,
            make_dataframe(spark, STOCKS, [make_stock(1, "AAA")]),
            TODAY,
        )
    assert values(warehouse.prices.read(), "stock_id") == [1, 7]
    assert warehouse.metrics.is_empty()
