"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from barhouse.analytics import correlation
from barhouse.analytics.correlation import find_correlated_pairs
from barhouse.analytics.sketches import find_frequent_symbols, estimate_return_quantiles
from barhouse.queries import sql
from barhouse.queries.market import approx_correlated_pairs, approx_return_quantiles
from barhouse.queries.operations import approx_coverage, approx_hot_symbols
from barhouse.schemas import API_REQUESTS, DATE, LONG, PERCENT, table
from tests.support import (
    NOON,
    days_ago,
    make_dataframe,
    collect_records,
    run_sql,
    values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, returns):
    groups = defaultdict(list)
    for row in returns:
        groups[row["sector"], row["trade_date"].replace(day=1)].append(
            row["daily_return"]
        )
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        sorted_returns = sorted(groups[row["sector"], row["month_start"]])
        min_rank = bisect_left(sorted_returns, row["estimate"]) + 1
        max_rank = bisect_right(sorted_returns, row["estimate"])
        target_rank = len(sorted_returns) * row["percentile"] / 100
        tolerance = len(sorted_returns) * 0.002 + 1
        assert row["return_count"] == len(sorted_returns)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_quantiles(spark, data_dir):
    returns = run_sql(data_dir, sql.statement("sector_returns")).to_pylist()
    assert_quantiles(collect_records(approx_return_quantiles(spark, data_dir)), returns)


def test_quantiles_when_group_far_exceeds_sketch_size(spark):
    returns_df = spark.range(60_000, numPartitions=12).selectExpr(
        "'Banks' AS sector",
        "DATE '2026-03-02' AS trade_date",
        "CAST(tan(id) AS DECIMAL(10, 4)) AS daily_return",
    )
    assert_quantiles(
        collect_records(estimate_return_quantiles(returns_df)),
        collect_records(returns_df),
    )


def test_coverage(spark, data_dir):
    bars_by_load_date = defaultdict(list)
    for row in run_sql(data_dir, "FROM raw_prices").to_pylist():
        bars_by_load_date[row["ingested_at"].date()].append(
            (row["symbol"], row["trade_date"])
        )
    estimates = {
        row["load_date"]: row
        for row in collect_records(approx_coverage(spark, data_dir))
    }
    assert estimates.keys() == bars_by_load_date.keys()

    cumulative_keys = set()
    for day, bars in sorted(bars_by_load_date.items()):
        cumulative_keys.update(bars)
        assert estimates[day]["row_count"] == len(bars)
        for scope, keys in {"day": set(bars), "total": cumulative_keys}.items():
            for name, exact_count in {
                "bars": len(keys),
                "symbols": len(dict(keys)),
            }.items():
                assert estimates[day][f"{scope}_{name}"] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def assert_hot_symbols(estimates, requests):
    counts, daily_totals = Counter(), Counter()
    for call in {row["call_id"]: row for row in requests}.values():
        symbol = (call["symbol"] or "").strip(" ").upper()
        day = call["requested_at"].date()
        if symbol and call["route"] in ("detail", "history"):
            counts[day, symbol] += 1
            daily_totals[day] += 1
    estimates = {(row["request_date"], row["symbol"]): row for row in estimates}
    assert {
        key for key in counts if counts[key] >= daily_totals[key[0]] * 0.01
    } <= estimates.keys()
    for key, row in estimates.items():
        error_bound = daily_totals[key[0]] * 0.005
        assert row["day_requests"] == daily_totals[key[0]]
        assert (
            counts[key] >= error_bound >= abs(row["estimated_requests"] - counts[key])
        )


def test_hot_symbols(spark, data_dir):
    requests = run_sql(data_dir, "FROM api_requests").to_pylist()
    assert_hot_symbols(collect_records(approx_hot_symbols(spark, data_dir)), requests)


def test_hot_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbols = (
        ["hot"] * 10_000
        + ["edge"] * 300
        + ["cool"] * 149
        + [f"s{n}" for n in range(19_551)]
    )
    requests = [
        {"call_id": n, "requested_at": NOON, "route": "detail", "symbol": symbol}
        for n, symbol in enumerate(symbols)
    ]
    assert_hot_symbols(
        collect_records(
            find_frequent_symbols(make_dataframe(spark, API_REQUESTS, requests))
        ),
        requests,
    )


def test_correlated_pairs_have_no_false_positives_and_high_recall(spark, data_dir):
    def index_by_pair(rows):
        return {(row["stock_id"], row["other_stock_id"]): row for row in rows}

    expected = index_by_pair(
        run_sql(data_dir, sql.statement("all_correlated_pairs")).to_pylist()
    )
    actual = index_by_pair(collect_records(approx_correlated_pairs(spark, data_dir)))
    assert all(row == pytest.approx(expected[pair]) for pair, row in actual.items())
    assert len(actual) >= 0.9 * len(expected)


def test_correlated_pairs_exclude_short_constant_and_anticorrelated_series(spark):
    returns = np.random.default_rng(0).normal(size=300).round(4)
    histories = {
        1: returns,
        2: returns[:200] * 2,
        3: returns[:199],
        4: -returns,
        5: [1] * 300,
        6: [1] * 300,
    }
    rows = [
        {"stock_id": stock_id, "trade_date": days_ago(age), "daily_return": value}
        for stock_id, history in histories.items()
        for age, value in enumerate(history)
    ]
    returns_df = make_dataframe(
        spark, table(stock_id=LONG, trade_date=DATE, daily_return=PERCENT), rows
    )
    pairs_df = find_correlated_pairs(returns_df)
    assert values(pairs_df, *pairs_df.columns) == [(1, 2, 200, pytest.approx(1))]


def generate_correlated_returns(rng, scenario):
    """Yield (ages in days, returns) per stock for 30 pairs with 0.78 correlation on overlapping days."""
    for pair_index in range(30):
        ages = [np.arange(300), np.arange(210)]
        if scenario == "long against short":
            ages[0] = np.arange(750)
        elif scenario.endswith("gaps"):
            ages = [
                np.flatnonzero(
                    rng.random(600) < (0.92 if scenario == "few gaps" else 0.65)
                )
                for _ in range(2)
            ]
        base, noise = rng.normal(size=(2, 750))
        overlap = np.intersect1d(*ages)
        noise -= np.polyfit(base[overlap], noise[overlap], 1)[0] * base
        correlated = (
            0.78 * base / base[overlap].std()
            + (1 - 0.78**2) ** 0.5 * noise / noise[overlap].std()
        )
        if scenario == "split before the overlap":
            base[210 + pair_index] = -33.3
        yield from ((ages[0], base), (ages[1], correlated))


@pytest.mark.parametrize("band_bits", [8, 11])
def test_finds_pairs_regardless_of_returns_outside_overlap(spark, band_bits):
    rng = np.random.default_rng(2)
    scenarios = [
        "split before the overlap",
        "long against short",
        "few gaps",
        "many gaps",
    ]
    histories = [
        history
        for scenario in scenarios
        for history in generate_correlated_returns(rng, scenario)
    ]
    rows = [
        {
            "stock_id": stock_id,
            "trade_date": days_ago(int(age)),
            "daily_return": returns[age],
        }
        for stock_id, (ages, returns) in enumerate(histories)
        for age in ages
    ]
    returns_df = make_dataframe(
        spark, table(stock_id=LONG, trade_date=DATE, daily_return=PERCENT), rows
    )
    pair_counts = Counter(
        scenarios[n // 60]
        for n in values(
            find_correlated_pairs(returns_df, band_bits=band_bits), "stock_id"
        )
    )
    assert all(27 <= pair_counts[scenario] <= 30 for scenario in scenarios), pair_counts


def make_returns_df(spark, returns):
    """Build a DataFrame from a returns matrix indexed by stock and age in days. NaN marks a missing day."""
    rows = [
        {
            "stock_id": stock_id,
            "trade_date": days_ago(age),
            "daily_return": returns[stock_id, age],
        }
        for stock_id, age in np.argwhere(np.isfinite(returns)).tolist()
    ]
    return make_dataframe(
        spark, table(stock_id=LONG, trade_date=DATE, daily_return=PERCENT), rows
    )


def test_shared_outlier_alone_does_not_produce_candidate_pairs(spark):
    returns = np.random.default_rng(3).normal(size=(40, 400))
    returns[:, 100] = -20
    returns[1] = returns[0] / 2
    series = correlation._build_period_series(make_returns_df(spark, returns), 200)
    assert values(
        correlation._find_candidate_pairs(series, 0.75, 20, 8),
        "stock_id",
        "other_stock_id",
    ) == [(0, 1)]


@pytest.mark.parametrize("band_bits", [3, 6])
def test_finds_each_pair_once_across_blocks_and_bands(spark, band_bits):
    rng = np.random.default_rng(4)
    returns = (
        np.tile(rng.standard_t(4, (50, 300)), (3, 1))
        + 0.8 * rng.normal(size=(150, 300))
    ).round(4)
    returns[
        rng.random(returns.shape) < rng.choice([0, 0, 0, 0.01, 0.01, 0.2], (150, 1))
    ] = np.nan
    expected_mask = np.triu(pd.DataFrame(returns.T).corr(min_periods=200) >= 0.75, 1)
    pairs_df = find_correlated_pairs(
        make_returns_df(spark, returns), band_bits=band_bits
    )
    assert values(pairs_df, "stock_id", "other_stock_id") == list(
        zip(*np.nonzero(expected_mask))
    )
