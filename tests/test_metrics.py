"""Tests for staging and metrics: numeric precision, incremental recomputation and physical plans."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random
from statistics import mean, stdev

from pyspark.sql import functions as F

from barhouse.operators import incremental
from barhouse.operators.metrics import (
    latest_from_bars,
    latest_from_metrics,
    with_metrics,
)
from barhouse.operators.staging import stage_bars
from barhouse.queries.ingestion import normalise_downloads
from barhouse.queries.models import stock_metrics
from barhouse.schemas import FACT_KEY, METRIC_FIELDS, RAW_PRICES, STOCKS
from tests.support import (
    CLEAN_BARS_SCHEMA,
    TODAY,
    days_ago,
    make_dataframe,
    get_physical_plan,
    make_raw_row,
    make_bar_series,
    make_stock,
    values,
)

METRIC_COLUMNS = (*FACT_KEY, *METRIC_FIELDS)


def expected_metrics(bars):
    """Yield reference metrics for one stock's bars, computed directly from their definitions."""
    closes, volumes, returns = [], [], []
    for bar in bars:
        with localcontext(prec=60, rounding=ROUND_HALF_UP):
            closes.append(Decimal(str(bar["close"])))
            volumes.append(Decimal(bar["volume"]))
            daily_return = (
                round((closes[-1] / closes[-2] - 1) * 100, 4) if returns else None
            )
            returns.append(
                daily_return
                if daily_return is not None and daily_return < 10**6
                else None
            )
            non_null_returns = [value for value in returns[-7:] if value is not None]
            metrics = (
                round(mean(closes[-7:]), 4),
                round(mean(closes[-30:]), 4),
                (
                    round(stdev(non_null_returns), 4)
                    if len(non_null_returns) > 1
                    else None
                ),
                round(mean(volumes[-7:]), 0),
            )
        yield (bar["stock_id"], bar["trade_date"], closes[-1], returns[-1], *metrics)


def test_metrics_match_exact_arithmetic(spark):
    rng = Random(3)
    histories = [
        make_bar_series(
            1, [Decimal(rng.randrange(900_000, 1_100_000)) / 10_000 for _ in range(45)]
        ),
        make_bar_series(
            2,
            [
                rng.choice(["0.0001", "0.0002", "7", "9999999999.9999"])
                for _ in range(45)
            ],
        ),
        make_bar_series(3, [5]),
        # The fifth bar's volatility is an exact tie when rounding to four decimal places.
        make_bar_series(4, [100, "100.0001", "100.0001", "100.0001", "100.0001"]),
    ]
    for bars, volume_choices in zip(
        histories, ([-3, -2, 0, 1, 2], [2**63 - 1, -(2**63), -1, 2**32])
    ):
        for bar in bars:
            bar["volume"] = rng.choice(volume_choices)

    bars = make_dataframe(spark, CLEAN_BARS_SCHEMA, sum(histories, []))
    metrics = with_metrics(bars)
    assert values(metrics, *METRIC_COLUMNS) == [
        row for history in histories for row in expected_metrics(history)
    ]
    assert values(latest_from_bars(bars), *METRIC_COLUMNS) == values(
        latest_from_metrics(metrics), *METRIC_COLUMNS
    )


def test_staging_drops_bar_when_latest_version_is_invalid(spark):
    rows = [
        make_raw_row(1, "AAA", days_ago(1), 10),
        make_raw_row(2, "AAA", days_ago(1), 10, low=11),
        make_raw_row(3, "AAA", TODAY, None),
        make_raw_row(4, "AAA", TODAY, 12, volume=None),
    ]
    bars = stage_bars(
        make_dataframe(spark, RAW_PRICES, rows),
        make_dataframe(spark, STOCKS, [make_stock(1, "AAA")]),
        TODAY,
    )
    assert values(bars, "trade_date", "close", "volume") == [(TODAY, 12, 0)]


def test_incremental_recompute_matches_full_build(spark):
    interval_days = {"DAILY": 1, "THIN": 9, "QUIET": 1}
    bars = [
        (symbol, days_ago(n * step), 50 + n % 11)
        for symbol, step in interval_days.items()
        for n in range(200)
    ]
    late_bars = [
        ("DAILY", days_ago(130), 70),
        ("DAILY", days_ago(2), -1),
        ("THIN", days_ago(1000), 3),
    ]
    raw = make_dataframe(
        spark,
        RAW_PRICES,
        [make_raw_row(n, *bar) for n, bar in enumerate(bars + late_bars)],
    )
    stocks = make_dataframe(
        spark, STOCKS, [make_stock(n, symbol) for n, symbol in enumerate(interval_days)]
    )

    changes = incremental.change_points(
        raw.where(F.col("id") >= len(bars)), stocks, TODAY
    )
    staged = incremental.stage_bars_around_changes(
        incremental.month_reader(raw), changes, TODAY, versioned=True
    )
    recomputed = set(values(incremental.recomputed_metrics(staged), *METRIC_COLUMNS))
    before, after = (
        set(values(with_metrics(stage_bars(df, stocks, TODAY)), *METRIC_COLUMNS))
        for df in (raw.where(F.col("id") < len(bars)), raw)
    )
    assert after - before <= recomputed <= after
    assert len(recomputed) == 30 + 2 + 30


def test_bars_are_shuffled_twice_and_downloads_once_without_broadcasts(
    as_if_large, awkward_dir
):
    bar_and_stock_shuffles = get_physical_plan(
        stock_metrics(as_if_large, awkward_dir)
    ).count("Exchange hashpartitioning")
    assert bar_and_stock_shuffles == 2 + 1
    assert (
        get_physical_plan(normalise_downloads(as_if_large, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_metrics_plan_is_optimised(spark, sample_dir):
    plan = get_physical_plan(stock_metrics(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "row_number(), 1, Partial" in plan
    assert "LessThanOrEqual(trade_date,2026-03-10)" in plan
    assert "batch_id" not in plan and "Python" not in plan
