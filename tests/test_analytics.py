"""Tests for analytics optimizations that the shared test tables do not exercise."""

from random import Random

import pytest

from barhouse.analytics.mirrors import group_duplicate_histories
from barhouse.analytics.move_limits import compute_sigma_clipped_limits
from barhouse.analytics.sectors import sector_returns
from barhouse.queries.common import read_clean_bars
from barhouse.queries.market import smoothed_trend
from barhouse.queries.quality import mirrored_series_groups
from barhouse.schemas import PERCENT, TEXT, table
from barhouse.sources.inputs import read_input
from tests.support import (
    CLEAN_BARS_SCHEMA,
    TODAY,
    assert_matches_sql,
    days_ago,
    make_flat_bar,
    make_dataframe,
    make_raw_row,
    make_stock,
    values,
    write_tables,
)


def test_groups_exact_partial_and_transitive_duplicate_histories(spark, tmp_path):
    rng = Random(4)
    histories = [dict.fromkeys(range(30), 10) for _ in range(10)]
    histories += [
        dict.fromkeys(rng.sample(range(32), rng.randrange(3, 30)), 10)
        for _ in range(40)
    ]
    histories += [dict.fromkeys(range(n * 5, n * 5 + 10), 20) for n in range(8)]
    histories += [
        {day: rng.choice([30, 31, 32]) for day in range(9)} for _ in range(12)
    ]
    histories += [dict.fromkeys(range(4), 40)] * 3
    rng.shuffle(histories)
    bars = [
        (f"S{n}", days_ago(day), close)
        for n, history in enumerate(histories)
        for day, close in history.items()
    ]
    data_dir = write_tables(
        tmp_path,
        stocks=[make_stock(n, f"S{n}") for n in range(len(histories))],
        raw_prices=[make_raw_row(n, *bar) for n, bar in enumerate(bars)],
    )
    assert_matches_sql(
        mirrored_series_groups(spark, data_dir), data_dir, "mirrored_series_groups"
    )


def test_counts_duplicate_histories_across_blocks(as_if_large):
    rng = Random(7)
    days_by_stock = [
        set(rng.sample(range(60), rng.choice([8, 12, 24, 50]))) for _ in range(300)
    ]
    bars = [
        make_flat_bar(days_ago(age), 10, stock_id=n, symbol="S")
        for n, days in enumerate(days_by_stock)
        for age in days
    ]
    groups_df = group_duplicate_histories(
        make_dataframe(as_if_large, CLEAN_BARS_SCHEMA, bars), block_rows=40
    )
    expected = [
        (n, 300, sum(len(days & other_days) >= 5 for other_days in days_by_stock) - 1)
        for n, days in enumerate(days_by_stock)
    ]
    assert values(groups_df, "stock_id", "group_size", "direct_links") == expected


def test_multi_pass_sigma_clipping_with_small_tail_buffer_matches_sql(
    spark, awkward_dir
):
    stocks_df = read_input(spark, awkward_dir, "stocks")
    returns_df = sector_returns(read_clean_bars(spark, awkward_dir, TODAY), stocks_df)
    assert_matches_sql(
        compute_sigma_clipped_limits(returns_df, tail_values=2),
        awkward_dir,
        "clipped_move_limits",
    )


@pytest.mark.parametrize("tail_values", [1, 999])
def test_sigma_clipping_limits_are_inclusive_for_any_mean(spark, tail_values):
    deviations = {
        "on": [-0.3, 0.3] + [0] * 17,
        "beyond": [-0.3, 0.3] + [0] * 18,
        "alone": [1],
    }
    means = [round(n * 12.3457, 4) for n in range(-8, 52)]
    rows = [
        {"sector": f"{name} {mean}", "daily_return": mean + x}
        for name in deviations
        for mean in means
        for x in deviations[name]
    ]
    limits_df = compute_sigma_clipped_limits(
        make_dataframe(spark, table(sector=TEXT, daily_return=PERCENT), rows),
        tail_values,
    )
    actual = [
        (sector.split()[0], *rest)
        for sector, *rest in values(limits_df, "sector", "rounds", "discarded")
    ]
    assert actual == [("beyond", 1, 2)] * 60 + [("on", 0, 0)] * 60


def test_smoothing_preserves_stock_state_across_arrow_batches(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    assert_matches_sql(
        smoothed_trend(session, awkward_dir), awkward_dir, "smoothed_trend"
    )
