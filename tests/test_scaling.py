"""Tests for the scans, shuffles and sorts that determine whether jobs scale to large tables."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from barhouse import schemas, session
from barhouse.operators import incremental, lineage
from barhouse.plans.bootstrap import import_history
from barhouse.plans.build import build_models
from barhouse.plans.maintenance import compact
from barhouse.queries.jobs import backfill_run
from barhouse.serving.point_in_time import quotes_as_seen
from barhouse.sources.replay import replay
from tests.support import (
    NOON,
    TODAY,
    days_ago,
    make_download,
    make_dataframe,
    get_physical_plan,
    make_raw_row,
    make_response_body,
    make_stock,
    values,
    write_tables,
)


@pytest.fixture
def plans_written(monkeypatch):
    """Record the physical plan of each Parquet write and return a function that filters them by path substring."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: [plan for path, plan in writes if substring in path]


@pytest.fixture
def history(spark, monkeypatch):
    """Return 300 bars with two versions each, and set the task size to 50 rows."""
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    rows = [
        make_raw_row(n, "AAA", days_ago(n % 300), n + 1, batch_id=str(n // 100))
        for n in range(600)
    ]
    return make_dataframe(spark, schemas.RAW_PRICES, rows)


def assert_sorts_only_in_tasks(plan, num_partitions):
    """Assert that the first shuffle produces `num_partitions` partitions and that no sort precedes it."""
    first_shuffle = plan[plan.rindex("Exchange") :]
    assert (
        re.match(rf".*, {num_partitions}\), REPARTITION_BY_NUM", first_shuffle)
        and "Sort" not in first_shuffle
    )


def test_appending_bars_does_not_restage_full_history(spark):
    raw = make_dataframe(
        spark,
        schemas.RAW_PRICES,
        [make_raw_row(age, "AAA", days_ago(age), 5) for age in range(100, 500)],
    )
    stocks = make_dataframe(spark, schemas.STOCKS, [make_stock(1, "AAA")])
    changes = incremental.change_points(raw.where("id < 170"), stocks, TODAY)
    staged = incremental.stage_bars_around_changes(
        incremental.month_reader(raw), changes, TODAY, versioned=True
    )
    assert staged.count() == 70 + incremental.WINDOW_PADDING_DAYS
    assert not any(dtype.startswith("array") for _, dtype in staged.dtypes)
    assert values(incremental.recomputed_metrics(staged), "trade_date") == [
        days_ago(n) for n in range(169, 99, -1)
    ]


def test_upsert_shuffles_existing_and_incoming_rows_once_each(
    spark, warehouse, plans_written
):
    for close, ages in ((1, (0, 1, 40)), (2, (1, 2, 40))):
        rows = [make_raw_row(age, "AAA", days_ago(age), close) for age in ages]
        warehouse.raw.upsert(make_dataframe(spark, schemas.RAW_PRICES, rows).drop("id"))
    assert plans_written("/raw/")[-1].count("Exchange") == 2
    assert values(warehouse.raw.read(), "close") == [1, 2, 2, 2]
    assert len(set(values(warehouse.raw.read(), "id"))) == 4


def test_second_build_writes_metrics_without_extra_shuffle_or_row_loss(
    spark, warehouse, plans_written
):
    stocks = make_dataframe(spark, schemas.STOCKS, [make_stock(1, "AAA")])
    initial_rows = [make_raw_row(n, "AAA", days_ago(3 - n), 10 * n) for n in (1, 2, 3)]
    for rows in (
        initial_rows,
        [*initial_rows, make_raw_row(4, "AAA", days_ago(1), None)],
    ):
        build_models(
            warehouse, make_dataframe(spark, schemas.RAW_PRICES, rows), stocks, TODAY
        )
    assert values(warehouse.metrics.read(), "close", "daily_return") == [
        (10, None),
        (20, 100),
        (30, 200),
    ]
    assert [
        plan.index("Window") < plan.index("Exchange")
        for plan in plans_written("/metrics/")
    ] == [True, True]


def test_rollback_changes_are_computed_in_bounded_partitions(spark, history):
    changes = lineage.compute_rollback_changes(
        history,
        make_dataframe(
            spark, schemas.table(batch_id=schemas.TEXT), [{"batch_id": "5"}]
        ),
    )
    assert_sorts_only_in_tasks(get_physical_plan(changes), 12)
    expected = [(n, "5", n - 300) for n in range(500, 600)]
    assert values(changes, "removed_id", "removed_batch_id", "restored_id") == expected


def test_point_in_time_join_partitions_scale_with_bars_times_lookup_days(
    spark, history, plans_written
):
    base_request = {"user_id": 7, "route": "detail", "symbol": "AAA"}
    requests = [
        {"call_id": day, "requested_at": NOON.replace(day=day), **base_request}
        for day in (11, 12, 13)
    ]
    stocks = make_dataframe(spark, schemas.STOCKS, [make_stock(1, "AAA")])
    quotes = quotes_as_seen(
        make_dataframe(spark, schemas.API_REQUESTS, requests), history, stocks, TODAY
    )
    (plan,) = plans_written("/bars-in-reach")
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["36", "12"]
    assert values(quotes, "seen_close", "verdict") == [(301, "confirmed")] * 3


def test_backfill_compares_only_rewritten_month_partitions(spark, tmp_path):
    raw = [
        make_raw_row(month, "AAA", date(2025, month, 5), 10) for month in (3, 4, 5, 11)
    ]
    body = make_response_body({date(2025, 11, 5): 11, date(2025, 11, 6): 12})
    downloads = [make_download(1, "AAA", body, run_mode="BACKFILL_RANGE")]
    data_dir = write_tables(
        tmp_path,
        stocks=[make_stock(1, "AAA")],
        raw_prices=raw,
        vendor_downloads=downloads,
    )
    prices = backfill_run(spark, data_dir)
    assert re.findall(r"\((\d+) paths\)", get_physical_plan(prices)) == ["1", "1", "3"]
    assert values(prices, "close", "change") == [
        *[(10, "unchanged")] * 3,
        (11, "updated"),
        (12, "inserted"),
    ]


def test_replay_writes_batches_without_sort_or_shuffle(
    history, plans_written, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    replay(
        lambda _stream: SimpleNamespace(awaitTermination=lambda: None),
        (history, "ingested_at"),
    )
    assert [
        "Sort" in plan or "Exchange" in plan for plan in plans_written("/replay-")
    ] == [False] * 3


def test_compaction_shuffles_once_into_bounded_partitions(
    history, folder, plans_written
):
    assert values(compact(history, folder).read(), "id", "versions") == [
        (n, 2) for n in range(300, 600)
    ]
    (plan,) = plans_written(folder.path)
    assert plan.count("Exchange") == 1
    assert_sorts_only_in_tasks(plan, 12)


def test_compaction_partially_aggregates_hot_key_before_shuffle(
    spark, history, folder, plans_written
):
    hot_key_rows = make_dataframe(
        spark,
        schemas.RAW_PRICES,
        [make_raw_row(n, "HOT", TODAY, 1) for n in range(600, 1000)],
    )
    compacted = compact(history.union(hot_key_rows), folder).read()
    assert values(compacted, "id", "versions") == [
        *((n, 2) for n in range(300, 600)),
        (999, 400),
    ]
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_max_by", plans_written(folder.path)[0]
    )


def test_history_import_shuffles_once_into_bounded_partitions(
    spark, history, warehouse, plans_written
):
    import_history(
        warehouse,
        make_dataframe(spark, schemas.STOCKS, [make_stock(1, "AAA")]),
        history,
    )
    assert values(warehouse.raw.read(), "close") == list(range(301, 601))
    assert len(set(values(warehouse.raw.read(), "id"))) == 300
    (plan,) = plans_written("/raw/")
    assert plan.count("Exchange") == 1
    assert_sorts_only_in_tasks(plan, 12)
