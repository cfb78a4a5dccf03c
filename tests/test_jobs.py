"""Tests for warehouse state after successful, failed, interrupted and repeated job runs."""

from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barhouse.operators.grading import grade_downloads
from barhouse.operators.metrics import with_metrics
from barhouse.operators.staging import clean_bars
from barhouse.plans import maintenance
from barhouse.plans.bootstrap import bootstrap, import_history
from barhouse.plans.build import (
    build_models,
    publish_prices,
    refresh_models,
    update_metrics,
)
from barhouse.plans.daily import run_daily, stop_after
from barhouse.plans.deletion import delete_stocks
from barhouse.plans.ingest import ingest, ingest_table
from barhouse.plans.registration import register_listings
from barhouse.plans.reports import RequestRejected, RunFailed
from barhouse.plans.run_log import record_grades
from barhouse.queries.jobs import unattended_schedule
from barhouse.schemas import (
    FACT_KEY,
    LISTINGS,
    METRIC_FIELDS,
    RAW_PRICES,
    STOCKS,
    VENDOR_DOWNLOADS,
)
from barhouse.sources.lease import RunStopped
from barhouse.sources.warehouse import Warehouse
from tests.support import (
    CLEAN_BARS_SCHEMA,
    NOON,
    TODAY,
    days_ago,
    make_download,
    make_flat_bar,
    make_dataframe,
    make_raw_row,
    collect_records,
    make_response_body,
    make_stock,
    values,
    write_tables,
)

METRIC_COLUMNS = (*FACT_KEY, *METRIC_FIELDS)
SYMBOLS = ("AAA", "BBB", "CCC")


@pytest.fixture
def stocks(spark):
    return make_dataframe(
        spark, STOCKS, [make_stock(n, symbol) for n, symbol in enumerate(SYMBOLS, 1)]
    )


@pytest.fixture
def filled(spark, warehouse, stocks):
    """Return a warehouse seeded with 100 days of raw bars per stock, ending yesterday."""
    bars = [
        (symbol, days_ago(age), 50 + age % 7)
        for symbol in SYMBOLS
        for age in range(1, 101)
    ]
    raw_df = make_dataframe(
        spark, RAW_PRICES, [make_raw_row(n, *bar) for n, bar in enumerate(bars)]
    )
    import_history(warehouse, stocks, raw_df)
    return warehouse


@contextmanager
def killed(warehouse):
    """Yield a separate warehouse handle for a simulated process crash, then wait for its lease to expire."""
    with pytest.raises(RunStopped):
        yield Warehouse(warehouse.spark, warehouse.path, timedelta(seconds=0.5))
    with warehouse.exclusive(wait=timedelta(seconds=30)):
        pass


def make_downloads(spark, **bodies):
    rows = [
        make_download(n, symbol, body)
        for n, (symbol, body) in enumerate(bodies.items())
    ]
    return make_dataframe(spark, VENDOR_DOWNLOADS, rows)


def make_default_downloads(spark):
    body = make_response_body({TODAY: 60, days_ago(1): 61, days_ago(30): 62})
    return make_downloads(
        spark, AAA=body, BBB=make_response_body({TODAY: 55}, volume=-1), CCC=None
    )


def rebuild_metrics(warehouse, today=TODAY):
    bars_df = clean_bars(warehouse.raw.read(), warehouse.stocks.read(), today)
    return values(with_metrics(bars_df), *METRIC_COLUMNS)


def test_ingest_upserts_load_window_and_writes_run_log(spark, filled):
    reports = [
        ingest(filled, make_default_downloads(spark), TODAY, start="", symbols=" ")
        for _ in range(2)
    ]

    loaded_df = filled.raw.read().where(F.col("batch_id") == reports[1].batch_id)
    assert values(loaded_df, "symbol", "trade_date", "close", "source") == [
        ("AAA", days_ago(1), 61, "feed"),
        ("AAA", TODAY, 60, "quote_api"),
        ("BBB", TODAY, 55, "quote_api"),
    ]
    assert filled.raw.read().count() == 302

    first_run, second_run = sorted(
        collect_records(filled.run_log.read()), key=lambda run: run["log_id"]
    )
    assert [first_run["batch_id"], second_run["batch_id"]] == [
        report.batch_id for report in reports
    ]
    assert (
        first_run["run_ended_at"]
        <= values(loaded_df, "ingested_at")[0]
        <= second_run["run_ended_at"]
    )
    assert (
        second_run["status"],
        second_run["symbols_failed"],
        second_run["rows_inserted"],
    ) == ("PARTIAL", 1, 3)
    assert (
        second_run["message"]
        == "window INCREMENTAL 2026-03-03 -> 2026-03-10; failed symbols: CCC"
    )


def test_invalid_parameters_are_rejected_before_any_write(spark, filled):
    versions = {name: table.head().version for name, table in filled.tables().items()}
    for parameters in (
        {"start": "soon"},
        {"start": TODAY, "end": days_ago(1)},
        {"symbols": "ZZZ"},
    ):
        with pytest.raises(RequestRejected):
            run_daily(filled, make_default_downloads(spark), TODAY, **parameters)
    assert versions == {
        name: table.head().version for name, table in filled.tables().items()
    }


def test_failed_load_writes_raw_bars_but_skips_build(spark, filled):
    with pytest.raises(RunFailed, match="step load failed: 2 of 3") as exc_info:
        run_daily(
            filled, make_downloads(spark, AAA=make_response_body({TODAY: 60})), TODAY
        )
    assert (
        exc_info.value.summary.load.rows_inserted == 1
        and filled.raw.read().count() == 301
    )
    assert values(filled.run_log.read(), "status") == ["FAILED"]
    assert filled.prices.is_empty() and filled.check_log.is_empty()


def test_rerun_recovers_from_interrupted_runs(spark, filled):
    for step in ("raw", "prices"):
        with killed(filled) as crashing_warehouse:
            run_daily(
                crashing_warehouse,
                make_default_downloads(spark),
                TODAY,
                on_step=stop_after(step),
            )
    assert filled.metrics.is_empty()
    summary = run_daily(filled, make_default_downloads(spark), TODAY)

    runs = values(filled.run_log.read(), "log_id", "status", "run_ended_at")
    assert [(status, ended_at is None) for _, status, ended_at in runs] == [
        ("RUNNING", True),
        ("PARTIAL", False),
        ("PARTIAL", False),
    ]
    assert values(filled.check_log.read(), "batch_id") == [summary.load.batch_id] * 10
    assert values(filled.metrics.read(), *METRIC_COLUMNS) == rebuild_metrics(filled)
    assert filled.prices.read().count() == 301
    assert values(filled.withheld.read(), *FACT_KEY, "rule") == [
        (2, TODAY, "volume_not_negative")
    ]
    assert "10 of 10 checks passed" in summary.describe()


def test_incremental_build_recomputes_only_affected_rows_after_interrupted_load(
    spark, filled
):
    refresh_models(filled, days_ago(2))
    built_at = filled.metrics.read().agg(F.max("computed_at")).scalar()
    backfill_df = make_downloads(spark, CCC=make_response_body({days_ago(20): 58}))
    with killed(filled) as crashing_warehouse:
        run_daily(
            crashing_warehouse,
            backfill_df,
            TODAY,
            days_ago(25),
            days_ago(15),
            "ccc",
            stop_after("raw"),
        )
    refresh_models(filled, TODAY)

    assert values(filled.metrics.read(), *METRIC_COLUMNS) == rebuild_metrics(filled)
    assert filled.metrics.head().changed == [202602, 202603]
    recomputed_counts_df = (
        filled.metrics.read()
        .where(F.col("computed_at") > built_at)
        .groupBy("stock_id")
        .count()
    )
    assert values(recomputed_counts_df, "stock_id", "count") == [
        (1, 1),
        (2, 1),
        (3, 20),
    ]


def test_schedule_continues_after_failed_day_and_interrupted_load(
    spark, tmp_path, caplog
):
    def make_daily_download(download_id, symbol, age):
        return make_download(
            download_id,
            symbol,
            make_response_body({days_ago(age): 5}),
            fetched_at=NOON - timedelta(days=age),
        )

    downloads = [
        make_daily_download(1, "AAA", 1),
        make_daily_download(2, "BBB", 0),
        make_daily_download(3, "CCC", -1),
    ]
    stocks = [make_stock(n, symbol) for n, symbol in enumerate(SYMBOLS)]
    attempts_df = unattended_schedule(
        spark, write_tables(tmp_path, stocks=stocks, vendor_downloads=downloads)
    )
    assert values(attempts_df, *attempts_df.columns) == [
        *(
            (days_ago(1), attempt, "FAILED", 1, 2, 1, 1, 0, 0, None)
            for attempt in (1, 2, 3)
        ),
        (TODAY, 1, "RUNNING", 0, 0, 0, 2, 2, 2, 10),
        (TODAY, 2, "PARTIAL", 2, 1, 2, 2, 2, 2, 10),
        (days_ago(-1), 1, "SUCCESS", 3, 0, 3, 3, 3, 3, 10),
    ]
    assert "the run of 2026-03-09 failed for good in step load" in caplog.text


def test_late_correction_rewrites_only_affected_month_partitions(spark, filled):
    refresh_models(filled, TODAY)
    built_at = filled.metrics.read().agg(F.max("computed_at")).scalar()
    run_daily(
        filled,
        make_downloads(spark, AAA=make_response_body({days_ago(80): 58})),
        TODAY,
        days_ago(80),
        symbols="AAA",
    )

    assert values(filled.metrics.read(), *METRIC_COLUMNS) == rebuild_metrics(filled)
    assert (filled.prices.head().changed, filled.metrics.head().changed) == (
        [202512],
        [202512, 202601],
    )
    assert filled.metrics.read().where(F.col("computed_at") > built_at).count() == 30


def test_corrected_bar_is_released_from_quarantine(spark, warehouse):
    for volumes in ({0: -1, 1: -1}, {0: 5}):
        bars = [
            make_flat_bar(days_ago(age), 1, stock_id=1, volume=volume)
            for age, volume in volumes.items()
        ]
        publish_prices(warehouse, make_dataframe(spark, CLEAN_BARS_SCHEMA, bars))
    assert values(warehouse.withheld.read(), "trade_date") == [days_ago(1)]
    assert values(warehouse.prices.read(), "trade_date") == [TODAY]


def test_ingest_table_loads_typed_rows_and_logs_run_status(spark, filled):
    source_df = spark.sql(
        """VALUES ('AAA', TIMESTAMP '2026-03-09 23:30:00Z', 1D, 2D, 1D, 1.00005D, 7.9D, 1),
                  ('AAA', TIMESTAMP '2026-03-09 10:00:00Z', 1D, 2D, 1D, double('NaN'), 1D, 2),
                  ('BBB', TIMESTAMP '2026-03-10 10:00:00Z', 1D, 2D, 1D, 3D, 1D, 1),
                  ('BBB', TIMESTAMP '2026-03-10 10:00:00Z', 1D, 2D, 1D, 2D, double('NaN'), 2)"""
    ).toDF(" Symbol", "DATE", "Open", "High", "Low", "Close ", "Volume", "revision")
    report = ingest_table(filled, source_df, TODAY, order=["revision"])
    loaded_df = filled.raw.read().where(F.col("batch_id") == report.batch_id)
    assert values(loaded_df, "symbol", "trade_date", "close", "volume", "source") == [
        ("AAA", days_ago(1), Decimal("1.0001"), 7, "feed"),
        ("BBB", TODAY, 2, None, "typed_table"),
    ]
    with pytest.raises(RunFailed, match="3 of 3"):
        ingest_table(filled, source_df.drop("Volume"), TODAY)
    assert values(filled.run_log.read(), "status") == ["FAILED", "PARTIAL"]


def test_interrupted_deletion_leaves_no_orphans_and_can_be_resumed(spark, filled):
    refresh_models(filled, TODAY)
    delete_keys_df = spark.sql("VALUES (2), (99)").toDF("stock_id")
    with killed(filled) as crashing_warehouse:
        delete_stocks(crashing_warehouse, delete_keys_df, stop_after("metrics"))
    assert values(filled.stocks.read(), "stock_id") == [1, 2, 3]

    delete_stocks(filled, delete_keys_df)
    for table in (filled.stocks, filled.prices, filled.metrics):
        assert set(values(table.read(), "stock_id")) == {1, 3}
    assert filled.raw.read().count() == 300


def test_next_build_includes_existing_raw_bars_for_newly_registered_stock(
    spark, filled
):
    filled.raw.upsert(
        make_dataframe(spark, RAW_PRICES, [make_raw_row(999, "NEW", days_ago(50), 5)])
    )
    refresh_models(filled, TODAY)
    rows = [
        {"listing_id": 1, "symbol": "NEW"},
        {"listing_id": 2, "symbol": "NEW", "company_name": "New"},
        {"listing_id": 3, "symbol": "AAA", "company_name": "Renamed"},
    ]
    for _ in range(2):
        register_listings(filled, make_dataframe(spark, LISTINGS, rows))
    refresh_models(filled, TODAY)

    assert filled.stocks.head().version == 2 and filled.metrics.head().changed == [
        202601
    ]
    assert values(filled.rejected_listings.read(), "reason") == ["missing_company_name"]
    assert len(rebuild_metrics(filled)) == 301
    assert values(filled.metrics.read(), *METRIC_COLUMNS) == rebuild_metrics(filled)


def test_bootstrap_backfills_first_and_loads_incrementally_on_rerun(
    spark, warehouse, stocks
):
    first_run = bootstrap(warehouse, stocks, make_default_downloads(spark), TODAY)
    initial_prices = values(warehouse.prices.read(), "price_id", *FACT_KEY, "close")
    second_run = bootstrap(warehouse, stocks, make_default_downloads(spark), TODAY)

    assert (first_run.load.window.mode, first_run.load.rows_inserted) == ("BACKFILL", 4)
    assert (second_run.load.window.mode, second_run.load.rows_inserted) == (
        "INCREMENTAL",
        3,
    )
    assert (
        values(warehouse.prices.read(), "price_id", *FACT_KEY, "close")
        == initial_prices
    )
    assert values(warehouse.metrics.read(), *METRIC_COLUMNS) == rebuild_metrics(
        warehouse
    )
    assert all(table.head().version > 0 for table in warehouse.tables().values())


def test_stale_metrics_are_reported_but_not_deleted(spark, warehouse, stocks):
    rows = [make_raw_row(n, "AAA", days_ago(2 - n), 10 * (n + 1)) for n in range(3)]
    retraction = make_raw_row(9, "AAA", days_ago(1), None)
    build_models(warehouse, make_dataframe(spark, RAW_PRICES, rows), stocks, TODAY)
    raw_df = make_dataframe(spark, RAW_PRICES, [*rows, retraction])
    changes_df = update_metrics(
        warehouse, raw_df, stocks, retraction["ingested_at"], TODAY
    )

    assert values(changes_df, "trade_date", "change") == [
        (days_ago(1), "stale"),
        (TODAY, "updated"),
    ]
    stored_metrics = values(warehouse.metrics.read(), "close", "daily_return")
    assert stored_metrics == [(10, None), (20, 100), (30, 200)]


def test_record_grades_is_idempotent(spark, warehouse):
    logs = []
    for _ in range(2):
        record_grades(warehouse.run_log, grade_downloads(make_default_downloads(spark)))
        logs.append(collect_records(warehouse.run_log.read()))
    assert logs[0] == logs[1] and [run["status"] for run in logs[0]] == ["PARTIAL"]


def test_revert_removes_all_batch_rows_and_is_idempotent(spark, folder):
    rows = [
        make_raw_row(1, "AAA", TODAY, 1, batch_id="bad"),
        make_raw_row(2, "AAA", TODAY, 2),
        make_raw_row(3, "AAA", TODAY, 3, batch_id="bad"),
        make_raw_row(4, "AAA", days_ago(40), 4, batch_id="bad"),
        make_raw_row(5, "AAA", days_ago(80), 5),
    ]
    raw_table = maintenance.versioned_raw_table(folder)
    raw_table.append(make_dataframe(spark, RAW_PRICES, rows))
    bad_batches_df = spark.sql("SELECT 'bad' AS batch_id")

    reverted_df = maintenance.revert_batches(raw_table, bad_batches_df)
    assert values(reverted_df, "removed_id", "restored_id") == [(3, 2), (4, None)]
    assert values(raw_table.read(), "id") == [2, 5]
    assert maintenance.revert_batches(raw_table, bad_batches_df).isEmpty()
