"""Queries that run warehouse jobs, each on a new warehouse seeded from the input tables."""

from contextlib import suppress
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators.newest import top_n_rows
from barhouse.operators.quality import evaluate_checks
from barhouse.operators.staging import active_stocks
from barhouse.plans.bootstrap import bootstrap, load_report
from barhouse.plans.build import build_models, refresh_models
from barhouse.plans.daily import run_daily, stop_after
from barhouse.plans.dashboard import refresh_dashboard, union_sections
from barhouse.plans.gate import latest_batch_id, run_gate
from barhouse.plans.ingest import ingest
from barhouse.plans.reports import log_step
from barhouse.plans.unattended import ATTEMPTS, RETRY_DELAY, run_unattended
from barhouse.plans.watchlists import update_watchlists
from barhouse.queries.common import (
    AS_OF,
    utc_midnight,
    new_warehouse,
    outcome,
    raw_after_load,
    read_clean_bars,
    read_inputs,
    read_metrics,
    warehouse_with_history,
)
from barhouse.schemas import BAR_FIELDS, FACT_KEY, METRIC_FIELDS
from barhouse.sources.inputs import read_input
from barhouse.sources.lease import LEASE_TTL, RunStopped
from barhouse.sources.scratch import scratch_folder
from barhouse.sources.warehouse import Warehouse

# Scale down wait times for crash simulations: two minutes become one second.
DRILL_LEASE_TERM = LEASE_TTL / 120
DRILL_RETRY_DELAY = RETRY_DELAY / 120


def daily_run(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Run the daily job and return the metrics table, even if quality checks fail."""
    warehouse = warehouse_with_history(spark, data_dir)
    outcome(
        lambda: run_daily(
            warehouse, read_input(spark, data_dir, "vendor_downloads"), today
        )
    )
    return warehouse.metrics.read().drop("computed_at")


def restart_daily_run(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Simulate two crashed runs followed by a complete run, and return prices joined with metrics.

    A crashed run does not release its lease. Each restart reopens the warehouse and waits for lease expiry.
    """
    warehouse = warehouse_with_history(spark, data_dir)
    downloads = read_input(spark, data_dir, "vendor_downloads")
    for listener in (stop_after("raw"), stop_after("prices"), log_step):
        warehouse = Warehouse(spark, warehouse.path, DRILL_LEASE_TERM)
        with suppress(RunStopped), warehouse.exclusive(wait=LEASE_TTL):
            outcome(partial(run_daily, warehouse, downloads, today, on_step=listener))

    prices = warehouse.prices.read().select(*FACT_KEY, "open", "high", "low", "volume")
    return prices.join(
        warehouse.metrics.read().drop("computed_at"), list(FACT_KEY), "full"
    )


def unattended_schedule(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return all load attempts from three consecutive days on one warehouse, simulating a crash on day two."""
    warehouse = warehouse_with_history(spark, data_dir)
    downloads = read_input(spark, data_dir, "vendor_downloads")
    tables = {
        "raw_rows": warehouse.raw,
        "price_rows": warehouse.prices,
        "metric_rows": warehouse.metrics,
    }

    def run_for_day(day: date) -> DataFrame:
        is_new_attempt = F.col("log_id") > warehouse.run_log.highest_id()
        available_downloads = downloads.where(
            F.col("fetched_at") < utc_midnight(day + timedelta(days=1))
        )
        simulation_args = (
            DRILL_RETRY_DELAY,
            DRILL_LEASE_TERM,
            stop_after("raw") if day == today else log_step,
        )
        gate = outcome(
            partial(
                run_unattended,
                warehouse.path,
                available_downloads,
                day,
                *simulation_args,
            )
        ).gate
        return top_n_rows(
            warehouse.run_log.read().where(is_new_attempt), ["log_id"], ATTEMPTS
        ).select(
            F.lit(day).alias("run_date"),
            F.col("position").alias("attempt"),
            "status",
            *(
                F.col(name).cast("long")
                for name in ("symbols_ok", "symbols_failed", "rows_inserted")
            ),
            *(
                F.lit(table.read().count()).cast("long").alias(name)
                for name, table in tables.items()
            ),
            F.lit(gate.checks_passed if gate else None)
            .cast("int")
            .alias("checks_passed"),
        )

    return reduce(
        DataFrame.union,
        [run_for_day(today + timedelta(days=offset)) for offset in (-1, 0, 1)],
    )


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 12, 31),
    today: date = AS_OF,
) -> DataFrame:
    """Backfill the symbols that have range downloads and return the price table with each row's change type."""
    warehouse = warehouse_with_history(spark, data_dir)
    refresh_models(warehouse, today)
    prices = warehouse.prices
    baseline = warehouse.prices.head()

    downloads, stocks = read_inputs(spark, data_dir, "vendor_downloads", "stocks")
    backfill_symbols = (
        downloads.where(F.col("run_mode") == "BACKFILL_RANGE")
        .select("symbol")
        .distinct()
    )
    symbols = active_stocks(stocks).join(backfill_symbols, "symbol")
    outcome(lambda: run_daily(warehouse, downloads, today, start, end, symbols))

    change_type = first_matching_rule(
        {
            "inserted": F.isnull("before"),
            "updated": F.struct(*BAR_FIELDS) != F.col("before"),
            "unchanged": F.lit(True),
        }
    )
    changed_partitions = {
        month
        for commit in prices.commits_after(baseline.version)
        for month in commit.changed
    }
    before = prices.read(changed_partitions, baseline).select(
        *FACT_KEY, F.struct(*BAR_FIELDS).alias("before")
    )
    diff = (
        prices.read(changed_partitions)
        .join(before, list(FACT_KEY), "left")
        .withColumn("change", change_type)
    )
    unchanged = prices.read(baseline.folders.keys() - changed_partitions).withColumn(
        "change", F.lit("unchanged")
    )
    return (
        diff.drop("before")
        .unionByName(unchanged)
        .select(*FACT_KEY, *BAR_FIELDS, "change")
    )


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Bootstrap a warehouse and return a one-row summary of its initial load, tables and quality gate."""
    warehouse = new_warehouse(spark)
    stocks, downloads = read_inputs(spark, data_dir, "stocks", "vendor_downloads")
    summary = outcome(lambda: bootstrap(warehouse, stocks, downloads, today))

    load, gate = summary.load, summary.gate
    tables = (warehouse.stocks, warehouse.raw, warehouse.prices, warehouse.metrics)
    return load_report(*(table.read() for table in tables)).select(
        F.lit(load.window.mode).alias("mode"),
        F.lit(load.status).alias("status"),
        F.lit(load.symbols_ok).cast("long").alias("symbols_ok"),
        F.lit(load.symbols_failed).cast("long").alias("symbols_failed"),
        "*",
        F.lit(gate.checks_passed if gate else None).cast("int").alias("checks_passed"),
        F.lit(len(gate.warnings) if gate else None).cast("int").alias("warnings"),
    )


def ingest_prices(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Run the daily load and return the raw table with each row's upsert action."""
    downloads = read_input(spark, data_dir, "vendor_downloads")
    return raw_after_load(
        spark, data_dir, lambda warehouse: ingest(warehouse, downloads, today)
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_build_on: date = date(2026, 2, 1),
    today: date = AS_OF,
) -> DataFrame:
    """Build from rows ingested before ``first_build_on``, then from all rows, and return the metrics table."""
    warehouse = new_warehouse(spark)
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    initial_raw = raw.where(F.col("ingested_at") < utc_midnight(first_build_on))
    build_models(warehouse, initial_raw, stocks, today)
    second_build_at = build_models(warehouse, raw, stocks, today)

    last_build = F.when(F.col("computed_at") == second_build_at, 2).otherwise(1)
    return warehouse.metrics.read().select(
        *FACT_KEY, *METRIC_FIELDS, last_build.alias("last_build")
    )


def quality_gate(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Run the quality gate on the published prices and current metrics, and return the logged results."""
    warehouse = new_warehouse(spark)
    prices, stocks, runs = read_inputs(
        spark, data_dir, "warehouse_prices", "stocks", "ingestion_log"
    )
    results = evaluate_checks(
        prices, read_metrics(spark, data_dir, today), stocks, today
    )
    gate = outcome(lambda: run_gate(warehouse, results, latest_batch_id(runs))).gate

    columns = [
        "check_name",
        "check_target",
        "severity",
        "failed_records",
        "passed",
        "batch_id",
    ]
    return warehouse.check_log.read().select(
        *columns, F.lit(not gate.errors).alias("gate_passed")
    )


def watchlist_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all add and remove requests and return the updated watchlist table."""
    warehouse = new_warehouse(spark)
    warehouse.watchlist.append(read_input(spark, data_dir, "watchlist"))
    is_new = F.col("watchlist_id") > warehouse.watchlist.highest_id()
    update_watchlists(
        warehouse, *read_inputs(spark, data_dir, "api_requests", "stocks")
    )

    columns = ["user_id", "stock_id", "watchlist_id", "added_on"]
    return warehouse.watchlist.read().select(*columns, is_new.alias("is_new"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Refresh the four stored dashboard datasets and return their union."""
    bars = read_clean_bars(spark, data_dir, today)
    stocks = read_input(spark, data_dir, "stocks")
    return union_sections(
        refresh_dashboard(bars, stocks, today, scratch_folder(spark, "dashboard"))
    )
