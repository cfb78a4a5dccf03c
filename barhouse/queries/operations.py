"""Monitoring queries: runs, quality gate results, lineage and API traffic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import operations, sketches
from barhouse.operators import lineage
from barhouse.plans import bootstrap
from barhouse.queries.common import AS_OF, utc_midnight, read_inputs, read_metrics
from barhouse.serving import runs
from barhouse.sources.inputs import read_input
from barhouse.sources.scratch import scratch_folder


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs with their durations."""
    return runs.recent_runs(read_input(spark, data_dir, "ingestion_log"))


def latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check results for the most recently checked batch, failures first."""
    return runs.latest_quality(read_input(spark, data_dir, "quality_log"))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-run report for each logged run."""
    return runs.run_summaries(
        *read_inputs(spark, data_dir, "ingestion_log", "quality_log")
    )


def stuck_runs(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Report the runs that are overdue at the end of ``today`` and their writes to the raw table."""
    run_log, raw = read_inputs(spark, data_dir, "ingestion_log", "raw_prices")
    return lineage.unfinished_runs(
        run_log, raw, utc_midnight(today + timedelta(days=1))
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run statuses and durations by day."""
    return operations.summarise_daily_runs(read_input(spark, data_dir, "ingestion_log"))


def download_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbol requests per day that succeeded on the first attempt, succeeded on retry or failed."""
    return operations.summarise_daily_retries(
        read_input(spark, data_dir, "vendor_downloads")
    )


def load_report(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return one row with the stock, raw, price and metrics row counts and the published date range."""
    tables = read_inputs(spark, data_dir, "stocks", "raw_prices", "warehouse_prices")
    return bootstrap.load_report(*tables, read_metrics(spark, data_dir, today))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily failures and consecutive failing days for each quality check."""
    return operations.summarise_check_failures(
        read_input(spark, data_dir, "quality_log")
    )


def failing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols reported as failed in run messages, with failure counts since they were last ingested."""
    return operations.find_failing_symbols(
        *read_inputs(spark, data_dir, "ingestion_log", "raw_prices")
    )


def batch_lineage(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Trace each batch from its run log entry to the clean bars still sourced from it."""
    tables = read_inputs(spark, data_dir, "ingestion_log", "raw_prices", "stocks")
    return lineage.trace_batches(*tables, today)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct symbol and bar counts from stored daily sketches."""
    sketch_table = sketches.coverage_table(scratch_folder(spark, "coverage"))
    sketch_table.upsert(
        sketches.build_daily_coverage(read_input(spark, data_dir, "raw_prices"))
    )
    return sketches.estimate_cumulative_coverage(sketch_table.read())


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most requested symbols with approximate request counts."""
    return sketches.find_frequent_symbols(read_input(spark, data_dir, "api_requests"))
