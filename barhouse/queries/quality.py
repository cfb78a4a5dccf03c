"""Data quality queries: model tests, constraints, time series anomalies and freshness."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import faults
from barhouse.analytics.mirrors import group_duplicate_histories
from barhouse.operators.constraints import find_violations
from barhouse.operators.expectations import all_expectations
from barhouse.operators.profiles import published_profile
from barhouse.operators.quality import landed_batch_quality
from barhouse.queries.common import AS_OF, read_clean_bars, read_inputs, read_metrics
from barhouse.serving import freshness


def model_tests(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the results of the declared not-null, uniqueness and relationship tests."""
    raw, stocks, prices = read_inputs(
        spark, data_dir, "raw_prices", "stocks", "warehouse_prices"
    )
    profile = published_profile(
        prices, read_metrics(spark, data_dir, today), stocks, today
    )
    return all_expectations(raw, stocks, profile)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored record and violated constraint."""
    table_names = (
        "warehouse_prices",
        "stocks",
        "watchlist",
        "ingestion_log",
        "quality_log",
    )
    return find_violations(*read_inputs(spark, data_dir, *table_names))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each row-level quality gate rule per ingested batch."""
    return landed_batch_quality(*read_inputs(spark, data_dir, "raw_prices", "stocks"))


def extreme_moves(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Find bars with extreme returns and classify them as one-day spikes or level shifts."""
    return faults.extreme_moves(read_clean_bars(spark, data_dir, today))


def missing_trading_days(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the gaps in each stock's price history as date ranges."""
    return faults.find_history_gaps(
        *read_inputs(spark, data_dir, "raw_prices", "stocks"), today
    )


def frozen_prices(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Find stale prices: five or more consecutive bars in which a stock's close is unchanged."""
    return faults.find_stale_price_runs(read_clean_bars(spark, data_dir, today))


def mirrored_series_groups(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Group stocks linked directly or transitively by duplicate bars."""
    return group_duplicate_histories(read_clean_bars(spark, data_dir, today))


def warehouse_freshness(
    spark: SparkSession,
    data_dir: str,
    days_ahead: Sequence[int] = (0, 3, 4),
    today: date = AS_OF,
) -> DataFrame:
    """Report the count and age of the clean bars at each ``days_ahead`` offset, assuming no further loads."""
    coverage = freshness.stock_coverage(read_clean_bars(spark, data_dir, today))
    return freshness.warehouse_freshness(
        coverage, [today + timedelta(days) for days in days_ahead]
    )


def stock_freshness(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the dates of the latest raw bar and latest clean bar for each active stock."""
    return freshness.stock_freshness(
        *read_inputs(spark, data_dir, "raw_prices", "stocks"), today
    )
