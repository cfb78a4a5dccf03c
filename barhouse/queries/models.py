"""Queries for staging, metrics, publishing and raw table maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators import lineage, staging
from barhouse.operators.metrics import with_metrics
from barhouse.operators.reconciliation import deduplicate_prices, reconcile
from barhouse.plans import build, maintenance
from barhouse.queries.common import (
    AS_OF,
    utc_midnight,
    new_warehouse,
    read_clean_bars,
    read_inputs,
    read_metrics,
)
from barhouse.schemas import BAR_FIELDS, FACT_KEY, METRIC_FIELDS, RAW_KEY
from barhouse.sources.inputs import read_input
from barhouse.sources.scratch import materialise, scratch_folder


def stage_bars(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the clean bars: deduplicate active stocks' bars to the latest version, then drop invalid ones."""
    bars = read_clean_bars(spark, data_dir, today)
    return bars.select("stock_id", *RAW_KEY, *BAR_FIELDS, "ingested_at")


def stock_metrics(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Compute the daily return, moving averages, volatility and average volume for each clean bar."""
    return read_metrics(spark, data_dir, today).select(
        "stock_id", *RAW_KEY, *METRIC_FIELDS
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table to the latest version of each bar and return the stored result."""
    raw = read_input(spark, data_dir, "raw_prices")
    compacted = maintenance.compact(raw, scratch_folder(spark, "compacted-raw")).read()
    lineage_columns = ["source", "ingested_at", "batch_id", "versions"]
    return compacted.select(*RAW_KEY, "id", *BAR_FIELDS, *lineage_columns)


def quarantine_bars(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Refresh and return the quarantine table of bars dropped by staging, with rejection reasons."""
    warehouse = new_warehouse(spark)
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    maintenance.refresh_quarantine(warehouse, raw, stocks, today)
    return warehouse.quarantine.read()


def publish_prices(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Upsert the clean bars into the existing price table and return it with each row's action."""
    warehouse = new_warehouse(spark)
    warehouse.prices.append(
        deduplicate_prices(read_input(spark, data_dir, "warehouse_prices"))
    )
    previous_max_id = warehouse.prices.highest_id()
    bars = read_clean_bars(spark, data_dir, today).select(*FACT_KEY, *BAR_FIELDS)
    loaded_at = build.publish_prices(warehouse, materialise(bars, "clean-bars"))

    action = first_matching_rule(
        {
            "inserted": F.col("price_id") > previous_max_id,
            "updated": F.col("loaded_at") == loaded_at,
            "kept": F.lit(True),
        }
    )
    return warehouse.prices.read().select(
        *FACT_KEY, "price_id", *BAR_FIELDS, action.alias("action")
    )


def incremental_metrics(
    spark: SparkSession,
    data_dir: str,
    built_on: date = date(2026, 3, 3),
    today: date = AS_OF,
) -> DataFrame:
    """Build metrics as of the start of ``built_on``, merge in later rows and return the changes."""
    warehouse = new_warehouse(spark)
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    initial_raw = raw.where(F.col("ingested_at") < utc_midnight(built_on))
    build.publish_metrics(
        warehouse, with_metrics(staging.stage_bars(initial_raw, stocks, today))
    )
    return build.update_metrics(warehouse, raw, stocks, utc_midnight(built_on), today)


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Find mismatches between the published prices and the clean bars."""
    published = deduplicate_prices(read_input(spark, data_dir, "warehouse_prices"))
    return reconcile(read_clean_bars(spark, data_dir, today), published)


def revert_bad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back failed and unfinished batches in a copy of the raw table and return the changes."""
    raw, runs = read_inputs(spark, data_dir, "raw_prices", "ingestion_log")
    raw_table = maintenance.versioned_raw_table(scratch_folder(spark, "versioned-raw"))
    raw_table.append(raw_table.arrange(raw, raw.count()), arranged=True)
    return maintenance.revert_batches(raw_table, lineage.find_bad_batches(runs))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's version history with validity intervals."""
    return lineage.version_history(read_input(spark, data_dir, "raw_prices"))
