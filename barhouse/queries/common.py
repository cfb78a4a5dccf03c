"""Shared defaults, input readers and helpers for queries."""

from collections.abc import Callable
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators.metrics import latest_from_bars, with_metrics
from barhouse.operators.staging import stage_bars
from barhouse.plans.bootstrap import import_history
from barhouse.plans.reports import LoadReport, RunFailed, RunSummary, logger
from barhouse.schemas import BAR_FIELDS, RAW_KEY
from barhouse.sources.inputs import read_input
from barhouse.sources.scratch import scratch_folder
from barhouse.sources.warehouse import Warehouse

# Default as-of date for queries. It is never derived from the system clock.
AS_OF = date(2026, 3, 10)


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables, in the order given."""
    return [read_input(spark, data_dir, name) for name in table_names]


def read_clean_bars(
    spark: SparkSession, data_dir: str, today: date, subset: DataFrame | None = None
) -> DataFrame:
    """Read the raw input table and return its clean bars, optionally limited to a ``subset`` of stocks."""
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    return stage_bars(raw, stocks if subset is None else subset, today)


def read_metrics(
    spark: SparkSession, data_dir: str, today: date, subset: DataFrame | None = None
) -> DataFrame:
    """Return the clean bars with metric columns added."""
    return with_metrics(read_clean_bars(spark, data_dir, today, subset), "symbol")


def read_latest(
    spark: SparkSession, data_dir: str, today: date, subset: DataFrame | None = None
) -> DataFrame:
    """Return the latest clean bar and its metrics for each stock."""
    return latest_from_bars(read_clean_bars(spark, data_dir, today, subset), "symbol")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse").path)


def warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the input stocks and the latest version of each raw bar."""
    warehouse = new_warehouse(spark)
    import_history(warehouse, *read_inputs(spark, data_dir, "stocks", "raw_prices"))
    return warehouse


def outcome(job: Callable[[], RunSummary]) -> RunSummary:
    """Run a job and return its summary even on ``RunFailed``, so queries can show a failed run's output."""
    try:
        return job()
    except RunFailed as error:
        logger.warning("%s", error)
        return error.summary


def raw_after_load(
    spark: SparkSession, data_dir: str, load_fn: Callable[[Warehouse], LoadReport]
) -> DataFrame:
    """Run a load on a seeded warehouse and return the raw table with each row's upsert action."""
    warehouse = warehouse_with_history(spark, data_dir)
    previous_max_id = warehouse.raw.highest_id()
    report = outcome(lambda: RunSummary(load_fn(warehouse))).load
    action = first_matching_rule(
        {
            "inserted": F.col("id") > previous_max_id,
            "updated": F.col("batch_id") == report.batch_id,
            "kept": F.lit(True),
        }
    )
    columns = [*RAW_KEY, *BAR_FIELDS, "source", "batch_id"]
    return warehouse.raw.read().select(*columns, action.alias("action"))
