"""Initialise a warehouse from scratch or from a legacy loader's tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.staging import newest_bars, reduce_bar_versions
from barhouse.plans.daily import run_daily
from barhouse.plans.registration import register_stocks
from barhouse.plans.reports import RunSummary
from barhouse.sources.warehouse import Warehouse


def bootstrap(
    warehouse: Warehouse, stocks: DataFrame, downloads: DataFrame, today: date
) -> RunSummary:
    """Create the tables, register the stocks and run the pipeline, stopping at the first failure.

    If the raw table is empty, the run loads a year of history. Otherwise it is a normal daily run.
    """
    with warehouse.exclusive():
        warehouse.create_tables()
        register_stocks(warehouse, stocks)
        return run_daily(warehouse, downloads, today)


def import_history(warehouse: Warehouse, stocks: DataFrame, raw: DataFrame) -> None:
    """Seed a warehouse with existing stocks and the latest version of each previously ingested bar."""
    with warehouse.exclusive():
        register_stocks(warehouse, stocks)
        warehouse.raw.upsert(
            reduce_bar_versions(raw, newest_bars).drop("id"), arranged=True
        )


def load_report(
    stocks: DataFrame, raw: DataFrame, prices: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row with each table's row count and the ``date_range`` of the published prices."""
    min_date, max_date = (
        agg_func("trade_date").cast("string") for agg_func in (F.min, F.max)
    )
    price_stats = prices.agg(
        F.count("*").alias("price_rows"),
        F.concat(min_date, F.lit(" to "), max_date).alias("date_range"),
    )
    return price_stats.select(
        stocks.agg(F.count("*")).scalar().alias("stock_rows"),
        raw.agg(F.count("*")).scalar().alias("raw_rows"),
        "price_rows",
        metrics.agg(F.count("*")).scalar().alias("metric_rows"),
        "date_range",
    )
