"""Data freshness for the whole warehouse and for individual stocks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.numbers import zero_if_null
from barhouse.operators.staging import is_valid_bar, newest_bars, symbol_ids
from barhouse.settings import SERVING_STALE_DAYS


def stock_coverage(prices: DataFrame) -> DataFrame:
    """Return each stock's latest ``trade_date`` and its ``bar_count``."""
    return prices.groupBy("stock_id").agg(
        F.max("trade_date").alias("trade_date"), F.count("*").alias("bar_count")
    )


def warehouse_freshness(coverage: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return the warehouse's size and freshness as of each given date. An empty warehouse is stale."""
    totals = coverage.agg(
        F.max("trade_date").alias("latest_trade_date"),
        F.count("*").alias("stocks_covered"),
        F.sum("bar_count").alias("total_price_rows"),
    )
    days_behind = F.datediff("as_of", "latest_trade_date")
    return totals.withColumn("as_of", F.explode(F.lit(list(as_of_dates)))).select(
        "as_of",
        "latest_trade_date",
        days_behind.alias("days_behind"),
        "stocks_covered",
        zero_if_null("total_price_rows"),
        _is_stale_column(days_behind),
    )


def stock_freshness(raw: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return each active stock's latest raw and clean trade dates. A gap indicates invalid bars."""
    latest_dates = (
        newest_bars(raw)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("latest_raw_date"),
            F.max(F.when(is_valid_bar(today), F.col("trade_date"))).alias(
                "latest_clean_date"
            ),
        )
    )
    days_behind = F.datediff(F.lit(today), "latest_clean_date")
    return (
        symbol_ids(stocks)
        .join(latest_dates, "symbol", "left")
        .select(
            "stock_id",
            "symbol",
            "latest_raw_date",
            "latest_clean_date",
            days_behind.alias("days_behind"),
            _is_stale_column(days_behind),
        )
    )


def _is_stale_column(days_behind: Column) -> Column:
    return (days_behind.isNull() | (days_behind > SERVING_STALE_DAYS)).alias("is_stale")
