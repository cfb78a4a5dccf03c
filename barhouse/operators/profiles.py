"""Single-row data profiles of the published tables, used by both the model tests and the quality gate.

Each table is scanned once, and only one small row per stock and month is shuffled.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import (
    count_rule_matches,
    has_inconsistent_range,
    has_non_positive_price,
    is_extreme_move,
)
from barhouse.schemas import FACT_KEY

REQUIRED_PRICE_COLUMNS = (*FACT_KEY, "close")
REQUIRED_METRIC_COLUMNS = (*FACT_KEY, "moving_avg_7d")


def price_profile(prices: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return a ``prices`` struct: row, duplicate key, null, rule violation and orphan counts, and the latest date."""
    rules = {
        **_null_rules(REQUIRED_PRICE_COLUMNS),
        "non_positive": has_non_positive_price(),
        "inconsistent": has_inconsistent_range(),
        "future_dated": F.col("trade_date") > today,
    }
    known_stocks = stocks.select("stock_id", F.lit(True).alias("known")).distinct()
    orphan_count = F.zeroifnull(F.sum(F.when(F.isnull("known"), F.col("rows")))).alias(
        "orphans"
    )
    totals = F.struct(
        *_total_aggregates(rules), orphan_count, F.max("last_date").alias("last_date")
    )
    return (
        count_by_stock_month(prices, rules)
        .join(known_stocks, "stock_id", "left")
        .agg(totals.alias("prices"))
    )


def metric_profile(metrics: DataFrame) -> DataFrame:
    """Return a ``metrics`` struct: row, duplicate key, null and extreme move counts."""
    rules = {**_null_rules(REQUIRED_METRIC_COLUMNS), "extreme_moves": is_extreme_move()}
    return count_by_stock_month(metrics, rules).agg(
        F.struct(*_total_aggregates(rules)).alias("metrics")
    )


def published_profile(
    prices: DataFrame, metrics: DataFrame, stocks: DataFrame, today: date
) -> DataFrame:
    """Combine the price and metric profiles into one row."""
    profiles = price_profile(prices, stocks, today).unionByName(
        metric_profile(metrics), allowMissingColumns=True
    )
    return profiles.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in profiles.columns)
    )


def count_by_stock_month(facts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count ``rows``, rule matches and rows per day of month (``day_rows``) for each stock and ``month``.

    The per-day counts detect duplicate keys without shuffling a row for every key.
    """
    facts_with_day = facts.withColumn("day", F.zeroifnull(F.dayofmonth("trade_date")))
    daily_counts = F.expr(
        f"array({', '.join(f'count_if(day = {day})' for day in range(32))})"
    )
    return facts_with_day.groupBy(
        "stock_id", F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.max("trade_date").alias("last_date"),
        daily_counts.alias("day_rows"),
        *count_rule_matches(rules),
    )


def _null_rules(columns: tuple[str, ...]) -> dict[str, Column]:
    return {f"null_{name}": F.isnull(name) for name in columns}


def _total_aggregates(rules: Mapping[str, Column]) -> list[Column]:
    duplicate_key_count = F.size(F.filter("day_rows", lambda row_count: row_count > 1))
    counts = {
        "repeated_keys": duplicate_key_count,
        **{name: F.col(name) for name in ("rows", *rules)},
    }
    return [F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
