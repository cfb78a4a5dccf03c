"""Data quality checks for the published tables and row-level rules for ingested batches."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import (
    count_rule_matches,
    has_inconsistent_range,
    has_non_positive_price,
)
from barhouse.functions.dates import utc_date
from barhouse.operators.joins import salted_join
from barhouse.operators.profiles import published_profile
from barhouse.schemas import RAW_KEY
from barhouse.settings import GATE_STALE_DAYS


@dataclass(frozen=True)
class Check:
    """Metadata for a quality check. A failed ERROR check fails the run; a failed WARN is only logged."""

    name: str
    target: str
    severity: str
    details: str


# Names, targets and severities under which the results are logged.
_PRICES = "warehouse.daily_prices"
_METRICS = "warehouse.stock_metrics"
CHECKS = (
    Check("warehouse_not_empty", _PRICES, "ERROR", "1 if no bar is published."),
    Check("metrics_not_empty", _METRICS, "ERROR", "1 if no metrics are published."),
    Check(
        "no_duplicate_prices",
        _PRICES,
        "ERROR",
        "Stock days that are published repeatedly.",
    ),
    Check("no_null_close", _PRICES, "ERROR", "Bars without a close."),
    Check("prices_positive", _PRICES, "ERROR", "Bars with a price of zero or less."),
    Check(
        "high_low_consistent",
        _PRICES,
        "ERROR",
        "Bars with a price outside their own range.",
    ),
    Check("no_future_dates", _PRICES, "ERROR", "Bars dated after the day of the run."),
    Check("orphan_prices", _PRICES, "ERROR", "Bars of a stock that is not registered."),
    Check(
        "extreme_daily_move",
        _METRICS,
        "WARN",
        "Returns that suggest a split or a mistake.",
    ),
    Check(
        "data_freshness",
        _PRICES,
        "WARN",
        "1 if the last bar is older than holidays explain.",
    ),
)


def evaluate_checks(
    prices: DataFrame, metrics: DataFrame, stocks: DataFrame, today: date
) -> DataFrame:
    """Return one row per check, with its ``failed_records`` count and ``passed`` flag."""
    return profile_checks(published_profile(prices, metrics, stocks, today), today)


def profile_checks(profile: DataFrame, today: date) -> DataFrame:
    """Evaluate the checks against a ``published_profile`` and return one row per check."""
    is_stale = F.col("prices.last_date") < today - timedelta(days=GATE_STALE_DAYS)
    failure_counts = {
        "warehouse_not_empty": F.col("prices.rows") == 0,
        "metrics_not_empty": F.col("metrics.rows") == 0,
        "no_duplicate_prices": F.col("prices.repeated_keys"),
        "no_null_close": F.col("prices.null_close"),
        "prices_positive": F.col("prices.non_positive"),
        "high_low_consistent": F.col("prices.inconsistent"),
        "no_future_dates": F.col("prices.future_dated"),
        "orphan_prices": F.col("prices.orphans"),
        "extreme_daily_move": F.col("metrics.extreme_moves"),
        "data_freshness": F.coalesce(is_stale, F.lit(False)),
    }
    totals = profile.select(
        *(count.cast("long").alias(name) for name, count in failure_counts.items())
    )
    results = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.target).alias("check_target"),
            F.lit(check.severity).alias("severity"),
            F.col(check.name).alias("failed_records"),
            (F.col(check.name) == 0).alias("passed"),
            F.lit(check.details).alias("details"),
        )
        for check in CHECKS
    )
    return totals.select(F.inline_outer(F.array(*results)))


def landing_rules() -> dict[str, Column]:
    """Return the quality gate's row-level rules for raw rows, evaluated as of ingestion time."""
    return {
        "null_close": F.isnull("close"),
        "non_positive": has_non_positive_price(),
        "inconsistent": has_inconsistent_range(),
        "future_dated": F.col("trade_date") > utc_date("ingested_at"),
    }


def landed_batch_quality(raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count the quality rule violations in each batch, including superseded rows."""
    rules = landing_rules()
    rule_sums = [F.sum(name).alias(name) for name in rules]
    per_symbol = (
        raw.groupBy("batch_id", *RAW_KEY)
        .agg(F.count("*").alias("rows"), *count_rule_matches(rules))
        .groupBy("batch_id", "symbol")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
            *rule_sums,
        )
    )
    stock_lookup = stocks.select("symbol", "stock_id")
    return (
        salted_join(per_symbol, stock_lookup, ["symbol"], ["batch_id"], "left")
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("duplicate_keys").alias("duplicate_keys"),
            *rule_sums,
            F.sum(F.when(F.isnull("stock_id"), F.col("rows")).otherwise(0)).alias(
                "untracked"
            ),
        )
        .withColumn("passed", F.greatest("duplicate_keys", *rules, "untracked") == 0)
    )
