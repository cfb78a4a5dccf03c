"""Table constraints. Parquet does not enforce them, so jobs validate rows before writing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import any_null
from barhouse.operators.joins import salted_join
from barhouse.operators.profiles import count_by_stock_month
from barhouse.schemas import BAR_FIELDS, FACT_KEY
from barhouse.settings import RUN_STATUSES, SEVERITIES, STOCK_TEXT_LIMITS


def price_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule of the price table."""
    return {
        "not_null": any_null(BAR_FIELDS),
        "high_low": F.col("high") < F.col("low"),
        "positive_price": (F.col("open") <= 0) | (F.col("close") <= 0),
        "volume_not_negative": F.col("volume") < 0,
    }


def listing_rules() -> dict[str, Column]:
    """Return the conditions that reject a listing from the stock table, keyed by rejection reason."""
    missing = {f"missing_{name}": F.isnull(name) for name in ("symbol", "company_name")}
    too_long = {
        f"{name}_too_long": F.length(name) > max_length
        for name, max_length in STOCK_TEXT_LIMITS.items()
    }
    return missing | too_long


def repeated_keys(facts: DataFrame) -> DataFrame:
    """Return the duplicate (``stock_id``, ``trade_date``) keys."""
    daily_counts = count_by_stock_month(facts, {}).select(
        "stock_id", "month", F.posexplode("day_rows").alias("day", "rows")
    )
    return daily_counts.where("rows > 1").select(
        "stock_id", F.date_add("month", F.col("day") - 1).alias("trade_date")
    )


def find_violations(
    prices: DataFrame,
    stocks: DataFrame,
    watchlist: DataFrame,
    run_log: DataFrame,
    check_log: DataFrame,
) -> DataFrame:
    """Return the constraint violations in the stored tables, one per offending row and rule."""
    status_rules = {"valid_status": ~F.col("status").isin(*RUN_STATUSES)}
    severity_rules = {"valid_severity": ~F.col("severity").isin(*SEVERITIES)}
    violations = [
        ("warehouse_prices", "price_id", _find_rule_violations(prices, price_rules())),
        ("warehouse_prices", "price_id", _find_duplicate_keys(prices)),
        ("warehouse_prices", "price_id", _find_orphan_rows(prices, stocks, "price_id")),
        (
            "watchlist",
            "watchlist_id",
            _find_orphan_rows(watchlist, stocks, "watchlist_id"),
        ),
        ("ingestion_log", "log_id", _find_rule_violations(run_log, status_rules)),
        ("quality_log", "check_id", _find_rule_violations(check_log, severity_rules)),
    ]
    labelled = (
        df.select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), "rule"
        )
        for table, id_col, df in violations
    )
    return reduce(DataFrame.unionByName, labelled)


def _find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn("rule", F.explode(violated_rules)).where(F.isnotnull("rule"))


def _find_duplicate_keys(prices: DataFrame) -> DataFrame:
    duplicates = salted_join(
        prices, repeated_keys(prices), FACT_KEY, ["price_id"], "left_semi"
    )
    return duplicates.withColumn("rule", F.lit("unique_key"))


def _find_orphan_rows(df: DataFrame, stocks: DataFrame, id_col: str) -> DataFrame:
    orphans = salted_join(
        df, stocks.select("stock_id"), ["stock_id"], [id_col], "left_anti"
    )
    return orphans.withColumn("rule", F.lit("known_stock"))
