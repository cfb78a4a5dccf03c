"""Declarative data quality tests for sources and models: not null, uniqueness and referential integrity.

Each public function returns the columns ``test``, ``table_name``, ``column_name``, ``failures`` and ``passed``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.profiles import REQUIRED_METRIC_COLUMNS, REQUIRED_PRICE_COLUMNS
from barhouse.schemas import FACT_KEY, RAW_KEY

# Maps (test, table, column) to a failure count expression.
Tests = dict[tuple[str, str, str], Column]


def expect_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single scan."""
    return _evaluate_tests(
        df, {("not_null", table, name): F.count_if(F.isnull(name)) for name in columns}
    )


def expect_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Count the non-null values that occur more than once."""
    value_counts = df.dropna(subset=[column]).groupBy(column).count()
    return _evaluate_tests(
        value_counts, {("unique", table, column): F.count_if(F.col("count") > 1)}
    )


def source_expectations(raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Evaluate the expectations on the raw and stock tables that downstream models rely on."""
    return _union_results(
        expect_not_null(raw, "raw_prices", RAW_KEY),
        expect_not_null(stocks, "stocks", ["stock_id", "symbol"]),
        expect_unique(stocks, "stocks", "stock_id"),
        expect_unique(stocks, "stocks", "symbol"),
    )


def price_expectations(profile: DataFrame) -> DataFrame:
    """Evaluate the price table's expectations against its profile."""
    return _evaluate_tests(profile, _price_tests())


def metric_expectations(profile: DataFrame) -> DataFrame:
    """Evaluate the metrics table's expectations against its profile."""
    return _evaluate_tests(profile, _metric_tests())


def all_expectations(
    raw: DataFrame, stocks: DataFrame, profile: DataFrame
) -> DataFrame:
    """Evaluate the source expectations, plus both models' expectations against a ``published_profile``."""
    return _union_results(
        source_expectations(raw, stocks),
        _evaluate_tests(profile, _price_tests() | _metric_tests()),
    )


def _price_tests() -> Tests:
    table = "warehouse_prices"
    prices = F.col("prices")
    not_null_tests = {
        ("not_null", table, name): prices[f"null_{name}"]
        for name in REQUIRED_PRICE_COLUMNS
    }
    return not_null_tests | {
        ("relationships", table, "stock_id"): prices["orphans"]
        - prices["null_stock_id"]
    }


def _metric_tests() -> Tests:
    table, metrics = "stock_metrics", F.col("metrics")
    not_null_tests = {
        ("not_null", table, name): metrics[f"null_{name}"]
        for name in REQUIRED_METRIC_COLUMNS
    }
    return not_null_tests | {
        ("unique_combination", table, ",".join(FACT_KEY)): metrics["repeated_keys"]
    }


def _union_results(*results: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, results)


def _evaluate_tests(df: DataFrame, tests: Tests) -> DataFrame:
    results = (
        F.struct(
            F.lit(test).alias("test"),
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
        for (test, table, column), failures in tests.items()
    )
    return df.select(F.array(*results).alias("results")).select(
        F.inline_outer("results")
    )
