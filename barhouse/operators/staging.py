"""Staging: deduplicate and validate raw bars to produce the clean bars used by all models.

Deduplication runs before validation. An invalid correction therefore masks an older valid version,
so a value that the vendor has withdrawn is never treated as current.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import (
    any_null,
    first_matching_rule,
    has_inconsistent_range,
    has_non_positive_price,
)
from barhouse.functions.dates import month_number
from barhouse.functions.numbers import zero_if_null
from barhouse.operators.joins import hot_key_filter
from barhouse.operators.newest import latest_per_key, latest_row_struct
from barhouse.schemas import (
    BAR_FIELDS,
    LANDING_ORDER,
    PRICE_FIELDS,
    QUARANTINE,
    RAW_KEY,
)
from barhouse.session import tasks_for


def active_stocks(stocks: DataFrame) -> DataFrame:
    """Return the active stocks, which are the ones included in loads and stock lists."""
    return stocks.where("is_active")


def symbol_ids(stocks: DataFrame) -> DataFrame:
    """Return the ``stock_id`` of each active ``symbol``."""
    return active_stocks(stocks).select("symbol", "stock_id")


def reduce_bar_versions(
    raw: DataFrame, reducer: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Apply ``reducer(rows, key)`` to the versions of each bar, in bounded range partitions ordered by month.

    Most bars have one version, so map-side aggregation would sort each task's input and barely shrink the
    shuffle. It is used only for hot keys that would skew a partition. ``raw`` is read several times.
    """
    key = ["_month", *RAW_KEY]
    num_partitions = tasks_for(raw.sparkSession, raw.count())
    rows = raw.withColumn("_month", month_number("trade_date"))
    is_hot = hot_key_filter(raw, RAW_KEY)
    non_skewed = rows if is_hot is None else rows.where(~is_hot)
    reduced = reducer(non_skewed.repartitionByRange(num_partitions, *key), key)
    if is_hot is not None:
        reduced = reduced.unionByName(reducer(rows.where(is_hot), key))
    return reduced.drop("_month")


def newest_bars(raw: DataFrame, key: Sequence[str] = RAW_KEY) -> DataFrame:
    """Return the latest version of each bar, without validating it."""
    return latest_per_key(raw, key, LANDING_ORDER)


def compact_bars(raw: DataFrame, key: Sequence[str] = RAW_KEY) -> DataFrame:
    """Return the latest version of each bar, with the bar's total number of ``versions``."""
    value_columns = [name for name in raw.columns if name not in key]
    return (
        raw.groupBy(*key)
        .agg(
            latest_row_struct(value_columns, LANDING_ORDER).alias("bar"),
            F.count("*").alias("versions"),
        )
        .select(*key, "bar.*", "versions")
    )


def is_valid_bar(today: date) -> Column:
    """Check that all four prices are non-null, positive and within range, and the date is not in the future."""
    low, high = F.col("low"), F.col("high")
    in_range = F.col("open").between(low, high) & F.col("close").between(low, high)
    return (low > 0) & in_range & (F.col("trade_date") <= today)


def is_invalid_bar(today: date) -> Column:
    """Return the null-safe negation of ``is_valid_bar``, which can be null when a price is missing."""
    return ~F.coalesce(is_valid_bar(today), F.lit(False))


def valid_bars(latest_bars: DataFrame, today: date) -> DataFrame:
    """Return the bars that pass validation, replacing null volume with 0."""
    return latest_bars.where(is_valid_bar(today)).withColumn(
        "volume", zero_if_null("volume")
    )


def clean_bars(latest_bars: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return the valid bars of active stocks from an already deduplicated raw table."""
    return valid_bars(latest_bars, today).join(symbol_ids(stocks), "symbol")


def stage_bars(raw: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Deduplicate and clean a raw table that may hold multiple versions of each bar."""
    return clean_bars(newest_bars(raw), stocks, today)


def rejected_bars(raw: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return the bars that staging rejects, with the ``reason`` and the ID of any valid version they mask."""
    versions = raw.groupBy(*RAW_KEY).agg(
        latest_row_struct(["id", *BAR_FIELDS, "batch_id"], LANDING_ORDER).alias("bar"),
        latest_row_struct(["id"], LANDING_ORDER, among=is_valid_bar(today)).alias(
            "good"
        ),
    )
    reason = first_matching_rule(
        {
            "unknown_symbol": F.isnull("is_active"),
            "inactive_stock": ~F.col("is_active"),
            "null_price": any_null(PRICE_FIELDS),
            "non_positive_price": has_non_positive_price(),
            "inconsistent_range": has_inconsistent_range(),
            "future_date": F.col("trade_date") > today,
        }
    )
    last_valid_id = F.when(F.col("is_active"), F.col("good.id"))
    return (
        versions.select(*RAW_KEY, "bar.*", "good")
        .join(stocks.select("symbol", "is_active"), "symbol", "left")
        .withColumns({"reason": reason, "hidden_good_id": last_valid_id})
        .where(F.isnotnull("reason"))
        .select(*QUARANTINE.names)
    )
