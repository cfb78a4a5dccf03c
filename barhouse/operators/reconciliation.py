"""Reconcile published prices with the current staging output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators.newest import latest_per_key
from barhouse.schemas import BAR_FIELDS, FACT_KEY, PUBLISH_ORDER


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the last loaded row per key of a price table whose key was never enforced."""
    return latest_per_key(prices, FACT_KEY, PUBLISH_ORDER)


def reconcile(bars: DataFrame, published: DataFrame) -> DataFrame:
    """Return the keys where clean and published bars differ, as unpublished, changed or stale.

    Publishing never deletes rows, so a bar that later becomes invalid stays in the table and is
    reported here as stale.
    """
    values = F.struct(*BAR_FIELDS)
    clean, stored = F.col("clean"), F.col("stored")
    joined = bars.select(*FACT_KEY, values.alias("clean")).join(
        published.select(*FACT_KEY, values.alias("stored")), list(FACT_KEY), "full"
    )
    finding = first_matching_rule(
        {
            "unpublished": stored.isNull(),
            "stale": clean.isNull(),
            "changed": F.lit(True),
        }
    )
    changed_fields = (
        F.when(~clean[name].eqNullSafe(stored[name]), name) for name in BAR_FIELDS
    )
    return joined.where(~clean.eqNullSafe(stored)).select(
        *FACT_KEY,
        finding.alias("finding"),
        F.when(finding == "changed", F.concat_ws(",", *changed_fields)).alias(
            "differing"
        ),
        clean["close"].alias("clean_close"),
        stored["close"].alias("published_close"),
    )
