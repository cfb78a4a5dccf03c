"""Approximate aggregations using mergeable sketches whose size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barhouse.functions.dates import utc_date
from barhouse.schemas import DATE, LONG, PERCENT, RAW_KEY, table
from barhouse.sources.files import Folder
from barhouse.sources.stored_table import StoredTable

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# This many counters keeps the error in a frequent symbol's count below 0.1% of the day's requests.
TRACKED_SYMBOLS = 4096

COVERAGE_SCHEMA = table(
    load_date=DATE, row_count=LONG, symbols=BinaryType(), bars=BinaryType()
)


def estimate_return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate daily return percentiles per sector and month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("daily_return", quantiles, QUANTILE_ACCURACY)
    return (
        returns.groupBy("sector", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "sector",
            "month_start",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "return_count",
            F.col("estimate").cast(PERCENT),
        )
    )


def coverage_table(folder: Folder) -> StoredTable:
    """Return the table of daily coverage summaries. An upsert replaces the row with the same ``load_date``."""
    return StoredTable(folder, COVERAGE_SCHEMA, ["load_date"])


def build_daily_coverage(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct symbols and bars per ingestion date."""
    return raw.groupBy(utc_date("ingested_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), DISTINCT_SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64(*RAW_KEY), DISTINCT_SKETCH_BITS).alias("bars"),
    )


def estimate_cumulative_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of symbols and bars from one summary row per day."""
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch_columns = ("symbols", "bars")
    merged_sketches = {
        name: F.hll_union_agg(name).over(cumulative_window) for name in sketch_columns
    }
    return summaries.select(
        "load_date",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(f"day_{name}") for name in sketch_columns),
        *(
            F.hll_sketch_estimate(merged_sketches[name]).alias(f"total_{name}")
            for name in sketch_columns
        ),
    )


def find_frequent_symbols(
    api_requests: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find symbols estimated to account for at least ``min_share`` of a day's detail and history calls.

    With the default, every symbol with a share of at least 1% is reported, and none below 0.5%.
    """
    calls = (
        api_requests.where(F.col("route").isin("detail", "history"))
        .select(
            "call_id",
            utc_date("requested_at").alias("request_date"),
            F.upper(F.trim("symbol")).alias("symbol"),
        )
        .where(F.col("symbol") != "")
        .distinct()
    )
    max_candidates = F.lit(int(2 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), max_candidates, F.lit(TRACKED_SYMBOLS)
    )
    return (
        calls.groupBy("request_date")
        .agg(top_k.alias("top"), F.count("*").alias("day_requests"))
        .select(
            "request_date",
            F.inline("top").alias("symbol", "estimated_requests"),
            "day_requests",
        )
        .where(F.col("estimated_requests") >= F.col("day_requests") * min_share)
    )
