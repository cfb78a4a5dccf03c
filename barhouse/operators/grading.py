"""Derive each load's run status and audit message from its symbol failure rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.newest import top_n_per_group
from barhouse.settings import MAX_FAILED_PERCENT, MESSAGE_LIMIT
from barhouse.sources.scratch import materialise
from barhouse.sources.vendor import deduplicate_downloads, inspect_responses

# Run message suffixes and the delimiter for the list of failed symbols.
ALL_OK_PHRASE = "all symbols ok"
FAILED_PHRASE = "failed symbols: "
SYMBOL_SEPARATOR = ", "
# Cap the list size during an outage: at this many symbols, the separators alone fill the message.
_MAX_SYMBOLS_SHOWN = MESSAGE_LIMIT // len(SYMBOL_SEPARATOR)

GRADE_FIELDS = (
    "symbols_total",
    "symbols_ok",
    "symbols_failed",
    "rows_inserted",
    "status",
    "message",
)


def run_status(failed: Column, total: Column) -> Column:
    """Return FAILED for an empty run or too many failed symbols, SUCCESS for no failures, else PARTIAL."""
    exceeds_threshold = failed * 100 > total * MAX_FAILED_PERCENT
    return (
        F.when((total == 0) | exceeds_threshold, "FAILED")
        .when(failed == 0, "SUCCESS")
        .otherwise("PARTIAL")
    )


def grade_load(
    symbol_results: DataFrame, mode: str, start_date: date, last_date: date
) -> DataFrame:
    """Return one row with the counts, status and audit message of a single load.

    ``symbol_results`` contains each requested ``symbol``, its position in the request (``place``) and
    the number of ``bars`` returned. A symbol with no bars counts as failed.
    """
    reported_failures = (
        symbol_results.where(_has_failed()).orderBy("place").limit(_MAX_SYMBOLS_SHOWN)
    )
    totals = symbol_results.agg(*_count_aggregates()).select(
        "*",
        F.lit(mode).alias("mode"),
        F.lit(start_date).alias("start_date"),
        F.lit(last_date).alias("last_date"),
        reported_failures.agg(_symbol_list()).scalar().alias("failed_symbols"),
    )
    return _with_status_and_message(totals).select(*GRADE_FIELDS)


def grade_downloads(downloads: DataFrame) -> DataFrame:
    """Return the counts, status, audit message and first and last fetch times of each downloaded batch."""
    request = F.struct(
        F.col("run_mode").alias("mode"),
        "start_date",
        F.date_sub("end_date", 1).alias("last_date"),
    )
    symbol_results = (
        inspect_responses(deduplicate_downloads(downloads))
        .withColumn("trade_date", F.explode_outer("bar_dates"))
        .groupBy("batch_id", "symbol")
        .agg(
            F.size(F.collect_set("trade_date")).alias("bars"),
            F.min("download_id").alias("place"),
            F.min_by(request, "download_id").alias("request"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    symbol_results = materialise(symbol_results, "symbol-results")
    totals = symbol_results.groupBy("batch_id").agg(
        *_count_aggregates(),
        F.min_by("request", "place").alias("request"),
        F.min("first_fetch").alias("run_started_at"),
        F.max("last_fetch").alias("run_ended_at"),
    )
    failures = symbol_results.where(_has_failed())
    reported_failures = top_n_per_group(
        failures, ["batch_id"], ["place"], _MAX_SYMBOLS_SHOWN
    )
    failed_symbols = reported_failures.groupBy("batch_id").agg(
        _symbol_list().alias("failed_symbols")
    )
    graded = _with_status_and_message(
        totals.join(failed_symbols, "batch_id", "left").select("*", "request.*")
    )
    return graded.select("batch_id", "run_started_at", "run_ended_at", *GRADE_FIELDS)


def _has_failed() -> Column:
    return F.col("bars") == 0


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("symbols_total"),
        F.count_if(~_has_failed()).alias("symbols_ok"),
        F.count_if(_has_failed()).alias("symbols_failed"),
        F.coalesce(F.sum("bars"), F.lit(0)).alias("rows_inserted"),
    ]


def _symbol_list() -> Column:
    ordered_symbols = F.sort_array(F.collect_list(F.struct("place", "symbol")))[
        "symbol"
    ]
    return F.array_join(ordered_symbols, SYMBOL_SEPARATOR)


def _with_status_and_message(totals: DataFrame) -> DataFrame:
    failed = F.col("symbols_failed")
    failure_suffix = F.concat(F.lit(FAILED_PHRASE), "failed_symbols")
    suffix = F.when(failed == 0, ALL_OK_PHRASE).otherwise(failure_suffix)
    date_strings = (F.col(name).cast("string") for name in ("start_date", "last_date"))
    message = F.format_string("window %s %s -> %s; %s", "mode", *date_strings, suffix)
    return totals.select(
        "*",
        run_status(failed, F.col("symbols_total")).alias("status"),
        F.substring(message, 1, MESSAGE_LIMIT).alias("message"),
    )
