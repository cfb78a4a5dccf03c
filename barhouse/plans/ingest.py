"""Ingestion: resolve the load window, parse and upsert the vendor's bars, then log the run's status."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.dates import utc_now
from barhouse.functions.numbers import zero_if_null
from barhouse.operators.grading import grade_load
from barhouse.operators.joins import salted_join
from barhouse.operators.load_requests import match_requested_symbols, resolve_windows
from barhouse.operators.newest import latest_per_key
from barhouse.operators.staging import symbol_ids
from barhouse.plans.reports import (
    LoadReport,
    LoadWindow,
    RequestRejected,
    RunFailed,
    RunSummary,
    StepListener,
    UnknownSymbols,
    log_step,
)
from barhouse.plans.run_log import close_runs, open_runs
from barhouse.schemas import BAR_FIELDS, DOWNLOAD_ORDER, RAW_KEY, RUN_LOG, RUN_REQUESTS
from barhouse.settings import DEFAULT_SOURCE, TABLE_SOURCE
from barhouse.sources.inputs import single_row
from barhouse.sources.scratch import materialise, temporary_scratch
from barhouse.sources.vendor import deduplicate_downloads, parse_responses, parse_table
from barhouse.sources.warehouse import Warehouse

# A date or a YYYY-MM-DD string. None and blank strings mean unspecified.
Day = date | str | None
# Case-insensitive names as a list or comma-separated string, or a DataFrame of exact symbols of any size.
Symbols = DataFrame | Sequence[str] | str | None


def ingest(
    warehouse: Warehouse,
    downloads: DataFrame,
    today: date,
    start: Day = None,
    end: Day = None,
    symbols: Symbols = None,
    on_step: StepListener = log_step,
) -> LoadReport:
    """Load vendor downloads into the raw table. Reloading the same bars adds no rows.

    Bars are ingested without validation, and one symbol's bad download never blocks the others. Raises
    ``RequestRejected`` before any table is written, or ``RunFailed`` after logging a FAILED load.
    """
    return _load(
        warehouse,
        partial(incoming_bars, downloads),
        DEFAULT_SOURCE,
        today,
        start,
        end,
        symbols,
        on_step,
    )


def ingest_table(
    warehouse: Warehouse,
    table: DataFrame,
    today: date,
    start: Day = None,
    end: Day = None,
    symbols: Symbols = None,
    order: Sequence[str] = (),
    on_step: StepListener = log_step,
) -> LoadReport:
    """Load bars like ``ingest``, but from a table with symbol, date and OHLCV columns.

    Duplicates are resolved by keeping the greatest row by the ``order`` columns, then by the bar's values.
    A table that lacks a required column yields no bars, which fails the run.
    """

    def extract_bars(requested: DataFrame, window: LoadWindow) -> DataFrame:
        bars = parse_table(table, carried=["symbol", *order])
        in_window = bars.where(
            F.col("trade_date").between(window.start_date, window.last_date)
        )
        latest_bars = latest_per_key(in_window, RAW_KEY, [*order, *BAR_FIELDS])
        return latest_bars.join(requested, "symbol", "left_semi").select(
            *RAW_KEY, *BAR_FIELDS
        )

    return _load(
        warehouse, extract_bars, TABLE_SOURCE, today, start, end, symbols, on_step
    )


def _load(
    warehouse: Warehouse,
    extract_bars: Callable[[DataFrame, LoadWindow], DataFrame],
    source: str,
    today: date,
    start: Day,
    end: Day,
    symbols: Symbols,
    on_step: StepListener,
) -> LoadReport:
    spark = warehouse.spark
    window = plan_window(spark, today, start, end, warehouse.raw.is_empty())
    requested = requested_symbols(warehouse.stocks.read(), symbols)

    with warehouse.exclusive(), temporary_scratch(spark):
        batch_id, started_at = str(uuid4()), utc_now()
        run_metadata = {"batch_id": batch_id, "run_started_at": started_at}
        start_record = single_row(
            spark, RUN_LOG, **run_metadata, symbols_total=requested.count()
        )
        open_runs(warehouse.run_log, start_record)

        bars = materialise(extract_bars(requested, window), "incoming-bars")
        _upsert_raw(warehouse, bars, source, batch_id, started_at)
        on_step("raw")

        outcome = _grade_batch(window, requested, bars)
        end_record = single_row(
            spark, RUN_LOG, **run_metadata, **outcome, run_ended_at=utc_now()
        )
        close_runs(warehouse.run_log, end_record)
        on_step("load")

    report = LoadReport(batch_id, window, **outcome)
    if report.status == "FAILED":
        reason = (
            f"{report.symbols_failed} of {report.symbols_total} symbols gave no bars"
        )
        raise RunFailed("load", reason, RunSummary(report))
    return report


def plan_window(
    spark: SparkSession, today: date, start: Day, end: Day, raw_is_empty: bool
) -> LoadWindow:
    """Resolve the date window for a single load, using the same rules as for a table of requests."""
    request = single_row(
        spark,
        RUN_REQUESTS,
        run_date=today,
        start_text=start,
        end_text=end,
        raw_is_empty=raw_is_empty,
    )
    window = resolve_windows(request).first()
    if window.error:
        raise RequestRejected(
            f"{window.error}: start {start!r}, end {end!r}, today {today}"
        )
    return LoadWindow(window.mode, window.start_date, window.last_date)


def requested_symbols(stocks: DataFrame, symbols: Symbols) -> DataFrame:
    """Return the active symbols to load (all by default), each with its sort position in ``place``."""
    active_symbols = symbol_ids(stocks).withColumnRenamed("stock_id", "place")
    if isinstance(symbols, DataFrame):
        _reject_unknown(
            symbols.select("symbol").join(active_symbols, "symbol", "left_anti")
        )
        return active_symbols.join(symbols, "symbol", "left_semi")

    symbols_text = symbols if isinstance(symbols, str) else ",".join(symbols or ())
    if not symbols_text.strip():
        return active_symbols
    matches = match_requested_symbols(
        single_row(stocks.sparkSession, RUN_REQUESTS, symbols_text=symbols_text), stocks
    )
    _reject_unknown(matches.where(F.isnull("symbol")).orderBy("place").select("name"))
    return matches.groupBy("symbol").agg(F.min("place").alias("place"))


def incoming_bars(
    downloads: DataFrame, requested: DataFrame, window: LoadWindow
) -> DataFrame:
    """Return the latest fetched version of each bar for the requested symbols within the window."""
    responses = downloads.select("download_id", "symbol", "fetched_at", "body")
    requested_responses = salted_join(
        responses, requested.select("symbol"), ["symbol"], ["download_id"]
    )
    bars = parse_responses(deduplicate_downloads(requested_responses))
    in_window = bars.where(
        F.col("trade_date").between(window.start_date, window.last_date)
    )
    return latest_per_key(in_window, RAW_KEY, DOWNLOAD_ORDER).select(
        *RAW_KEY, *BAR_FIELDS
    )


def _reject_unknown(unknown_symbols: DataFrame) -> None:
    if total := unknown_symbols.count():
        raise UnknownSymbols(unknown_symbols, total)


def _upsert_raw(
    warehouse: Warehouse,
    bars: DataFrame,
    source: str,
    batch_id: str,
    ingested_at: datetime,
) -> None:
    lineage = {"source": source, "ingested_at": ingested_at, "batch_id": batch_id}
    rows = bars.withColumns({name: F.lit(value) for name, value in lineage.items()})
    warehouse.raw.upsert(rows, keep=["source"], batch_id=batch_id)


def _grade_batch(window: LoadWindow, requested: DataFrame, bars: DataFrame) -> dict:
    counts = bars.groupBy("symbol").agg(F.count("*").alias("bars"))
    results = requested.join(counts, "symbol", "left").withColumn(
        "bars", zero_if_null("bars")
    )
    return (
        grade_load(results, window.mode, window.start_date, window.last_date)
        .first()
        .asDict()
    )
