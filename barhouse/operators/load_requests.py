"""Parse manually entered load requests and resolve them to date ranges and symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import parse_iso_date
from barhouse.functions.numbers import zero_if_null
from barhouse.functions.text import blank_to_null
from barhouse.operators.joins import salted_join
from barhouse.operators.staging import active_stocks
from barhouse.settings import BACKFILL_DAYS, INCREMENTAL_DAYS
from barhouse.sources.scratch import materialise

_WINDOW = ["start_date", "last_date"]


def resolve_windows(requests: DataFrame) -> DataFrame:
    """Return each request's load mode and date range, or its validation ``error``.

    Explicit dates select BACKFILL_RANGE. Without dates, the request loads one year if the raw table is
    empty (BACKFILL), or the overlapping daily window otherwise (INCREMENTAL).
    """
    return _with_window(requests).select(
        "request_id",
        "mode",
        *_WINDOW,
        F.date_add("last_date", 1).alias("end_exclusive"),
        "error"
    )


def match_requested_symbols(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per requested ``name``, with its list position (``place``) and matching ``symbol``.

    Matching is case-insensitive. If active symbols differ only by case, the most recently registered is used.
    """
    canonical_symbols = (
        active_stocks(stocks)
        .groupBy(F.upper("symbol").alias("name"))
        .agg(F.max_by("symbol", "stock_id").alias("symbol"))
    )
    requested_names = (
        requests.select("request_id", F.posexplode(F.split("symbols_text", ",")))
        .select(
            "request_id",
            F.col("pos").alias("place"),
            F.upper(F.trim("col")).alias("name"),
        )
        .where(F.col("name") != "")
    )
    return salted_join(
        requested_names, canonical_symbols, ["name"], ["request_id", "place"], "left"
    )


def resolve_symbols(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Resolve each request's symbol list to canonical symbols.

    ``outcome`` is all (no list), subset, none (a list with no names) or unknown. Any unknown name
    rejects the whole request, so that a typo cannot silently cause a partial load.
    """
    is_matched = F.isnotnull("symbol")
    symbol_lists = (
        match_requested_symbols(requests, stocks)
        .groupBy("request_id")
        .agg(
            F.array_distinct(_collect_in_request_order("symbol", is_matched)).alias(
                "known"
            ),
            _collect_in_request_order("name", ~is_matched).alias("unknown"),
        )
    )
    outcome = first_matching_rule(
        {
            "all": _wants_all_symbols(),
            "none": F.isnull("known"),
            "unknown": F.size("unknown") > 0,
            "subset": F.lit(True),
        }
    )
    empty_array = F.array().cast("array<string>")
    symbols = F.when(outcome == "subset", F.col("known")).otherwise(empty_array)
    universe_size = active_stocks(stocks).agg(F.count("*")).scalar()
    return requests.join(symbol_lists, "request_id", "left").select(
        "request_id",
        outcome.alias("outcome"),
        F.when(outcome == "all", universe_size)
        .otherwise(F.size(symbols))
        .alias("symbol_count"),
        symbols.alias("symbols"),
        F.coalesce("unknown", empty_array).alias("unknown_symbols"),
    )


def compute_reload_impact(
    requests: DataFrame, raw: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compute how much of the raw table each valid request would overwrite.

    Requests are never joined to individual bars. The raw table is pre-aggregated to an array of dates
    per symbol (at most one entry per calendar day), and to daily counts for all-symbol requests.
    """
    landed_dates = (
        raw.select("symbol", "trade_date")
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_set("trade_date")).alias("days"))
        .join(active_stocks(stocks).select("symbol"), "symbol")
    )
    landed_dates = materialise(landed_dates, "landed-days")
    requested_symbols = match_requested_symbols(requests, stocks)
    valid_requests = (
        _with_window(requests)
        .where(F.isnull("error"))
        .join(requested_symbols.where(F.isnull("symbol")), "request_id", "left_anti")
        .select("request_id", "mode", *_WINDOW, _wants_all_symbols().alias("wants_all"))
    )
    valid_requests = materialise(valid_requests, "accepted-requests")
    impact = _impact_for_all_symbols(
        valid_requests.where("wants_all"), landed_dates
    ).unionByName(
        _impact_for_named_symbols(
            valid_requests.join(requested_symbols, "request_id"), landed_dates
        )
    )
    return valid_requests.join(impact, "request_id", "left").select(
        "request_id",
        "mode",
        zero_if_null("bar_count"),
        zero_if_null("symbols_found"),
        "first_bar",
        "last_bar",
    )


def _with_window(requests: DataFrame) -> DataFrame:
    today = F.col("run_date")
    is_initial_load = F.col("raw_is_empty")
    start_text = blank_to_null("start_text")
    end_text = blank_to_null("end_text")
    parsed_start = parse_iso_date(start_text)
    parsed_end = parse_iso_date(end_text)
    is_range = start_text.isNotNull() | end_text.isNotNull()

    lookback = F.when(is_range | is_initial_load, BACKFILL_DAYS).otherwise(
        INCREMENTAL_DAYS
    )
    end = F.coalesce(parsed_end, today)
    start = F.coalesce(parsed_start, F.date_sub(end, lookback))
    mode = first_matching_rule(
        {
            "BACKFILL_RANGE": is_range,
            "BACKFILL": is_initial_load,
            "INCREMENTAL": F.lit(True),
        }
    )
    error = first_matching_rule(
        {
            "bad_start": start_text.isNotNull() & parsed_start.isNull(),
            "bad_end": end_text.isNotNull() & parsed_end.isNull(),
            "future_start": start > today,
            "start_after_end": start > end,
        }
    )
    window_cols = {"mode": mode, "start_date": start, "last_date": F.least(end, today)}
    return requests.withColumn("error", error).withColumns(
        {name: F.when(F.isnull("error"), value) for name, value in window_cols.items()}
    )


def _wants_all_symbols() -> Column:
    return blank_to_null("symbols_text").isNull()


def _collect_in_request_order(column: str, condition: Column) -> Column:
    """Aggregate matching values into an array in request order. The request text's length bounds its size."""
    return F.sort_array(F.collect_list(F.when(condition, F.struct("place", column))))[
        column
    ]


def _impact_for_named_symbols(
    requested_symbols: DataFrame, landed_dates: DataFrame
) -> DataFrame:
    symbol_windows = requested_symbols.select(
        "request_id", *_WINDOW, "symbol"
    ).distinct()
    dates_in_window = F.filter(
        "days", lambda day: day.between(F.col("start_date"), F.col("last_date"))
    )
    return (
        salted_join(
            symbol_windows,
            landed_dates,
            ["symbol"],
            ["request_id"],
            may_broadcast=False,
        )
        .select("request_id", dates_in_window.alias("days"))
        .groupBy("request_id")
        .agg(
            F.sum(F.size("days")).alias("bar_count"),
            F.count_if(F.size("days") > 0).alias("symbols_found"),
            F.min(F.array_min("days")).alias("first_bar"),
            F.max(F.array_max("days")).alias("last_bar"),
        )
    )


def _impact_for_all_symbols(requests: DataFrame, landed_dates: DataFrame) -> DataFrame:
    """Compute the reload impact of all-symbol requests from daily counts.

    Each symbol is counted once, at its first bar in the window: the bar with no predecessor in that window.
    """
    day, start = F.col("day"), F.col("start_date")
    daily_counts = (
        landed_dates.select("symbol", F.explode("days").alias("day"))
        .withColumn(
            "day_before", F.lag(day).over(Window.partitionBy("symbol").orderBy(day))
        )
        .groupBy(F.trunc(day, "month").alias("month"), "day", "day_before")
        .agg(F.count("*").alias("bars"))
    )
    months = F.sequence(
        F.trunc(start, "month"), "last_date", F.expr("INTERVAL 1 MONTH")
    )
    is_first = F.isnull("day_before") | (F.col("day_before") < start)
    impact_by_window = (
        requests.select(*_WINDOW)
        .distinct()
        .withColumn("month", F.explode(months))
        .join(daily_counts, "month")
        .where(day.between(start, F.col("last_date")))
        .groupBy(*_WINDOW)
        .agg(
            F.sum("bars").alias("bar_count"),
            F.sum(F.when(is_first, F.col("bars"))).alias("symbols_found"),
            F.min(day).alias("first_bar"),
            F.max(day).alias("last_bar"),
        )
    )
    request_windows = requests.select("request_id", *_WINDOW)
    return salted_join(request_windows, impact_by_window, _WINDOW, ["request_id"]).drop(
        *_WINDOW
    )
