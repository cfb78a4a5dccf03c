"""Stock lists, single-stock lookups and chart series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.text import symbol_lookup
from barhouse.operators.joins import salted_join
from barhouse.operators.metrics import select_latest_columns
from barhouse.operators.ordering import OrderedRows, descending_sort_key, with_position
from barhouse.operators.staging import active_stocks
from barhouse.schemas import FACT_KEY, METRIC_FIELDS
from barhouse.settings import DEFAULT_HISTORY_DAYS, MAX_HISTORY_DAYS, STOCK_TEXT_LIMITS
from barhouse.sources.scratch import materialise

PROFILE_COLUMNS = ("symbol", "company_name", "sector", "exchange")

# Stock list sort options mapped to their columns, and the supported sort directions.
TEXT_SORTS = {"symbol": "symbol", "company": "company_name", "sector": "sector"}
NUMBER_SORTS = {"close": "close", "return": "daily_return"}
SORT_ORDERS = ("asc", "desc")

_VIEW_KEY = ["sector_filter", "sort_by", "sort_order"]


def build_symbol_lookup(stocks: DataFrame) -> DataFrame:
    """Map each uppercased symbol (``lookup``) to its first registered stock, including inactive stocks."""
    return stocks.groupBy(F.upper("symbol").alias("lookup")).agg(
        F.min("stock_id").alias("stock_id")
    )


def requested_stocks(
    api_requests: DataFrame, stocks: DataFrame, route: str
) -> DataFrame:
    """Return the stocks requested on ``route``. The route only needs metrics for these stocks."""
    lookups = api_requests.where(F.col("route") == route).select(
        symbol_lookup("symbol").alias("lookup")
    )
    return stocks.join(
        lookups.distinct(), F.upper("symbol") == F.col("lookup"), "left_semi"
    )


def latest_snapshot(stocks: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each active stock that has metrics, including that day's ``volume`` from ``latest``."""
    metric_columns = [name for name in METRIC_FIELDS if name != "volume_avg_7d"]
    profiles = active_stocks(stocks).select(
        "stock_id", "symbol", "company_name", "sector"
    )
    return profiles.join(
        latest.select(*FACT_KEY, *metric_columns, "volume"), "stock_id"
    )


def stock_list(stocks: DataFrame, latest: DataFrame) -> DataFrame:
    """Return all active stocks numbered in symbol order, with nulls for missing metrics."""
    ranked = with_position(active_stocks(stocks), [], ["symbol"])
    profiles = ranked.select("stock_id", "position", *PROFILE_COLUMNS)
    return profiles.join(select_latest_columns(latest), "stock_id", "left")


def stock_list_views(
    api_requests: DataFrame, stocks: DataFrame, latest: DataFrame
) -> DataFrame:
    """Build a stock list for each valid requested combination of filter, sort column and direction.

    Nulls sort last in both directions and ties are broken by ``stock_id``. Descending views are
    sorted in ascending order and then numbered in reverse.
    """
    sector_filters = F.array_distinct(
        F.array(F.lit(""), F.coalesce("sector", F.lit("")))
    )
    stock_metrics = (
        active_stocks(stocks)
        .select("stock_id", *PROFILE_COLUMNS)
        .join(select_latest_columns(latest), "stock_id", "left")
    )
    stocks_by_filter = stock_metrics.withColumn(
        "sector_filter", F.explode(sector_filters)
    )
    view_rows = salted_join(
        stocks_by_filter,
        _requested_views(api_requests),
        ["sector_filter"],
        ["stock_id"],
    )

    text_key, numeric_key = (
        F.coalesce(
            *(
                F.when(F.col("sort_by") == name, F.col(sort_columns[name]))
                for name in sort_columns
            )
        )
        for sort_columns in (TEXT_SORTS, NUMBER_SORTS)
    )
    ascending = F.col("sort_order") == "asc"
    null_rank = (text_key.isNull() & numeric_key.isNull()) == ascending
    tie_break = F.when(ascending, F.col("stock_id")).otherwise(
        descending_sort_key("stock_id")
    )
    sort_keys = [null_rank, text_key, numeric_key, tie_break]
    ranked = (
        OrderedRows.of(materialise(view_rows, "list-views"), _VIEW_KEY, sort_keys)
        .scan()
        .rows
    )
    reverse_position = F.col("group_size") + 1 - F.col("position")
    position = F.when(ascending, F.col("position")).otherwise(reverse_position)
    return ranked.select(*_VIEW_KEY, position.alias("position"), *stock_metrics.columns)


def stock_details(
    api_requests: DataFrame, stocks: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the response to each detail call: found, not_found or invalid. Inactive stocks also match."""
    calls = (
        api_requests.where(F.col("route") == "detail")
        .select("call_id", symbol_lookup("symbol").alias("lookup"))
        .distinct()
    )
    details = (
        build_symbol_lookup(stocks)
        .join(stocks.select("stock_id", *PROFILE_COLUMNS), "stock_id")
        .join(select_latest_columns(latest), "stock_id", "left")
    )
    outcome = first_matching_rule(
        {
            "invalid": F.isnull("lookup"),
            "not_found": F.isnull("stock_id"),
            "found": F.lit(True),
        }
    )
    return salted_join(calls, details, ["lookup"], ["call_id"], "left").select(
        "call_id",
        outcome.alias("outcome"),
        "stock_id",
        *PROFILE_COLUMNS,
        "latest_date",
        *METRIC_FIELDS
    )


def price_histories(
    api_requests: DataFrame, stocks: DataFrame, metrics: DataFrame, today: date
) -> DataFrame:
    """Build a chart series, oldest day first, for each valid requested symbol and date range.

    Requests are deduplicated first, so even a hot symbol has at most one series per allowed
    ``history_days`` value. Including the month in the join key spreads the work across many tasks.
    """
    days = F.coalesce("history_days", F.lit(DEFAULT_HISTORY_DAYS))
    requested_series = (
        api_requests.where(
            (F.col("route") == "history") & days.between(1, MAX_HISTORY_DAYS)
        )
        .select(symbol_lookup("symbol").alias("symbol"), days.alias("history_days"))
        .distinct()
        .join(stocks.select(F.upper("symbol").alias("symbol"), "stock_id"), "symbol")
    )
    series_window = Window.partitionBy("symbol", "history_days").orderBy(
        "trade_date", "stock_id"
    )
    position = F.row_number().over(series_window).cast("long")
    first_day = F.date_sub(F.lit(today), "history_days")
    months = F.sequence(
        F.trunc(first_day, "month"), F.lit(today), F.make_ym_interval(months=F.lit(1))
    )
    return (
        metrics.select(
            *FACT_KEY,
            *METRIC_FIELDS,
            F.trunc(F.least("trade_date", F.lit(today)), "month").alias("month")
        )
        .join(
            requested_series.withColumn("month", F.explode(months)),
            ["stock_id", "month"],
        )
        .where(F.col("trade_date") >= first_day)
        .select(
            "symbol",
            "history_days",
            position.alias("position"),
            *FACT_KEY,
            *METRIC_FIELDS
        )
    )


def _requested_views(api_requests: DataFrame) -> DataFrame:
    views = api_requests.where(F.col("route") == "list").select(
        F.coalesce(F.trim("sector"), F.lit("")).alias("sector_filter"),
        F.coalesce("sort_by", F.lit("symbol")).alias("sort_by"),
        F.coalesce("sort_order", F.lit("asc")).alias("sort_order"),
    )
    return views.where(
        F.col("sort_by").isin(*TEXT_SORTS, *NUMBER_SORTS)
        & F.col("sort_order").isin(*SORT_ORDERS)
        & (F.length("sector_filter") <= STOCK_TEXT_LIMITS["sector"])
    ).distinct()
