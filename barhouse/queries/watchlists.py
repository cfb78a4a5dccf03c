"""Watchlist queries: contents, request outcomes and performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import portfolios
from barhouse.analytics.co_watching import find_co_watched_stocks
from barhouse.queries.common import AS_OF, read_clean_bars, read_inputs, read_latest
from barhouse.serving import watchlists
from barhouse.serving.watch_requests import request_outcomes
from barhouse.sources.inputs import read_input


def watchlist_view(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return each user's watchlist, newest entry first, with each stock's latest metrics."""
    entries, stocks = read_inputs(spark, data_dir, "watchlist", "stocks")
    watched_stocks = stocks.join(
        entries.select("stock_id").distinct(), "stock_id", "left_semi"
    )
    return watchlists.watchlist_view(
        entries, stocks, read_latest(spark, data_dir, today, watched_stocks)
    )


def watchlist_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each add and remove request."""
    return request_outcomes(
        *read_inputs(spark, data_dir, "watchlist", "api_requests", "stocks")
    )


def addable_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stocks not on each user's watchlist, as ranges of the sorted stock list."""
    return watchlists.addable_ranges(
        *read_inputs(spark, data_dir, "watchlist", "stocks")
    )


def watchlist_since_added(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute each watched stock's price change since it was added."""
    entries = read_input(spark, data_dir, "watchlist")
    return portfolios.compute_change_since_added(
        entries, read_clean_bars(spark, data_dir, today)
    )


def watchlist_risk(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute each watchlist's mean return, volatility and worst day as an equal-weight portfolio."""
    entries = read_input(spark, data_dir, "watchlist")
    return portfolios.compute_portfolio_risk(
        entries, read_clean_bars(spark, data_dir, today)
    )


def co_watched_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-watched stocks for each stock."""
    return find_co_watched_stocks(read_input(spark, data_dir, "watchlist"))
