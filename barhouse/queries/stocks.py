"""User-facing stock queries: lists, lookups, charts, movers, sectors and search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators.constraints import price_rules
from barhouse.queries.common import AS_OF, read_inputs, read_latest, read_metrics
from barhouse.serving import market
from barhouse.serving import stocks as stock_reads
from barhouse.serving.point_in_time import quotes_as_seen
from barhouse.serving.search import search_stocks
from barhouse.sources.inputs import read_input


def latest_snapshot(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return each active stock's latest metrics and volume. Volume is null if the bar violates a price rule."""
    published_volume = F.when(
        first_matching_rule(price_rules()).isNull(), F.col("volume")
    )
    latest = read_latest(spark, data_dir, today).withColumn("volume", published_volume)
    return stock_reads.latest_snapshot(read_input(spark, data_dir, "stocks"), latest)


def stock_list(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return all active stocks with their latest metrics, ordered by symbol."""
    stocks = read_input(spark, data_dir, "stocks")
    return stock_reads.stock_list(stocks, read_latest(spark, data_dir, today))


def stock_list_views(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the stock list for each requested combination of sector filter, sort column and sort order."""
    requests, stocks = read_inputs(spark, data_dir, "api_requests", "stocks")
    views = stock_reads.stock_list_views(
        requests, stocks, read_latest(spark, data_dir, today)
    )
    display_columns = ["position", "stock_id", "symbol", "close", "daily_return"]
    return views.select("sector_filter", "sort_by", "sort_order", *display_columns)


def stock_detail(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the response to each stock detail request."""
    requests, stocks = read_inputs(spark, data_dir, "api_requests", "stocks")
    requested = stock_reads.requested_stocks(requests, stocks, "detail")
    return stock_reads.stock_details(
        requests, stocks, read_latest(spark, data_dir, today, requested)
    )


def point_in_time_quotes(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return each successful lookup's quote as of the request time, and whether its close was later revised."""
    return quotes_as_seen(
        *read_inputs(spark, data_dir, "api_requests", "raw_prices", "stocks"), today
    )


def price_history(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the chart series for each requested symbol and range."""
    requests, stocks = read_inputs(spark, data_dir, "api_requests", "stocks")
    requested = stock_reads.requested_stocks(requests, stocks, "history")
    return stock_reads.price_histories(
        requests, stocks, read_metrics(spark, data_dir, today, requested), today
    )


def top_movers(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Find the top five and bottom five stocks by return on the latest trading day."""
    stocks = read_input(spark, data_dir, "stocks")
    return market.top_movers(read_latest(spark, data_dir, today), stocks)


def sector_summary(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute the stock count and mean latest return for each sector."""
    stocks = read_input(spark, data_dir, "stocks")
    return market.sector_summary(read_latest(spark, data_dir, today), stocks)


def sector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the sector filter."""
    return market.sector_options(read_input(spark, data_dir, "stocks"))


def stock_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stocks that match each search term."""
    return search_stocks(*read_inputs(spark, data_dir, "api_requests", "stocks"))
