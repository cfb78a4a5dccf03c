"""Price history analytics: signals, range performance, sectors and correlations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import sectors, trends
from barhouse.analytics.correlation import find_correlated_pairs
from barhouse.analytics.move_limits import compute_sigma_clipped_limits
from barhouse.analytics.sketches import estimate_return_quantiles
from barhouse.operators.metrics import drop_extreme_returns, with_metrics, with_returns
from barhouse.queries.common import AS_OF, read_clean_bars, read_metrics
from barhouse.serving.market import daily_movers
from barhouse.sources.inputs import read_input

MARKET_INDEX = "^ORVEXA"


def average_crossovers(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Find the dates on which a stock's 7-day and 30-day moving averages cross."""
    return trends.average_crossovers(
        with_metrics(read_clean_bars(spark, data_dir, today))
    )


def trend_backtest(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Backtest a long-only 7/30-day moving average crossover strategy against buy-and-hold for each stock."""
    return trends.trend_backtest(with_metrics(read_clean_bars(spark, data_dir, today)))


def smoothed_trend(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute 7-day and 30-day exponential moving averages with a signal line."""
    return trends.smoothed_trend(read_clean_bars(spark, data_dir, today))


def range_performance(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute each stock's price change, high, low and maximum drawdown over the four chart ranges."""
    return trends.range_performance(read_clean_bars(spark, data_dir, today), today)


def period_bars(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return trends.period_bars(read_clean_bars(spark, data_dir, today))


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Back-adjust closing prices for splits inferred from price jumps."""
    return trends.adjust_for_splits(read_clean_bars(spark, data_dir, today))


def movers_history(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Find the top five and bottom five stocks by return for each trading day."""
    return daily_movers(with_returns(read_clean_bars(spark, data_dir, today)))


def sector_history(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute each sector's daily breadth, mean return and chain-linked index level."""
    stocks = read_input(spark, data_dir, "stocks")
    return sectors.sector_history(read_metrics(spark, data_dir, today), stocks)


def index_beta(
    spark: SparkSession,
    data_dir: str,
    index_symbol: str = MARKET_INDEX,
    today: date = AS_OF,
) -> DataFrame:
    """Compute each stock's beta against the market index."""
    return sectors.index_beta(read_clean_bars(spark, data_dir, today), index_symbol)


def clipped_move_limits(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute each sector's normal range of daily returns using iterative sigma clipping."""
    return compute_sigma_clipped_limits(_sector_returns(spark, data_dir, today))


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and month."""
    return estimate_return_quantiles(_sector_returns(spark, data_dir, today))


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Find stock pairs with highly correlated returns across the whole universe."""
    return find_correlated_pairs(
        drop_extreme_returns(read_clean_bars(spark, data_dir, today))
    )


def _sector_returns(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    stocks = read_input(spark, data_dir, "stocks")
    return sectors.sector_returns(read_clean_bars(spark, data_dir, today), stocks)
