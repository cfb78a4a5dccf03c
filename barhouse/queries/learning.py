"""Machine learning queries that fit models on the input tables and return predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.learning.anomalies import score_anomalies
from barhouse.learning.clusters import cluster_profiles, stock_profiles
from barhouse.learning.corrections import predict_corrections, get_first_versions
from barhouse.learning.sectors import predict_sectors
from barhouse.learning.volatility import forecast_volatility
from barhouse.operators.metrics import with_returns
from barhouse.queries.common import AS_OF, read_clean_bars, read_inputs, read_metrics
from barhouse.sources.inputs import read_input


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = date(2026, 1, 1),
    today: date = AS_OF,
) -> DataFrame:
    """Return predicted and actual volatility over the next seven bars for the holdout period."""
    return forecast_volatility(read_metrics(spark, data_dir, today), holdout_start)


def sector_classifier(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Predict each stock's sector from all other stocks (leave-one-out)."""
    returns = with_returns(read_clean_bars(spark, data_dir, today))
    return predict_sectors(returns, read_input(spark, data_dir, "stocks"))


def stock_clusters(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute return, risk and liquidity features for each stock and assign it to one of five clusters."""
    return cluster_profiles(stock_profiles(read_metrics(spark, data_dir, today)))


def correction_risk(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 12, 16),
    holdout_start: date = date(2026, 2, 1),
    last_date: date = date(2026, 3, 2),
) -> DataFrame:
    """Predict the probability of a later correction for each bar in the holdout period.

    Only bars from ``first_date`` to ``last_date`` are used as examples: older bars were already final
    when the initial historical load ingested them, and newer bars may still be corrected.
    """
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    bars = get_first_versions(
        raw.where(F.col("trade_date").between(first_date, last_date)), stocks
    )
    return predict_corrections(bars, holdout_start)


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Rank all clean bars by anomaly score to identify likely vendor errors."""
    return score_anomalies(read_clean_bars(spark, data_dir, today))
