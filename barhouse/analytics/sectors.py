"""Sector performance and per-stock beta against a market index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.functions.numbers import correlation, mean_percent, has_multiple_values
from barhouse.functions.text import sector_label
from barhouse.operators.metrics import drop_extreme_returns, with_returns


def with_sector(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the reporting ``sector`` of each row's stock."""
    return df.join(stocks.select("stock_id", sector_label()), "stock_id")


def sector_returns(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the bars with a non-null daily return, joined to their sector."""
    return with_sector(with_returns(bars).where(F.isnotnull("daily_return")), stocks)


def sector_history(metrics: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each sector's daily breadth, mean return and compounded index level (base 100).

    Extreme moves are excluded from the mean, since one unadjusted split would permanently shift the level.
    """
    daily_return = F.col("daily_return")
    daily_stats = (
        with_sector(metrics, stocks)
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("stock_count"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.count_if(F.col("close") > F.col("moving_avg_30d")).alias("above_average"),
            mean_percent(F.when(~is_extreme_move(), daily_return)).alias(
                "avg_daily_return"
            ),
        )
    )
    growth = 1 + F.coalesce(F.col("avg_daily_return").cast("double"), F.lit(0)) / 100
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    return daily_stats.withColumn(
        "sector_level", 100 * F.product(growth).over(cumulative_window)
    )


def index_beta(bars: DataFrame, index_symbol: str, min_pairs: int = 30) -> DataFrame:
    """Regress each stock's returns on the index returns (OLS), returning beta, alpha and correlation."""
    is_index = F.col("symbol") == index_symbol
    daily_return = F.col("daily_return").cast("double")
    index_returns = drop_extreme_returns(bars.where(is_index)).select(
        "trade_date", daily_return.alias("x")
    )
    stock_returns = drop_extreme_returns(bars.where(~is_index)).withColumn(
        "y", daily_return
    )

    beta = F.when(has_multiple_values("x"), F.covar_pop("x", "y") / F.var_pop("x"))
    # Safe to broadcast: the index is a single symbol with at most one row per day.
    return (
        stock_returns.join(F.broadcast(index_returns), "trade_date")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("pair_count"),
            beta.alias("beta"),
            (F.avg("y") - beta * F.avg("x")).alias("alpha"),
            correlation("x", "y").alias("correlation"),
        )
        .where(F.col("pair_count") >= min_pairs)
    )
