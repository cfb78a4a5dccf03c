"""Market overview: top gainers, top losers and sector summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.numbers import mean_percent
from barhouse.functions.text import sector_label
from barhouse.operators.newest import top_n_per_group
from barhouse.operators.ordering import descending_sort_key, with_position
from barhouse.operators.staging import active_stocks
from barhouse.schemas import FACT_KEY
from barhouse.sources.scratch import materialise

MOVERS_PER_SIDE = 5


def top_movers(
    metrics: DataFrame, stocks: DataFrame, limit: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Return the top gainers and losers on the latest date with metrics, regardless of today's date.

    The trade date is part of the sort key, so one pass finds both the latest date and its movers.
    """
    returns = metrics.select(*FACT_KEY, "close", "daily_return")
    ranked = _rank_gainers_and_losers(returns, [], [F.desc("trade_date")], limit)
    last_day = F.max("trade_date").over(Window.partitionBy("side"))
    profile_columns = ["symbol", "company_name", "sector"]
    return (
        ranked.withColumn("last_day", last_day)
        .where((F.col("trade_date") == F.col("last_day")) & F.isnotnull("daily_return"))
        .join(stocks, "stock_id")
        .select(
            "side",
            "position",
            "trade_date",
            "stock_id",
            *profile_columns,
            "close",
            "daily_return"
        )
    )


def daily_movers(returns: DataFrame, limit: int = MOVERS_PER_SIDE) -> DataFrame:
    """Return the top gainers and losers for each trading day."""
    output_columns = ["stock_id", "symbol", "close", "daily_return"]
    non_null_returns = returns.where(F.isnotnull("daily_return")).select(
        "trade_date", *output_columns
    )
    ranked = _rank_gainers_and_losers(non_null_returns, ["trade_date"], [], limit)
    return ranked.select("trade_date", "side", "position", *output_columns)


def sector_summary(latest: DataFrame, stocks: DataFrame) -> DataFrame:
    """Rank sectors by mean latest return, highest first, and count their active stocks with metrics."""
    sectors = (
        active_stocks(stocks)
        .join(latest.select("stock_id", "daily_return"), "stock_id")
        .groupBy(sector_label())
        .agg(
            F.count("*").alias("stock_count"),
            mean_percent("daily_return").alias("avg_daily_return"),
        )
    )
    sort_keys = [F.isnull("avg_daily_return"), -F.col("avg_daily_return"), "sector"]
    return with_position(materialise(sectors, "sectors"), [], sort_keys).select(
        "sector", F.col("position").cast("int"), "stock_count", "avg_daily_return"
    )


def sector_options(stocks: DataFrame) -> DataFrame:
    """Return the stock list's sector filter options, numbered in name order."""
    sectors = (
        active_stocks(stocks).where(F.col("sector") != "").select("sector").distinct()
    )
    return with_position(sectors, [], ["sector"]).select(
        "sector", F.col("position").cast("int")
    )


def _rank_gainers_and_losers(
    returns: DataFrame,
    group_keys: Sequence[str],
    leading_sort_keys: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Return the top and bottom rows by return, then ``stock_id``. The sides can overlap in small groups."""
    is_gainer = F.col("side") == "gainer"
    score = F.when(is_gainer, F.col("daily_return")).otherwise(-F.col("daily_return"))
    tie_break = F.when(is_gainer, F.col("stock_id")).otherwise(
        descending_sort_key("stock_id")
    )
    returns_by_side = returns.withColumn("side", F.explode(F.lit(["gainer", "loser"])))
    sort_keys = [*leading_sort_keys, score.desc_nulls_last(), tie_break]
    return top_n_per_group(returns_by_side, [*group_keys, "side"], sort_keys, limit)
