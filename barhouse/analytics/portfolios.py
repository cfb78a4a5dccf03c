"""Portfolio metrics for watchlists: performance since each stock was added, and risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.dates import utc_date
from barhouse.functions.numbers import (
    TICKS_PER_UNIT,
    from_ticks,
    mean_ticks,
    percent_change,
    to_ticks,
)
from barhouse.operators.joins import salted_join
from barhouse.operators.metrics import with_returns
from barhouse.schemas import FACT_KEY, PERCENT, WIDE_PERCENT
from barhouse.session import repartition_by_key

# Target number of a user's entries per salt bucket. One task explodes and aggregates each bucket's returns.
ENTRIES_PER_SHARE = 256


def compute_change_since_added(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each entry's change from the last close on or before the date it was added to the latest close.

    The as-of join unions the distinct (stock, date) lookup keys with the bars. Window partition size
    therefore depends on the number of dates, not on how many users follow the stock.
    """
    entries = watchlist.withColumn("trade_date", utc_date("added_on"))
    closes = bars.select(*FACT_KEY, F.struct("trade_date", "close").alias("bar"))
    timeline = closes.unionByName(
        entries.select(*FACT_KEY).distinct(), allowMissingColumns=True
    )

    stock_window = Window.partitionBy("stock_id").orderBy("trade_date", F.isnull("bar"))
    last_bar = F.last("bar", ignorenulls=True)
    cumulative_window = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        timeline.withColumns(
            {
                "base": last_bar.over(cumulative_window),
                "latest": last_bar.over(full_window),
            }
        )
        .where(F.isnull("bar"))
        .select(
            *FACT_KEY,
            F.col("base.trade_date").alias("base_date"),
            F.col("base.close").alias("base_close"),
            F.col("latest.trade_date").alias("latest_date"),
            F.col("latest.close").alias("latest_close"),
        )
        .withColumn(
            "change_pct",
            percent_change(F.col("latest_close"), F.col("base_close"), WIDE_PERCENT),
        )
    )
    return salted_join(entries, changes, FACT_KEY, ["user_id"]).select(
        "watchlist_id", "user_id", *changes.drop("trade_date").columns
    )


def compute_portfolio_risk(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the mean return, volatility and worst day of each user's equal-weighted portfolio.

    Each entry has hundreds of returns, so they are joined as per-stock arrays and exploded only after
    repartitioning by user. Partial aggregation of the daily mean then reduces them before the next
    shuffle. Large watchlists are salted across several tasks to avoid skew.
    """
    returns = with_returns(bars).where(F.isnotnull("daily_return"))
    day_return = F.struct("trade_date", to_ticks("daily_return").alias("ticks"))
    histories = returns.groupBy("stock_id").agg(
        F.collect_list(day_return).alias("history")
    )
    histories = histories.select("stock_id", "history.trade_date", "history.ticks")

    num_buckets = F.ceil(F.count("*") / ENTRIES_PER_SHARE).alias("shares")
    large_lists = (
        watchlist.groupBy("user_id").agg(num_buckets).where(F.col("shares") > 1)
    )
    entries = salted_join(
        watchlist, large_lists, ["user_id"], ["stock_id"], "left"
    ).select(
        "user_id",
        "stock_id",
        utc_date("added_on").alias("added_day"),
        F.pmod(F.xxhash64("watchlist_id"), "shares").alias("share"),
    )
    portfolio_returns = (
        repartition_by_key(
            salted_join(entries, histories, ["stock_id"], ["user_id"]),
            "user_id",
            "share",
        )
        .select("user_id", "added_day", F.inline(F.arrays_zip("trade_date", "ticks")))
        .where(F.col("trade_date") > F.col("added_day"))
        .groupBy("user_id", "trade_date")
        .agg(mean_ticks("ticks").alias("ticks"))
    )
    worst_day = F.min(F.struct("ticks", "trade_date"))
    return portfolio_returns.groupBy("user_id").agg(
        F.count("*").alias("return_days"),
        from_ticks(mean_ticks("ticks"), PERCENT).alias("mean_return"),
        (F.stddev_samp("ticks") / TICKS_PER_UNIT).alias("volatility"),
        from_ticks(worst_day["ticks"], PERCENT).alias("worst_return"),
        worst_day["trade_date"].alias("worst_date"),
    )
