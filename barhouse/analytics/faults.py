"""Data quality checks that span multiple bars: extreme moves, history gaps and stale prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule, is_extreme_move
from barhouse.operators.metrics import cumulative_window, stock_window, with_returns
from barhouse.operators.staging import is_valid_bar, newest_bars, symbol_ids
from barhouse.schemas import FACT_KEY
from barhouse.settings import EXTREME_MOVE_PERCENT


def extreme_moves(bars: DataFrame) -> DataFrame:
    """Return the bars that trigger the quality gate's extreme-move warning.

    ``kind`` is ``spike`` if the next close reverts to near the previous close (likely a vendor error),
    ``lasting`` if it does not (likely a split), or ``latest`` if there is no next close yet.
    """
    previous_close = F.col("previous_close")
    next_close = F.col("next_close")
    has_reverted = (
        F.abs(next_close - previous_close) * 100
        <= previous_close * EXTREME_MOVE_PERCENT
    )
    kind = first_matching_rule(
        {"latest": next_close.isNull(), "spike": has_reverted, "lasting": F.lit(True)}
    )
    with_adjacent_closes = with_returns(bars).select(
        *FACT_KEY,
        "symbol",
        "close",
        "daily_return",
        F.lag("trade_date").over(stock_window()).alias("previous_date"),
        previous_close,
        F.lead("close").over(stock_window()).alias("next_close"),
        "batch_id",
    )
    return with_adjacent_closes.where(is_extreme_move()).withColumn("kind", kind)


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return one row per distinct trade date, with its sequence number and the previous and next trade dates."""
    date_window = Window.orderBy("trade_date")
    days = bars.select("trade_date").distinct()
    return days.select(
        "trade_date",
        F.row_number().over(date_window).cast("long").alias("day_no"),
        F.lag("trade_date").over(date_window).alias("day_before"),
        F.lead("trade_date").over(date_window).alias("day_after"),
    )


def find_history_gaps(raw: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return the trading days missing between each stock's valid bars, as date ranges to backfill.

    ``rejected_days`` counts the missing days that were ingested but invalid; the rest were never received.
    """
    ingested = newest_bars(raw.where(F.col("trade_date") <= today)).join(
        symbol_ids(stocks), "symbol"
    )
    calendar = build_trading_calendar(ingested.where(is_valid_bar(today)))
    # Safe to broadcast: the calendar has at most one row per day, regardless of the number of stocks.
    valid_bars = (
        ingested.select(*FACT_KEY, "symbol", is_valid_bar(today).alias("is_clean"))
        .join(F.broadcast(calendar), "trade_date")
        .withColumn("landed_no", F.row_number().over(stock_window()).cast("long"))
        .where("is_clean")
    )

    def count_skipped(sequence_col: str) -> Column:
        return F.col(sequence_col) - F.lag(sequence_col).over(stock_window()) - 1

    gaps = valid_bars.select(
        "stock_id",
        "symbol",
        F.lag("day_after").over(stock_window()).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        count_skipped("day_no").alias("missing_days"),
        count_skipped("landed_no").alias("rejected_days"),
    )
    return gaps.where(F.col("missing_days") > 0)


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close, indicating a stale feed or a trading halt.

    ``total_volume`` is null if the sum overflows a 64-bit integer.
    """
    close_changed = ~F.col("close").eqNullSafe(F.lag("close").over(stock_window()))
    is_last = F.lead("trade_date").over(stock_window()).isNull()
    return (
        bars.withColumns({"moved": close_changed, "is_last": is_last})
        .withColumn("stretch", F.count_if("moved").over(cumulative_window()))
        .groupBy("stock_id", "stretch")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("bar_count"),
            F.min("close").alias("close"),
            F.try_sum("volume").alias("total_volume"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("bar_count") >= min_bars)
        .drop("stretch")
    )
