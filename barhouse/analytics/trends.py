"""Price trend analytics: crossover signals, EMAs, range performance, resampling and split adjustment."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.functions.numbers import percent_change, rounded_quotient, to_ticks
from barhouse.operators.metrics import cumulative_window, stock_window
from barhouse.schemas import FACT_KEY, WIDE_PERCENT
from barhouse.session import repartition_by_key
from barhouse.settings import CHART_RANGES, LONG_WINDOW, SHORT_WINDOW

# A price jump is treated as a split if its ratio is within 10% of an integer in this range.
SPLIT_RATIOS = (2, 20)

_SMOOTHED_COLUMNS = ("ema_7", "ema_30", "trend_ratio", "signal_line")


def average_crossovers(metrics: DataFrame) -> DataFrame:
    """Return the days on which the short moving average crosses the long one. Ties are not crossovers."""
    short_avg = F.col("moving_avg_7d")
    long_avg = F.col("moving_avg_30d")
    days_since = F.datediff("trade_date", F.lag("trade_date").over(stock_window()))
    return (
        metrics.where(short_avg != long_avg)
        .withColumn("direction", F.when(short_avg > long_avg, "up").otherwise("down"))
        .withColumn("direction_before", F.lag("direction").over(stock_window()))
        .where(F.col("direction") != F.col("direction_before"))
        .select(
            *FACT_KEY,
            "direction",
            "close",
            short_avg,
            long_avg,
            days_since.alias("days_since_previous"),
        )
    )


def trend_backtest(metrics: DataFrame) -> DataFrame:
    """Backtest a moving average crossover strategy against buy-and-hold, both starting at 100.

    The strategy holds a stock when the previous bar's short average is above its long average.
    Extreme moves are mostly splits, so they count as zero returns.
    """
    is_held = F.lag(F.col("moving_avg_7d") > F.col("moving_avg_30d"), 1, False).over(
        stock_window()
    )
    growth_factor = F.when(
        ~is_extreme_move(), 1 + F.col("daily_return").cast("double") / 100
    ).otherwise(1.0)
    equity = 100 * F.product(F.when(F.col("held"), growth_factor).otherwise(1.0)).over(
        cumulative_window()
    )
    return (
        metrics.withColumn("held", is_held)
        .withColumns(
            {
                "buys": F.col("held") & ~F.lag("held").over(stock_window()),
                "worth": equity,
            }
        )
        .withColumn("peak", F.max("worth").over(cumulative_window()))
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if("held").alias("held_bars"),
            F.count_if("buys").alias("trades"),
            (100 * F.product(growth_factor)).alias("hold_value"),
            F.max_by("worth", "trade_date").alias("signal_value"),
            F.min(F.col("worth") / F.col("peak")).alias("lowest_to_peak"),
        )
    )


def smoothed_trend(bars: DataFrame) -> DataFrame:
    """Compute short and long exponential moving averages (EMAs), their ratio and an EMA of that ratio.

    An EMA is recursive, which window functions cannot express, so it is computed in
    pandas over sorted batches that span many stocks.
    """
    day = F.unix_date("trade_date").alias("day")
    closes = repartition_by_key(
        bars.select("stock_id", day, F.col("close").cast("double")), "stock_id"
    )
    schema = ", ".join(
        ["stock_id long", "day int", *(f"{name} double" for name in _SMOOTHED_COLUMNS)]
    )
    smoothed = closes.sortWithinPartitions("stock_id", "day").mapInPandas(
        _smooth_batches, schema
    )
    return smoothed.select(
        "stock_id", F.date_from_unix_date("day").alias("trade_date"), *_SMOOTHED_COLUMNS
    )


def range_performance(
    bars: DataFrame, today: date, ranges: Sequence[int] = CHART_RANGES
) -> DataFrame:
    """Compute each stock's percent change, high, low and maximum drawdown per range of calendar days.

    All ranges end today, so the minimum close from a given bar onward is the same in each
    and they can share one window.
    """
    future_min_close = F.min("close").over(
        _newest_first_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    first_close = F.min_by("close", "trade_date")
    last_close = F.max_by("close", "trade_date")
    return (
        bars.where(F.col("trade_date") >= today - timedelta(days=max(ranges)))
        .withColumn("fall", -percent_change(future_min_close, F.col("close")))
        .withColumn("range_days", F.explode(F.lit(list(ranges))))
        .where(F.col("trade_date") >= F.date_sub(F.lit(today), "range_days"))
        .groupBy("stock_id", "range_days")
        .agg(
            F.count("*").alias("bar_count"),
            F.max("high").alias("range_high"),
            F.min("low").alias("range_low"),
            percent_change(last_close, first_close, WIDE_PERCENT).alias("change_pct"),
            F.max("fall").alias("max_drawdown_pct"),
        )
    )


def period_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily bars to calendar periods. Weeks start on Monday. Volume is null on 64-bit overflow."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("trade_date", grain).alias("period_start"),
        )
        for grain in grains
    )
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("stock_id", "grain", "period_start")
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.try_sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust closes for splits, which are inferred from price jumps with a near-integer ratio."""
    close = F.col("ticks")
    prev_close = F.col("previous_ticks")
    larger = F.greatest(close, prev_close)
    smaller = F.least(close, prev_close)
    ratio = F.col("whole_ratio")
    is_split = ratio.between(*SPLIT_RATIOS) & (
        F.abs(larger - ratio * smaller) * 10 <= ratio * smaller
    )
    split_factor = (
        F.when(~is_split, 1.0).when(close < prev_close, 1 / ratio).otherwise(ratio)
    )
    later_bars_window = _newest_first_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjustment = F.coalesce(
        F.product("split_factor").over(later_bars_window), F.lit(1.0)
    )
    return (
        bars.withColumn("ticks", to_ticks("close"))
        .withColumn("previous_ticks", F.lead("ticks").over(_newest_first_window()))
        .withColumn("whole_ratio", rounded_quotient(larger, smaller))
        .select(*FACT_KEY, "close", split_factor.alias("split_factor"))
        .withColumn("adjusted_close", F.col("close") * adjustment)
    )


def _newest_first_window() -> WindowSpec:
    """Return a per-stock window in descending date order, to avoid costly unbounded-following frames."""
    return Window.partitionBy("stock_id").orderBy(F.desc("trade_date"))


def _smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute EMAs per batch, carrying over the last stock because its rows may continue in the next batch."""
    carryover = None
    for batch in batches:
        bars = pd.concat([carryover, batch], ignore_index=True)
        is_last_stock = bars["stock_id"] == bars["stock_id"].iat[-1]
        carryover = bars[is_last_stock]
        if not is_last_stock.all():
            yield _smooth(bars[~is_last_stock])
    if carryover is not None:
        yield _smooth(carryover)


def _smooth(bars: pd.DataFrame) -> pd.DataFrame:
    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        return (
            values.groupby(bars["stock_id"])
            .ewm(span=span, adjust=False)
            .mean()
            .droplevel(0)
        )

    short_ema = compute_ema(bars["close"], SHORT_WINDOW)
    long_ema = compute_ema(bars["close"], LONG_WINDOW)
    columns = (
        short_ema,
        long_ema,
        short_ema / long_ema,
        compute_ema(short_ema / long_ema, SHORT_WINDOW),
    )
    return bars[["stock_id", "day"]].assign(**dict(zip(_SMOOTHED_COLUMNS, columns)))
