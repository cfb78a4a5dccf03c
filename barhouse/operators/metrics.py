"""The metrics model: daily return, moving averages, volatility and average volume for every clean bar.

A stock has at most one clean bar per day, so window partition size is bounded by the number of days,
regardless of how many bar versions were ingested. All metrics share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.functions.numbers import (
    from_ticks,
    percent_change,
    quotient,
    rounded_quotient,
    to_ticks,
)
from barhouse.operators.newest import top_n_per_group, latest_per_key
from barhouse.schemas import METRIC_FIELDS, PERCENT, PRICE
from barhouse.session import repartition_by_key
from barhouse.settings import LONG_WINDOW, SHORT_WINDOW

_HALF_BITS = 32
# Rounding tolerance: a standard deviation exactly halfway between ticks may be slightly lower in floating point.
_TIE_MARGIN = 1e-7


def stock_window(stock_col: str = "stock_id") -> WindowSpec:
    """Return a window partitioned by ``stock_col`` and ordered by ascending trade date."""
    return Window.partitionBy(stock_col).orderBy("trade_date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a window of ``num_bars`` bars ending at the current one (fewer at the start of a stock's history)."""
    return stock_window().rowsBetween(1 - num_bars, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a window over a stock's bars up to and including the current one."""
    return stock_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return``, the percent change from the previous close."""
    lagged = repartition_by_key(bars, "stock_id").withColumn(
        "previous_close", F.lag("close").over(stock_window())
    )
    return lagged.withColumn("daily_return", _daily_return())


def drop_extreme_returns(bars: DataFrame) -> DataFrame:
    """Return bars with a non-null daily return, excluding outliers that would dominate a statistic."""
    return with_returns(bars).where(~is_extreme_move())


def with_metrics(
    bars: DataFrame, stock_col: str = "stock_id", tasks: int | None = None
) -> DataFrame:
    """Add the five metrics to clean bars. Window sizes are measured in bars, not calendar days.

    Bars coming directly from the join with stocks need no extra shuffle if ``stock_col`` is the symbol column.
    ``tasks`` overrides the session's number of shuffle partitions.
    """
    return _add_metrics(
        (
            bars.repartition(tasks, stock_col)
            if tasks
            else repartition_by_key(bars, stock_col)
        ),
        stock_col,
    )


def latest_from_bars(bars: DataFrame, stock_col: str = "stock_id") -> DataFrame:
    """Return each stock's latest clean bar with metrics computed from only the last ``LONG_WINDOW`` bars."""
    recent_bars = top_n_per_group(
        bars, [stock_col], [F.desc("trade_date")], LONG_WINDOW, "age"
    )
    return _add_metrics(recent_bars, stock_col).where(F.col("age") == 1).drop("age")


def latest_from_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest row for each stock from a stored metrics table."""
    return latest_per_key(metrics, ["stock_id"], ["trade_date"])


def select_latest_columns(latest: DataFrame) -> DataFrame:
    """Select the columns shown in list views: ``stock_id``, ``latest_date`` and the metrics."""
    return latest.select(
        "stock_id", F.col("trade_date").alias("latest_date"), *METRIC_FIELDS
    )


def _daily_return() -> Column:
    return percent_change(F.col("close"), F.col("previous_close"))


def _add_metrics(bars: DataFrame, stock_col: str) -> DataFrame:
    """Compute the metrics in two window passes over longs, which are several times cheaper than decimals.

    Spark re-aggregates a sliding frame for every row, so rolling sums of closes are computed as differences
    of one running total instead. Volumes are summed as separate upper and lower 32-bit halves to avoid overflow.
    """
    window = stock_window(stock_col)
    trailing, cumulative = (
        window.rowsBetween(start, 0)
        for start in (1 - SHORT_WINDOW, Window.unboundedPreceding)
    )
    running_totals = bars.select(
        "*",
        F.row_number().over(window).alias("bar_no"),
        F.lag("close").over(window).alias("previous_close"),
        F.sum(to_ticks("close")).over(cumulative).alias("closes"),
    ).withColumn("daily_return", _daily_return())

    def sum_trailing_closes(num_bars: int) -> Column:
        return F.col("closes") - F.lag("closes", num_bars, 0).over(window)

    rolling_stats = running_totals.select(
        "*",
        F.least("bar_no", F.lit(SHORT_WINDOW)).alias("short_bars"),
        F.least("bar_no", F.lit(LONG_WINDOW)).alias("long_bars"),
        sum_trailing_closes(SHORT_WINDOW).alias("short_closes"),
        sum_trailing_closes(LONG_WINDOW).alias("long_closes"),
        F.stddev_samp(to_ticks("daily_return")).over(trailing).alias("deviation"),
        F.sum(F.shiftright("volume", _HALF_BITS)).over(trailing).alias("upper_volume"),
        F.sum(F.col("volume").bitwiseAND(2**_HALF_BITS - 1))
        .over(trailing)
        .alias("lower_volume"),
    )
    short_mean = rounded_quotient(F.col("short_closes"), F.col("short_bars"))
    long_mean = rounded_quotient(F.col("long_closes"), F.col("long_bars"))
    volume_mean = _mean_from_split_sum(
        F.col("upper_volume"), F.col("lower_volume"), F.col("short_bars")
    )
    return rolling_stats.select(
        *bars.columns,
        "daily_return",
        from_ticks(short_mean, PRICE).alias("moving_avg_7d"),
        from_ticks(long_mean, PRICE).alias("moving_avg_30d"),
        from_ticks(F.floor(F.col("deviation") + (0.5 + _TIE_MARGIN)), PERCENT).alias(
            "volatility_7d"
        ),
        volume_mean.alias("volume_avg_7d"),
    )


def _mean_from_split_sum(upper: Column, lower: Column, count: Column) -> Column:
    """Compute the mean from sums of the upper and lower 32 bits by long division, rounding half away from zero."""
    carry = F.pmod(upper, count)
    lower_dividend = F.shiftleft(carry, _HALF_BITS) + lower
    upper_quotient = F.shiftleft(quotient(upper - carry, count), _HALF_BITS)
    is_negative = (upper + F.shiftright(lower, _HALF_BITS) < 0).cast("int")
    return upper_quotient + quotient(
        lower_dividend * 2 + count - is_negative, count * 2
    )
