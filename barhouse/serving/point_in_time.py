"""Point-in-time quotes for stock lookups, reconstructed from the bars ingested by request time.

This is an as-of join that avoids pairing every call with every bar version. For each stock and day with calls,
it first selects the few dozen candidate bars that could fall in a rolling window that day. Calls are then
unioned with that day's versions of each candidate and sorted by time, so each call reads the preceding version.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import utc_date
from barhouse.functions.numbers import (
    from_ticks,
    percent_change,
    rounded_quotient,
    to_ticks,
)
from barhouse.functions.text import symbol_lookup
from barhouse.operators.joins import salted_join
from barhouse.operators.staging import is_valid_bar, stage_bars, symbol_ids
from barhouse.schemas import FACT_KEY, LANDING_ORDER, PRICE
from barhouse.serving.stocks import build_symbol_lookup
from barhouse.session import repartition_by_key
from barhouse.settings import LONG_WINDOW, SHORT_WINDOW
from barhouse.sources.scratch import materialise

_BAR_DAY_KEY = [*FACT_KEY, "day"]


def quotes_as_seen(
    api_requests: DataFrame, raw: DataFrame, stocks: DataFrame, today: date
) -> DataFrame:
    """Reconstruct the quote for each detail call that matches a stock and compare it with the final close."""
    details = api_requests.where(F.col("route") == "detail")
    details = details.select(
        "call_id", "user_id", "requested_at", symbol_lookup("symbol").alias("lookup")
    )
    calls = salted_join(
        details.distinct(), build_symbol_lookup(stocks), ["lookup"], ["call_id"]
    )
    calls = materialise(
        calls.withColumn("day", utc_date("requested_at")).drop("lookup"), "detail-calls"
    )

    closes = F.col("bars.close")
    quotes = _bars_as_of_calls(calls, raw, stocks).select(
        "call_id",
        F.col("bars")[0]["trade_date"].alias("seen_date"),
        closes[0].alias("seen_close"),
        percent_change(closes[0], F.get(closes, 1)).alias("seen_return"),
        _mean(F.slice(closes, 1, SHORT_WINDOW)).alias("seen_avg_7d"),
        _mean(F.slice(closes, 1, LONG_WINDOW)).alias("seen_avg_30d"),
    )
    seen_quotes = materialise(calls.join(quotes, "call_id", "left"), "seen-quotes")
    final_bars = (
        stage_bars(raw, stocks, today)
        .select(*FACT_KEY, "close")
        .toDF("stock_id", "seen_date", "final_close")
    )
    verdict = first_matching_rule(
        {
            "no_data": F.isnull("seen_date"),
            "withdrawn": F.isnull("final_close"),
            "corrected": F.col("final_close") != F.col("seen_close"),
            "confirmed": F.lit(True),
        }
    )
    output_columns = [
        "call_id",
        "user_id",
        "requested_at",
        "stock_id",
        *quotes.columns[1:],
        "final_close",
    ]
    compared = salted_join(
        seen_quotes, final_bars, ["stock_id", "seen_date"], ["call_id"], "left"
    )
    return compared.select(*output_columns, verdict.alias("verdict"))


def _bars_as_of_calls(calls: DataFrame, raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Collect the clean ``bars`` needed for each call's rolling windows, newest first."""
    version = F.struct(
        *LANDING_ORDER, F.when(is_valid_bar(date.max), F.col("close")).alias("close")
    )
    ingested = salted_join(raw, symbol_ids(stocks), ["symbol"], ["id"])
    ingested = ingested.select(
        *FACT_KEY, utc_date("ingested_at").alias("day"), version.alias("version")
    )
    stock_days = materialise(calls.select("stock_id", "day").distinct(), "stock-days")
    candidates = materialise(
        _candidate_bars_by_day(stock_days, ingested, raw.count()), "bars-in-reach"
    )

    first_day, last_day = stock_days.agg(F.min("day"), F.max("day")).first()
    updates = ingested.where(F.col("day").between(first_day, last_day))
    versions = salted_join(
        updates, candidates, _BAR_DAY_KEY, ["version"], "left_semi"
    ).unionByName(candidates)
    bar_lookups = salted_join(
        calls, candidates.drop("version"), ["stock_id", "day"], ["call_id"]
    )
    event_time = F.coalesce("requested_at", "version.ingested_at")
    window = Window.partitionBy(*_BAR_DAY_KEY).orderBy(
        event_time, F.isnotnull("call_id"), "version"
    )
    as_of_version = F.last("version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = versions.unionByName(bar_lookups, allowMissingColumns=True)
    return (
        repartition_by_key(
            timeline,
            *_BAR_DAY_KEY,
            rows=candidates.count() + calls.count() * LONG_WINDOW
        )
        .select("call_id", "trade_date", as_of_version["close"].alias("close"))
        .dropna()
        .groupBy("call_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("trade_date", "close")), asc=False
            ).alias("bars")
        )
    )


def _candidate_bars_by_day(
    stock_days: DataFrame, ingested: DataFrame, num_rows: int
) -> DataFrame:
    """Return the candidate bars for each stock and ``day``, with their start-of-day ``version``.

    A bar is pruned when a full window of newer bars remains valid all day. Bars are replicated for each of
    their stock's days only after the shuffle, so the shuffle size underestimates the work.
    """
    num_stock_days, num_stocks = stock_days.agg(
        F.count("*"), F.count_distinct("stock_id")
    ).first()
    ingested = repartition_by_key(
        ingested.withColumnRenamed("day", "landed_on"),
        *FACT_KEY,
        "landed_on",
        rows=num_rows
    )
    daily_versions = ingested.groupBy(*FACT_KEY, "landed_on").agg(
        F.max("version").alias("last"),
        F.bool_and(F.isnotnull("version.close")).alias("all_valid"),
    )
    is_earlier = F.col("landed_on") < F.col("day")
    is_valid_all_day = F.isnotnull("version.close") & F.col("stays_valid")
    window = Window.partitionBy("stock_id", "day").orderBy(F.desc("trade_date"))
    return (
        repartition_by_key(
            daily_versions,
            "stock_id",
            rows=num_rows * num_stock_days // max(num_stocks, 1),
        )
        .join(stock_days, "stock_id")
        .where(F.greatest("landed_on", "trade_date") <= F.col("day"))
        .groupBy(*_BAR_DAY_KEY)
        .agg(
            F.max(F.when(is_earlier, F.col("last"))).alias("version"),
            F.bool_and(is_earlier | F.col("all_valid")).alias("stays_valid"),
        )
        .withColumn(
            "steady",
            F.count_if(is_valid_all_day).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(F.col("steady") < LONG_WINDOW)
        .select(*_BAR_DAY_KEY, "version")
    )


def _mean(closes: Column) -> Column:
    total_ticks = F.aggregate(
        closes, F.lit(0).cast("long"), lambda acc, close: acc + to_ticks(close)
    )
    return from_ticks(rounded_quotient(total_ticks, F.size(closes)), PRICE)
