"""Serving views for watchlist entries, addable stocks and follower counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import count_rule_matches
from barhouse.functions.numbers import zero_if_null
from barhouse.operators.joins import salted_join
from barhouse.operators.metrics import select_latest_columns
from barhouse.operators.ordering import OrderedRows, descending_sort_key, with_position
from barhouse.operators.staging import symbol_ids
from barhouse.sources.scratch import materialise


def watchlist_view(
    watchlist: DataFrame, stocks: DataFrame, latest_metrics: DataFrame
) -> DataFrame:
    """Return each user's entries, ranked newest first, with each stock's profile and latest metrics."""
    stock_details = (
        stocks.select("stock_id", "symbol", "company_name", "sector")
        .join(select_latest_columns(latest_metrics), "stock_id", "left")
        .drop("volume_avg_7d")
    )
    newest_first = [
        descending_sort_key(F.unix_micros("added_on")),
        descending_sort_key("watchlist_id"),
    ]
    valid_entries = salted_join(
        watchlist, stocks.select("stock_id"), ["stock_id"], ["user_id"], "left_semi"
    )
    ranked_entries = with_position(valid_entries, ["user_id"], newest_first)
    return salted_join(ranked_entries, stock_details, ["stock_id"], ["user_id"]).select(
        "watchlist_id", "user_id", "position", "added_on", *stock_details.columns
    )


def addable_ranges(watchlist: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the active stocks missing from each user's watchlist, as contiguous symbol ranges.

    Ranges are the gaps between watched stocks in symbol order, so the cost scales with the number of
    entries rather than users times stocks. A sentinel at position 0 captures each user's leading gap.
    """
    active_stocks = symbol_ids(stocks)
    ordered_stocks = (
        OrderedRows.of(active_stocks, [], ["symbol"]).scan(F.col("symbol")).rows
    )
    stock_positions = ordered_stocks.select(
        "stock_id",
        F.col("position").alias("place"),
        F.col("previous").alias("symbol_before"),
        F.col("following").alias("symbol_after"),
    )
    first_symbol = active_stocks.agg(F.min("symbol")).scalar()
    end_sentinel = active_stocks.agg(
        F.struct(
            (F.count("*") + 1).alias("place"), F.max("symbol").alias("symbol_before")
        )
    ).scalar()

    entries = watchlist.select("user_id", "stock_id")
    watched_positions = salted_join(
        entries, stock_positions, ["stock_id"], ["user_id"]
    ).drop("stock_id")
    users = entries.select("user_id").distinct()
    start_sentinels = users.withColumns(
        {"place": F.lit(0), "symbol_after": first_symbol}
    )
    boundaries = materialise(
        watched_positions.unionByName(start_sentinels, allowMissingColumns=True),
        "held-places",
    )

    boundary_struct = F.struct("place", "symbol_before")
    gaps = OrderedRows.of(boundaries, ["user_id"], ["place"]).scan(boundary_struct).rows
    ranges = gaps.withColumn("following", F.coalesce("following", end_sentinel)).select(
        "user_id",
        F.col("symbol_after").alias("first_symbol"),
        F.col("following.symbol_before").alias("last_symbol"),
        (F.col("following.place") - F.col("place") - 1).alias("symbol_count"),
    )
    return ranges.where(F.col("symbol_count") > 0)


def follower_changes(
    before: DataFrame, after: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Count each stock's followers in two watchlist snapshots, along with followers gained and lost."""
    join_keys = ["user_id", "stock_id"]
    in_before = F.isnotnull("then")
    in_after = F.isnotnull("now")
    conditions = {
        "followers_before": in_before,
        "followers": in_after,
        "gained": ~in_before,
        "lost": ~in_after,
    }
    follower_counts = (
        before.select(*join_keys, F.lit(True).alias("then"))
        .join(after.select(*join_keys, F.lit(True).alias("now")), join_keys, "full")
        .groupBy("stock_id")
        .agg(*count_rule_matches(conditions))
    )
    return stocks.join(follower_counts, "stock_id", "left").select(
        "stock_id", *map(zero_if_null, conditions)
    )
