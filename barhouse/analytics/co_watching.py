"""Watchlist recommendations based on which stocks users watch together.

Results are exact, but large watchlists are never exploded into pairs. Their stocks are compared in tiles
using watchlist membership matrices, and each tile emits only the top-k neighbours per stock. This covers
every true top-k neighbour that shares only large watchlists with the stock. All other neighbours share a
small watchlist and are found by generating the pairs within each small watchlist.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import salted_join
from barhouse.operators.newest import top_n_per_group
from barhouse.operators.tiles import BLOCK_ROWS, intersection_sizes, compare_in_tiles
from barhouse.session import repartition_by_key
from barhouse.sources.scratch import materialise

LARGE_WATCHLIST_THRESHOLD = 64
MIN_SHARED_USERS = 2


def find_co_watched_stocks(
    watchlist: DataFrame,
    partners: int = 5,
    long_list: int = LARGE_WATCHLIST_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each stock's top ``partners`` neighbours by Jaccard similarity of their followers."""
    entries = watchlist.select("user_id", "stock_id")
    large_lists = entries.groupBy("user_id").count().where(F.col("count") > long_list)
    entries = salted_join(
        entries,
        materialise(large_lists, "long-lists"),
        ["user_id"],
        ["stock_id"],
        "left",
    )
    lists_by_size = F.sort_array(
        F.collect_list(F.when(F.isnotnull("count"), F.struct("count", "user_id")))
    )
    stocks = entries.groupBy("stock_id").agg(
        F.count("*").alias("followers"), lists_by_size["user_id"].alias("long_lists")
    )
    stocks = materialise(
        stocks.where(F.col("followers") >= MIN_SHARED_USERS), "followers"
    )

    candidates = _generate_stock_pairs(entries.where(F.isnull("count")))
    candidates = candidates.unionByName(
        _find_large_watchlist_candidates(stocks, partners, block_rows)
    )
    pairs = materialise(
        candidates.groupBy("a", "b").agg(F.sum("short_lists").alias("short_lists")),
        "pairs",
    )
    for side, other_side in ("ab", "ba"):
        stock_stats = stocks.toDF(side, f"{side}_followers", f"{side}_lists")
        pairs = salted_join(
            pairs, stock_stats, [side], [other_side], may_broadcast=False
        )

    shared = F.col("shared_users")
    symmetric_pairs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("ab", "ba"))
    )
    scored = (
        pairs.withColumn(
            "shared_users",
            F.col("short_lists") + F.size(F.array_intersect("a_lists", "b_lists")),
        )
        .where(shared >= MIN_SHARED_USERS)
        .withColumn(
            "similarity",
            shared / (F.col("a_followers") + F.col("b_followers") - shared),
        )
        .select(
            F.inline(symmetric_pairs).alias("stock_id", "other_stock_id"),
            shared,
            "similarity",
        )
    )
    rank_order = [F.desc("similarity"), shared.desc(), "other_stock_id"]
    return top_n_per_group(scored, ["stock_id"], rank_order, partners).select(
        "stock_id", "position", "other_stock_id", "shared_users", "similarity"
    )


def _generate_stock_pairs(entries: DataFrame) -> DataFrame:
    """Return one row per stock pair (a, b) in each small watchlist, with the lower ID first."""
    watchlists = (
        repartition_by_key(entries, "user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("stock_id")).alias("held"))
    )
    higher_ids = F.slice("held", F.col("place") + 2, F.size("held"))
    exploded = watchlists.select("held", F.posexplode("held").alias("place", "a"))
    return exploded.select(
        "a", F.explode(higher_ids).alias("b"), F.lit(1).alias("short_lists")
    )


def _find_large_watchlist_candidates(
    stocks: DataFrame, partners: int, block_rows: int
) -> DataFrame:
    """Return the pairs that could rank in a stock's top k based on large watchlists alone."""
    eligible = stocks.where(F.size("long_lists") >= MIN_SHARED_USERS)
    # Among stocks in identical lists, only the least followed can rank in a top k. Keep one extra for self-matches.
    candidates = top_n_per_group(
        eligible, ["long_lists"], ["followers", "stock_id"], partners + 1
    )
    ranked = eligible.join(
        candidates.select("stock_id", "position"), "stock_id", "left"
    )
    # Prefix filtering: stocks that share two lists are compared under the smaller, so each can skip its largest.
    blocking_key = F.explode(
        F.slice("long_lists", 1, F.size("long_lists") - MIN_SHARED_USERS + 1)
    )
    members = materialise(
        ranked.withColumn("passive", F.isnull("position")).drop("position"),
        "listed-stocks",
    )
    compare = partial(_find_top_neighbours, partners)
    top_pairs = compare_in_tiles(
        members.withColumn("user_id", blocking_key),
        ["user_id"],
        "stock_id",
        compare,
        "a long, b long",
        block_rows,
    )
    return top_pairs.withColumn("short_lists", F.lit(0))


def _find_top_neighbours(
    partners: int, left: pa.Table, right: pa.Table
) -> dict[str, np.ndarray]:
    """Pair each stock in either block with its top-k neighbours in the other block."""
    is_same_block = left is right
    left = left.sort_by("stock_id")
    right = right.sort_by("stock_id")
    left_ids = left["stock_id"].to_numpy()
    right_ids = right["stock_id"].to_numpy()
    shared = intersection_sizes(left["long_lists"], right["long_lists"])
    shared[(shared < MIN_SHARED_USERS) | (left_ids[:, None] == right_ids)] = 0
    similarity = shared / (
        left["followers"].to_numpy()[:, None] + right["followers"].to_numpy() - shared
    )
    mask = _top_k_mask(similarity, shared, partners)
    if not is_same_block:
        mask |= _top_k_mask(similarity.T, shared.T, partners).T
    row, column = np.nonzero(mask & (shared > 0))
    return dict(zip("ab", np.sort([left_ids[row], right_ids[column]], axis=0)))


def _top_k_mask(similarity: np.ndarray, shared: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` similarities, breaking ties by shared users, then lowest index."""
    num_columns = similarity.shape[1]
    kth = max(num_columns - k, 0)
    cutoff = np.partition(similarity, kth)[:, [kth]]
    rank = np.where(
        similarity == cutoff,
        shared * num_columns - np.arange(num_columns),
        np.sign(similarity - cutoff) * 2.0**60,
    )
    return rank >= np.partition(rank, kth)[:, [kth]]
