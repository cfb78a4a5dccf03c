"""Group stocks that received identical bars from the vendor, e.g. after a symbol change or mapping error.

Two stocks are linked if they share enough bars. A feed error can duplicate one series across many
stocks, so a self-join on bar values would be too expensive. Instead, stocks are assigned to cliques
whose edges can be inferred from counts, and only stocks in different cliques are compared:

* A shared bar is identified by its date and its *anchor*, the lowest stock ID that has it.
* Stocks with identical shared bars form a *duplicate set*, processed as one record keyed by ``twin_id``.
* Stocks that each have over half of an anchor's bars, plus a margin, must overlap enough to be linked
  (pigeonhole principle). They form that anchor's clique.

The remaining stocks with an anchor's bars are compared using tiled matrix operations. Each tile emits
only the edge counts and enough edges to span the connected components.
"""

from functools import partial
from operator import eq, gt, lt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.components import connected_components, min_component_labels
from barhouse.operators.joins import salted_join
from barhouse.operators.tiles import BLOCK_ROWS, intersection_sizes, compare_in_tiles
from barhouse.schemas import BAR_FIELDS
from barhouse.sources.scratch import materialise

_BAR_COLUMNS = ["trade_date", *BAR_FIELDS]


def group_duplicate_histories(
    bars: DataFrame, min_days: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each linked stock with its connected component and its number of direct links."""
    stocks = materialise(_collect_shared_bars(bars, min_days), "shared-bars")
    duplicate_sets = stocks.groupBy("pattern").agg(
        F.min("stock_id").alias("twin_id"),
        F.count("*").alias("members"),
        F.first("shared").alias("shared"),
    )
    anchor_bars = materialise(
        _assign_cliques(duplicate_sets, min_days), "anchor-holdings"
    )
    duplicate_sets = anchor_bars.select(
        "pattern", "twin_id", "members", "clique"
    ).distinct()
    links = materialise(
        _find_cross_clique_edges(anchor_bars, min_days, block_rows), "links"
    )

    cliques = duplicate_sets.groupBy(F.col("clique").alias("node")).agg(
        F.sum("members").alias("clique_size"), F.min("twin_id").alias("lowest_id")
    )
    edges = links.select(F.col("clique").alias("a"), F.col("other_clique").alias("b"))
    cliques = materialise(connected_components(cliques, edges), "cliques")
    groups = cliques.groupBy("component").agg(
        F.min("lowest_id").alias("group_id"), F.sum("clique_size").alias("group_size")
    )
    cliques = salted_join(
        cliques, groups.where(F.col("group_size") > 1), ["component"], ["node"]
    )

    cross_clique_counts = links.groupBy("twin_id").agg(
        F.sum("links").alias("outside_links")
    )
    duplicate_sets = duplicate_sets.join(
        cross_clique_counts, "twin_id", "left"
    ).withColumnRenamed("clique", "node")
    duplicate_sets = salted_join(duplicate_sets, cliques, ["node"], ["twin_id"])
    direct_links = F.col("clique_size") - 1 + F.coalesce("outside_links", F.lit(0))
    return salted_join(stocks, duplicate_sets, ["pattern"], ["stock_id"]).select(
        "stock_id",
        "symbol",
        "group_id",
        "group_size",
        direct_links.alias("direct_links"),
    )


def _collect_shared_bars(bars: DataFrame, min_days: int) -> DataFrame:
    """Collect the ``shared`` bars and their hash, ``pattern``, for each stock with at least ``min_days`` of them."""
    traded = bars.where(F.col("volume") > 0).select("stock_id", "symbol", *_BAR_COLUMNS)
    duplicate_bars = (
        traded.groupBy(*_BAR_COLUMNS)
        .agg(F.min("stock_id").alias("anchor"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    return (
        salted_join(traded, duplicate_bars, _BAR_COLUMNS, ["stock_id"])
        .groupBy("stock_id", "symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("anchor", "trade_date"))).alias(
                "shared"
            )
        )
        .where(F.size("shared") >= min_days)
        .withColumn("pattern", F.sha2(F.col("shared").cast("string"), 256))
    )


def _assign_cliques(duplicate_sets: DataFrame, min_days: int) -> DataFrame:
    """Return one row per duplicate set and ``anchor``, with the set's ``clique``.

    ``own``, ``lower`` and ``higher`` hold the set's bar hashes for equal, lower and higher anchor IDs.
    """
    anchor = F.col("anchor")
    day_counts = (
        duplicate_sets.select(F.inline("shared"))
        .groupBy("anchor")
        .agg(F.size(F.collect_set("trade_date")).alias("days"))
    )

    def hash_bars(compare) -> Column:
        matching = F.filter("shared", lambda bar: compare(bar["anchor"], anchor))
        return F.transform(matching, lambda bar: F.xxhash64(bar))

    anchor_bars = duplicate_sets.withColumn(
        "anchor", F.explode(F.array_distinct("shared.anchor"))
    )
    anchor_bars = anchor_bars.withColumns(
        {"own": hash_bars(eq), "lower": hash_bars(lt), "higher": hash_bars(gt)}
    ).drop("shared")
    is_majority = F.size("own") * 2 >= F.col("days") + min_days
    largest_majority = F.max(F.when(is_majority, F.struct(F.size("own"), "anchor")))
    best_anchor = largest_majority.over(Window.partitionBy("twin_id"))["anchor"]
    clique = F.coalesce(
        F.concat(F.lit("anchor "), best_anchor), F.concat(F.lit("twins "), "twin_id")
    )
    return (
        salted_join(anchor_bars, day_counts, ["anchor"], ["twin_id"])
        .withColumn("clique", clique)
        .drop("days")
    )


def _find_cross_clique_edges(
    anchor_bars: DataFrame, min_days: int, block_rows: int
) -> DataFrame:
    """Return the cross-clique edge count (``links``) and a reachable clique per tile and linked duplicate set."""
    clique_sizes = anchor_bars.groupBy("anchor", "clique").count()
    largest_cliques = clique_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "clique"))["clique"].alias("largest")
    )
    members = salted_join(
        anchor_bars.drop("pattern"), largest_cliques, ["anchor"], ["twin_id"]
    )
    members = members.withColumn("passive", F.col("clique") == F.col("largest")).drop(
        "largest"
    )
    schema = "twin_id long, links long, clique string, other_clique string"
    return compare_in_tiles(
        members,
        ["anchor"],
        "twin_id",
        partial(_count_edges, min_days),
        schema,
        block_rows,
    )


def _count_edges(
    min_days: int, left: pa.Table, right: pa.Table
) -> dict[str, np.ndarray]:
    """Count a tile's cross-clique edges. To avoid duplicates, a pair counts only under its lowest shared-bar anchor."""
    combined = pa.concat_tables([left, right])
    set_ids, set_sizes, clique = (
        combined[name].to_numpy() for name in ("twin_id", "members", "clique")
    )
    clique_names, codes = np.unique(clique, return_inverse=True)
    own, lower, higher = (
        intersection_sizes(left[name], right[name])
        for name in ("own", "lower", "higher")
    )
    adjacency = (
        (own > 0)
        & (lower == 0)
        & (own + higher >= min_days)
        & (codes[: len(left), None] != codes[len(left) :])
    )
    a, b = np.nonzero(np.triu(adjacency) if left is right else adjacency)
    b = b + len(left)
    degrees = np.bincount(
        np.append(a, b), np.append(set_sizes[b], set_sizes[a]), len(combined)
    ).astype(np.int64)
    component_labels = clique_names[
        min_component_labels(codes[a], codes[b], len(clique_names))[codes]
    ]
    string_columns = {"clique": clique, "other_clique": component_labels}
    edge_columns = {
        name: pa.array(values[degrees > 0], pa.string())
        for name, values in string_columns.items()
    }
    return {
        "twin_id": set_ids[degrees > 0],
        "links": degrees[degrees > 0],
        **edge_columns,
    }
