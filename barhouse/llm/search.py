"""Exact top-k maximum inner product search using dual cover trees.

Candidates and queries are hash-partitioned into blocks of bounded size. For each pair of blocks, both
sides are indexed in cover trees and searched with a dual-tree traversal. A node pair is pruned when its
covering radii show that no candidate in one subtree can reach the lowest kth score of the queries in the
other. The per-block top-k results are then merged, starting with a map-side partial merge in Spark.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.cover_tree import DualTreeSearch
from barhouse.operators.newest import top_n_per_group
from barhouse.session import repartition_by_key
from barhouse.sources.scratch import materialise

BLOCK_ROWS = 16_384
SCALE = 256

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantise(embedding: Column, scale: int = SCALE) -> Column:
    """Quantise each component x to floor(scale * x).

    Returns null if the vector is null, contains a null or non-finite component, or has a norm large enough
    that its scores could overflow 64 bits.
    """
    squared_norm = F.aggregate(
        embedding, F.lit(0.0), lambda acc, x: acc + F.pow(x.cast("double") * scale, 2)
    )
    return F.when(
        squared_norm < _MAX_SQUARED_NORM,
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)),
    )


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs have a ``vec_id`` and an integer ``vector``; rows with a null in either are dropped. A query
    never matches a candidate with its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Duplicate candidates are kept, while duplicate queries are deduplicated. Different queries
    with the same id are ranked separately. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_cols = [
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
    ]
    blocked_queries, num_query_blocks = _assign_blocks(
        queries.select(*input_cols).dropna().distinct(), "query_block", block_rows
    )
    blocked_candidates, num_candidate_blocks = _assign_blocks(
        candidates.select(*input_cols).dropna(), "row_block", block_rows
    )

    def group_by_block_pair(df: DataFrame, other_block_col: str, num_blocks: int):
        replicated = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return repartition_by_key(replicated, "query_block", "row_block").groupBy(
            "query_block", "row_block"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_index = vec_id = score = np.empty(0, np.int64)
        if len(query_block) and len(candidate_block):
            query_index, vec_id, score = _search_blocks(query_block, candidate_block, k)
        query_rows = query_block.take(query_index)
        return pa.table(
            {
                "query_id": query_rows["vec_id"],
                "query_hash": query_rows["hash"],
                "vec_id": vec_id,
                "score": score,
            }
        )

    blocked_queries = group_by_block_pair(
        blocked_queries.withColumn("hash", F.xxhash64("vector")),
        "row_block",
        num_candidate_blocks,
    )
    block_results = blocked_queries.cogroup(
        group_by_block_pair(blocked_candidates, "query_block", num_query_blocks)
    ).applyInArrow(search, _RESULT_SCHEMA)
    top_k = top_n_per_group(
        block_results, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Assign blocks by hashing a materialised row id, so that even identical rows are spread across blocks."""
    with_row_ids = materialise(
        vectors.withColumn(block_col, F.monotonically_increasing_id()), "vectors"
    )
    num_blocks = max(ceil(with_row_ids.count() / block_rows), 1)
    return (
        with_row_ids.withColumn(
            block_col, F.pmod(F.xxhash64(block_col), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = [
        pc.list_value_length(block["vector"]).to_numpy()
        for block in (query_block, candidate_block)
    ]
    max_dim = max(length.max() for length in lengths)
    search_args = []
    for block, length in zip((query_block, candidate_block), lengths):
        matrix = np.zeros((len(block), max_dim), np.int64)
        matrix[np.arange(max_dim) < length[:, None]] = pc.list_flatten(
            block["vector"]
        ).to_numpy()
        search_args += [matrix, block["vec_id"].to_numpy()]
    return DualTreeSearch(*search_args, k).run()
