"""Connected components of a graph represented as an edge list."""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.session import group_round_robin
from barhouse.sources.scratch import materialise

EDGES_PER_TASK = 250_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` label to each ``node``, shared by all nodes connected through the edges (a, b).

    Each iteration hash-partitions the edges into partitions of bounded size and merges every node into the
    lowest-hash node reachable within any single partition. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in O(log n) iterations, and no node's adjacency
    list has to be collected in one task. Both sides of each join are materialised, which lets adaptive
    query execution split the skewed partitions of high-degree nodes.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    node_type = edges.schema["a"].dataType.simpleString()
    for iteration in count():
        non_loop_edges = edges.where(F.col("a") != F.col("b"))
        canonical_edges = non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialise(canonical_edges.distinct(), "edges")
        num_partitions = ceil(edges.count() / edges_per_task)
        if not num_partitions:
            return labelled
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(iteration))
            for endpoint in ("a", "b")
        }
        partitioned = edges.withColumns(
            {**ranks, "part": F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions))}
        )
        local_roots = group_round_robin(partitioned, "part")
        local_roots = local_roots.applyInArrow(
            _local_components, f"merged {node_type}, rank long, lowest {node_type}"
        )
        merges = materialise(
            local_roots.groupBy("merged").agg(F.min_by("lowest", "rank").alias("into")),
            "merges",
        )
        labelled = _relabel(labelled, "component", merges)
        if num_partitions == 1:
            return labelled
        edges = _relabel(_relabel(edges, "a", merges), "b", merges)


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest id in its component, given edges (a, b) between zero-based node ids."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _local_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [edges[endpoint].combine_chunks() for endpoint in ("a", "b")]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.append(edges["a_rank"], edges["b_rank"])
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[node_indices].reshape(2, -1)
    roots = rank_order[min_component_labels(a, b, len(ranks))]
    node_ids = endpoints.dictionary
    return pa.table(
        {
            "merged": node_ids.take(rank_order),
            "rank": ranks[roots],
            "lowest": node_ids.take(roots),
        }
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("merged", column), column, "left")
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")
