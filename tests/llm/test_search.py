"""Tests for dual-tree search against brute-force inner product search."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.llm import queries, search, statements
from barhouse.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from tests.llm.corpora import (
    collect_row_counts,
    run_reference_sql,
    with_conflicting_columns,
)


def expected_ranks(query_rows, rows, k):
    for query_id, query in query_rows:
        candidates = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, statements.NEAREST_VECTORS_SQL)
    assert collect_row_counts(queries.nearest_vectors(spark, sample_dir)) == expected


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    random_vectors = np.random.default_rng(0).integers(-3, 4, (900, 4)).tolist()
    rows = list(
        enumerate(
            [
                *random_vectors,
                *[[3, 3, 3, 3]] * 700,
                [],
                [5],
                [2**30, 2**30 + 1],
                [2**30 + 1, 2**30 - 1, 7],
            ]
        )
    )
    query_rows = rows[::20] + rows[-3:]
    rows = rows + rows[:40]
    candidates_df = with_conflicting_columns(
        vectors(spark, [*rows, (None, [9]), (7, None)])
    )
    result_df = search.find_top_inner_products(
        vectors(spark, query_rows * 2), candidates_df, 4, block_rows=60
    )
    assert collect_row_counts(result_df) == Counter(expected_ranks(query_rows, rows, 4))


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = vectors(spark, [(0, [1]), (1, [-2])])
    empty_df = vectors(spark, [])
    assert collect_row_counts(
        search.find_top_inner_products(vectors_df, vectors_df, 5)
    ) == Counter([(0, 1, 1, -2), (1, 1, 0, -2)])
    assert search.find_top_inner_products(vectors_df, empty_df, 5).isEmpty()
    assert search.find_top_inner_products(empty_df, vectors_df, 5).isEmpty()


def test_quantise_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    quantised = [
        row[0] for row in df.select(search.quantise(F.col("embedding"))).collect()
    ]
    assert quantised == [[128, -1], [], *[None] * 5]


@pytest.mark.parametrize(
    ("dimensions", "scatter", "most_scored"),
    [(3, 300, 0.3), (64, 20, 0.2), (6, 1, 0.3)],
)
def test_search_prunes_candidates_and_returns_exact_results(
    dimensions, scatter, most_scored
):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (25, dimensions))
    points = centres[rng.integers(25, size=8000)] + rng.integers(
        scatter, size=(8000, dimensions)
    )
    ids = np.arange(len(points))
    tree_search = DualTreeSearch(points[::8], ids[::8], points, ids, 5)
    query_ids, neighbour_ids, _ = tree_search.run()
    scores = points[::8] @ points.T
    scores[np.arange(1000), ids[::8]] = -(2**62)
    assert (
        neighbour_ids[np.argsort(query_ids, kind="stable")]
        == np.argsort(-scores, kind="stable")[:, :5].ravel()
    ).all()
    assert tree_search.scored < most_scored * scores.size


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.random.default_rng(2).integers(1000, size=(500, 3)), leaf_size=8
    )
    for node in np.flatnonzero(tree.child_count):
        children = tree.children([node])
        centres = tree.vectors[tree.centre[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.centre[children[0]] == tree.centre[node]
        assert sorted(tree.points(children)) == sorted(tree.points([node]))
        assert distances.min() > max(
            tree.radius[children].max(), tree.radius[node] / BASE * 0.999
        )
