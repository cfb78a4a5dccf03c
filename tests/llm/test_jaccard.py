"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import jaccard, queries
from barhouse.llm.arrays import mix64
from barhouse.llm.partenum import ShingleSets, Similarity
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    numbered,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def all_links(rows, similarity):
    shingle_sets = [shingles(row[1], similarity.words) for row in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= similarity.percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
                yield i, j


def expected_groups(rows, similarity):
    components = [{index} for index in range(len(rows))]
    for i, j in all_links(rows, similarity):
        if components[i] is not components[j]:
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    for row, members in zip(rows, components):
        min_doc_id = min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        yield row[0], len(shingles(row[1], similarity.words)), min_doc_id, len(members)


def make_near_duplicate_rows():
    """Return near-threshold duplicates, an edit chain, a large cluster of varying similarity and a shared passage."""
    rng = Random(1)
    texts = []
    for length in [*range(1, 30), 60, 90, 150, 400, 1200]:
        text = generate_text(rng, length)
        texts += [
            text,
            text.upper(),
            *(
                apply_random_edits(rng, text, rng.randint(1, length // 25 + 1))
                for _ in range(3)
            ),
        ]
        texts += [
            f"{text} {generate_text(rng, extra_words)}"
            for extra_words in (length // 9, length // 4)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 12))
    cluster_text = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    texts += [
        apply_random_edits(rng, cluster_text, rng.choice([1, 1, 2, 5]))
        for _ in range(250)
    ] + [cluster_text] * 100
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(80)]
    rng.shuffle(texts)
    return numbered(texts) + make_edge_case_rows()


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(queries.similar_documents(spark, sample_dir)) == Counter(
        expected_groups(rows, Similarity(3, 90))
    )


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_groups_are_exact_with_split_clusters_and_oversized_cells(
    unbroadcast, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard, "CELL_SIGNATURES", 30_000)
    rows = make_near_duplicate_rows()
    df = with_conflicting_columns(documents(unbroadcast, rows))
    groups_df = jaccard.find_similarity_groups(df, similarity, block_bytes=30_000)
    assert collect_row_counts(groups_df) == Counter(expected_groups(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = numbered(dict.fromkeys(text for _, text, _ in make_near_duplicate_rows()))
    pairs_df = jaccard.find_similar_pairs(documents(spark, rows), block_bytes=60_000)
    assert collect_row_counts(pairs_df) == Counter(all_links(rows, Similarity()))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = jaccard.without_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter(
        [-1, -2, -3, -5, -6, -7, -8, -9, -10, -11, -11, None, 2**63 - 2]
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive():
    texts = pa.array([" ".join(map(str, range(count))) for count in (9, 10, 8)])
    assert Similarity(1, 90).links(texts, np.arange(3), None) == [(0, 1)]


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 99, 100])
def test_sets_at_max_allowed_distance_share_a_prefix_signature(percent):
    rng = Random(percent)
    for overlap in [*range(1, 200), *range(200, 3000, 97)]:
        max_distance = overlap * (100 - percent) // percent
        num_left_only = rng.choice([0, rng.randint(0, max_distance)])
        elements = mix64(np.arange(overlap + max_distance) + rng.getrandbits(40))
        left = elements[: num_left_only + overlap]
        right = elements[num_left_only:]
        shingle_sets = ShingleSets(
            np.array([len(left), len(right)]), np.concatenate((left, right))
        )
        owner_ids, hashes, prefix_lengths = Similarity(1, percent).signatures(
            shingle_sets
        )
        sorted_signatures = [
            sorted(hashes[owner_ids == i].tolist(), key=lambda h: (h & 1, h))
            for i in range(4)
        ]
        prefixes = [
            set(signatures[:length])
            for signatures, length in zip(sorted_signatures, prefix_lengths)
        ]
        assert (prefixes[0] | prefixes[1]) & (prefixes[2] | prefixes[3])
