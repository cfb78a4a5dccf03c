"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from barhouse.llm import queries, repeats, suffix_index
from barhouse.llm.suffix_index import SuffixSampling, SuffixIndex
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def expected_span_removals(rows, match_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - match_length + 1):
            if (window := content[start : start + match_length]) in seen:
                duplicate_mask[start : start + match_length] = b"x" * match_length
            seen.add(window)
        removed_spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(content), removed_spans, retained_bytes)
    return Counter(results[row[:2]] for row in rows)


def cuts(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


def make_repetitive_rows():
    rng = Random(2)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(60)]
    texts += (
        [apply_random_edits(rng, text, 2) for text in texts[:30]]
        + texts[:5]
        + [passage] * 120
    )
    texts += [
        f"{generate_text(rng, 9)}{passage[rng.randrange(99) :][:length]}{generate_text(rng, 9)}"
        for length in range(90, 190)
    ]
    texts += [
        "ab" * 200,
        "é" * 51,
        "\0" * 101,
        "\0" * 99,
        passage[:50],
        passage[50:149],
    ]
    texts += ["".join(rng.choices("ab", k=3000))]
    rng.shuffle(texts)
    return numbered(texts)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in expected_span_removals(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 100
        )
    )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_skewed_seeds_across_buckets(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(suffix_index, "BUCKET_SUFFIXES", 2000)
    monkeypatch.setattr(repeats, "CELL_FRAGMENTS", 5000)
    rows = make_repetitive_rows() + make_edge_case_rows()
    result_df = repeats.remove_repeats(
        with_conflicting_columns(documents(unbroadcast, rows)), batches=3, crowded=20
    )
    assert cuts(result_df) == expected_span_removals(rows, 100)


@pytest.mark.parametrize("length", [8, 17])
def test_supports_custom_match_lengths(spark, length):
    rows = make_repetitive_rows()
    result_df = repeats.remove_repeats(
        documents(spark, rows), SuffixSampling(length), batches=1
    )
    assert cuts(result_df) == expected_span_removals(rows, length)


def test_match_requires_min_length_and_may_overlap_itself(spark):
    passage = generate_text(Random(3), 40).replace("é", "e")[:100]
    rows = numbered([f"<{passage}>", f"({passage[:99]})", f"[[{passage}]]", "z" * 101])
    result_df = repeats.remove_repeats(documents(spark, rows), batches=2)
    assert {
        row.doc_id: bytes(row.kept) for row in result_df.collect() if row.removed
    } == {2: b"[[]]", 3: b"z"}


def test_index_levels_merge_like_a_binary_counter_and_persist(spark, folder):
    rows = make_repetitive_rows()
    SuffixIndex.create(folder, buckets=3)
    for batch_id, expected_levels in enumerate([[0], [1], [0, 1], [2], [0, 2]]):
        index = SuffixIndex(folder)
        index.add(repeats.to_index_input(documents(spark, rows[batch_id::5])))
        assert list(index.levels) == expected_levels
    assert cuts(
        repeats.remove_indexed_repeats(documents(spark, rows), index)
    ) == expected_span_removals(rows, 100)

    pages = (
        spark.read.parquet(index.levels[2].path)
        .where("bucket = 0")
        .orderBy("number")
        .toArrow()["page"]
    )
    seeds = suffix_index.from_pages(pages, index.sampling.suffix)["seed"]
    assert len(seeds) > 100 and np.all(seeds[:-1] < seeds[1:])
    with pytest.raises(FileExistsError):
        SuffixIndex.create(folder, buckets=3)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
