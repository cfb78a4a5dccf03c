"""Tests that source targets respect weights and caps, and that the sampled mix matches the targets."""

import re
from collections import Counter

import pytest

from barhouse.llm import queries
from barhouse.llm.mixing import MixConfig, mix, compute_source_targets, with_copies
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_sample_mix_matches_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    result_df = queries.source_mix(spark, sample_dir)
    targets = expected_targets(rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert collect_row_counts(result_df, "doc_id", "size") == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in result_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 60, None: 230}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = dict(
        collect_row_counts(
            compute_source_targets(documents(spark, rows)), "source", "target"
        ).keys()
    )
    assert targets == pytest.approx({"B": 20, "a": 115, "é": 120, None: 345})


def test_applies_explicit_weights_to_skewed_sources(unbroadcast):
    rows = [
        (i, "two words", "hot" if i % 4 else ("rare", None, "unnamed")[i % 3])
        for i in range(12_000)
    ]
    config = MixConfig({"hot": 3, "rare": 2.5, None: 0.5}, budget=0.5, max_rate=4)
    mixed_df = mix(documents(unbroadcast, rows), config)
    assert collect_row_counts(mixed_df, "source") == pytest.approx(
        {("hot",): 3000, ("rare",): 2500, (None,): 500}, rel=0.1
    )
    assert collect_row_counts(mixed_df) == collect_row_counts(
        mix(documents(unbroadcast, rows[::-1]).repartition(7), config)
    )


def test_emits_planned_copies_of_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    planned_rows = with_copies(df).collect()
    mixed_df = mix(df)
    targets = expected_targets(make_edge_case_rows())
    assert (
        len(planned_rows) == len(make_edge_case_rows())
        and mixed_df.columns == df.columns
    )
    assert all(row.target == pytest.approx(targets[row.source]) for row in planned_rows)
    expected = Counter(
        (row.doc_id, row.text, "theirs")
        for row in planned_rows
        for _ in range(row.copies)
    )
    assert collect_row_counts(mixed_df, "doc_id", "text", "copies") == expected


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix(documents(spark, rows)).isEmpty()
