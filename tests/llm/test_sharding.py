"""Tests that sharding preserves all rows, assigns contiguous slots, and is balanced and deterministic."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

from pyspark.sql import functions as F

from barhouse.llm import queries
from barhouse.llm.sharding import (
    BalanceConfig,
    assign_shards,
    document_size,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
)


def run_sharding(df, num_shards, **options):
    column_args = {
        "size": document_size(),
        "group": F.col("text"),
        "identity": F.col("doc_id"),
    }
    return assign_shards(df, num_shards, **column_args, **options)


def check_slots_and_get_shard_sizes(sharded_df, size_col):
    """Assert that each shard's slots are contiguous from 0 and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, row_size in sharded_df.select("shard", "slot", size_col).collect():
        slots_by_shard[shard].append(slot)
        sizes[shard] += row_size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_sample_shards_are_complete_and_balanced(spark, sample_dir):
    result_df = queries.balanced_shards(spark, sample_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = Counter(
        (doc_id, len(text) + 1, crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert (
        collect_row_counts(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sizes = check_slots_and_get_shard_sizes(result_df, "size")
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= max(map(len, texts.values()))
        for size in sizes.values()
    )


def test_splits_skewed_groups_and_duplicate_rows_but_not_small_groups(unbroadcast):
    rng = Random(8)
    texts = [generate_text(rng, 8) for _ in range(800)] * 3 + [
        generate_text(rng, 8)
    ] * 2400
    rows = numbered(texts) + [(None, generate_text(rng, 8), None)] * 2400
    sharded_df = run_sharding(documents(unbroadcast, rows), 8)
    sizes = check_slots_and_get_shard_sizes(sharded_df, document_size())
    assert collect_row_counts(sharded_df, "doc_id", "text", "source") == Counter(rows)
    assert all(abs(size * 8 / sizes.total() - 1) < 0.05 for size in sizes.values())
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("shards"))
        .where("shards > 1")
    )
    assert split_groups_df.count() == 2


def test_edge_case_row_assignment_is_independent_of_input_order(spark):
    input_dfs = [
        with_conflicting_columns(documents(spark, rows))
        for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1])
    ]
    sharded_df, reordered_df = (
        run_sharding(df.repartition(num_partitions), 16)
        for df, num_partitions in zip(input_dfs, (1, 5))
    )
    assert sharded_df.columns == input_dfs[0].columns
    assert collect_row_counts(sharded_df) == collect_row_counts(reordered_df)
    assert set(check_slots_and_get_shard_sizes(sharded_df, document_size())) <= set(
        range(16)
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = numbered(generate_text(Random(seed), 20) for seed in range(200))
    write_shards(
        documents(spark, rows),
        str(tmp_path / "shards"),
        4,
        BalanceConfig(tolerance=0.1),
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text", "source"
    ) == Counter(rows)


def test_empty_input_returns_no_shards(spark):
    assert run_sharding(documents(spark, []), 16).isEmpty()
