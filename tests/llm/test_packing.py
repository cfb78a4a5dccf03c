"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import os
from collections import Counter, defaultdict
from random import Random

import pytest

from barhouse.llm import queries
from barhouse.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    fill_sequences,
    pack_documents,
    token_ids,
    estimate_transformer_costs,
)
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def unpack_documents(df, placements_df, tokens=None):
    """Reconstruct each document's tokens from the packed sequences."""
    sequences = {
        row.sequence_id: row
        for row in fill_sequences(df, placements_df, tokens).collect()
    }
    assert all(len(row.tokens) <= row.capacity for row in sequences.values())
    tokens_by_doc = defaultdict(list)
    for chunk in placements_df.orderBy("start").collect():
        chunk_tokens = (
            sequences[chunk.sequence_id].tokens[chunk.offset :][: chunk.n_tokens]
            if chunk.n_tokens
            else []
        )
        tokens_by_doc[chunk.doc_id, chunk.text_hash, chunk.copy] += chunk_tokens
    return [(key[0], tuple(doc_tokens)) for key, doc_tokens in tokens_by_doc.items()]


def test_best_fit_picks_tightest_sequence_opens_cheapest_length_and_downsizes():
    sequence_ids, offsets, capacities = pack_best_fit(
        [12, 7, 6, 5, 4, 4, 3, 1], {4: 6, 8: 8, 16: 20}
    )
    assert sequence_ids.tolist() == [0, 1, 2, 3, 0, 4, 3, 1]
    assert offsets.tolist() == [0, 0, 0, 0, 12, 0, 5, 7]
    assert capacities.tolist() == [16, 8, 8, 8, 16, 4, 8, 8]


def test_packs_all_sample_tokens_with_high_utilisation(spark, sample_dir):
    doc_sizes = Counter()
    sequence_sizes = Counter()
    capacities = {}
    for chunk in (
        queries.packed_sequences(spark, sample_dir)
        .where("n_tokens > 0")
        .orderBy("offset")
        .collect()
    ):
        assert chunk.offset == sequence_sizes[chunk.sequence_id]
        doc_sizes[chunk.doc_id] += chunk.n_tokens
        sequence_sizes[chunk.sequence_id] += chunk.n_tokens
        capacities[chunk.sequence_id] = chunk.capacity
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert doc_sizes == Counter(
        {doc_id: len(split_words(text)) for doc_id, text in rows}
    )
    assert capacities == {
        key: min(n for n in SEQUENCE_LENGTHS if n >= size)
        for key, size in sequence_sizes.items()
    }
    assert sequence_sizes.total() > 0.99 * sum(capacities.values())


def test_edge_case_and_duplicate_rows_round_trip_in_any_order(unbroadcast):
    rng = Random(9)
    rows = (
        make_edge_case_rows()
        + numbered(generate_text(rng, size) for size in range(1, 140))
        + [(7, "a b c", None)] * 200
    )
    df = with_conflicting_columns(documents(unbroadcast, rows))
    options = {"pool_pieces": 100}
    placements_df = pack_documents(df, estimate_transformer_costs([16, 64]), **options)
    assert Counter(unpack_documents(df, placements_df)) == Counter(
        (row[0], tuple(split_words(row[1]))) for row in rows
    )
    reordered_df = pack_documents(
        documents(unbroadcast, rows[::-1]),
        estimate_transformer_costs([16, 64]),
        **options
    )
    assert collect_row_counts(placements_df) == collect_row_counts(reordered_df)


def test_packed_token_ids_decode_to_original_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "😀 <|endoftext|>\n", generate_text(Random(10), 100)]
    df = documents(spark, numbered(texts))
    tokens = token_ids(path)
    decode = tokenizers.Tokenizer.from_file(path).decode
    unpacked_docs = sorted(
        unpack_documents(df, pack_documents(df, {32: 1}, tokens=tokens), tokens)
    )
    assert [decode(ids) for _, ids in unpacked_docs] == [text or "" for text in texts]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
