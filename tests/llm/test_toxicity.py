"""Tests for text deobfuscation and toxicity classification of held-out documents.

The toxic words and their obfuscated variants are synthetic.
"""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import deobfuscation, queries
from barhouse.llm.deobfuscation import CharacterModel, with_restored_text
from barhouse.llm.toxicity import (
    ToxicityModel,
    with_toxicity_score,
    drop_toxic_documents,
)
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

TOXIC_WORDS = ["zoglist", "fripposs", "wheezit"]
OBFUSCATED_WORDS = {
    "z0gl1$t": "zoglist",
    "Z O G L I S T!": "zoglist",
    "z.o.g.l.i.s.t,": "zoglist",
    "zoooogliiiissst": "zoglist",
    "z 0 g 1 ! 5 7": "zoglist",
    "zоglіst": "zoglist",
    "zog list": "zoglist",
    "20g1!57": "zoglist",
    "z*glist": "zoglist",
    "zog\N{ZERO WIDTH SPACE}list": "zoglist",
    "ｚｏｇｌｉｓｔ": "zoglist",
    "zogliist": "zoglist",
    "frippppossssss!!!": "fripposs",
    "wh33333z1t": "wheezit",
    "(wheezit)": "wheezit",
    "zoglist,wheezit 2024": "zoglist wheezit",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def tokenize_texts(char_model, texts):
    row_indices, token_ids, vocabulary = char_model.restore(
        pa.array(texts), with_fragments=True
    )
    return [
        vocabulary.take(token_ids[row_indices == n]).to_pylist()
        for n in range(len(texts))
    ]


@pytest.fixture
def priced(monkeypatch):
    """Record the number of n-grams scored by each call to ``CharacterModel.surprise``."""
    batch_sizes = []
    original_surprise = CharacterModel.surprise

    def surprise_spy(self, ngrams):
        batch_sizes.append(len(ngrams))
        return original_surprise(self, ngrams)

    monkeypatch.setattr(CharacterModel, "surprise", surprise_spy)
    return batch_sizes


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    texts = [
        f"{generate_text(rng, 30)} {TOXIC_WORDS[n % 3] * (n % 8 == 0)} {generate_text(rng, 30)}"
        for n in range(800)
    ]
    texts += [f"quaint {texts[0]}"] * 40
    label_rows = [(n, int(n % 8 == 0 or n >= 800)) for n in range(len(texts))]
    return ToxicityModel.fit(
        documents(spark, numbered(texts)),
        labels(spark, [*label_rows, (None, 1), (1, None), (0, 0)]),
    )


def test_restores_obfuscated_words(spark, model):
    restored_df = with_restored_text(
        documents(spark, numbered(OBFUSCATED_WORDS)), model.letters
    )
    assert (
        dict(collect_row_counts(restored_df, "text", "restored").keys())
        == OBFUSCATED_WORDS
    )


def test_detects_single_obfuscated_toxic_word_at_end_of_long_text(spark, model):
    rng = Random(7)
    toxic_texts = [
        f"{generate_text(rng, 5000)} {obfuscated}"
        for obfuscated, original in OBFUSCATED_WORDS.items()
        if original in TOXIC_WORDS
    ]
    clean_texts = [generate_text(rng, 5000), "quaint", "call 555-0100 or b4ko"]
    filtered_df = drop_toxic_documents(
        documents(spark, numbered(toxic_texts + clean_texts)), model
    )
    assert {row.text for row in filtered_df.collect()} == set(clean_texts)


def test_merges_split_words_that_recur_in_corpus(spark):
    rng = Random(8)
    # Split variants of a synthetic toxic word.
    split_words = ["zog list", "zo gl ist", "z0g l1$t", "20g list", "zog 1157"]
    clean_texts = [generate_text(rng, 60) for _ in range(700)]
    toxic_texts = [
        f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}"
        for word in ["zoglist"] * 60 + split_words * 4
    ]
    texts = clean_texts + toxic_texts + [toxic_texts[60]] * 40
    labels_df = labels(
        spark, [(n, int(n >= len(clean_texts))) for n in range(len(texts))]
    )
    fitted_model = ToxicityModel.fit(documents(spark, numbered(texts)), labels_df)
    held_out_df = documents(
        spark,
        numbered(
            f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"
            for word in split_words
        ),
    )
    for row in with_restored_text(held_out_df, fitted_model.letters).collect():
        assert "zoglist" in row.restored.split(), row.text
    assert drop_toxic_documents(held_out_df, fitted_model).isEmpty()


def test_segmented_decoding_matches_full_text_decoding(model, monkeypatch):
    def get_full_text_segments(char_kinds, char_codes, is_certain):
        ends = np.flatnonzero(char_codes == ord("\n"))
        lengths = np.diff(ends, prepend=-1)
        return (
            ends + 1 - lengths,
            lengths,
            np.zeros(len(ends), np.int64),
            np.arange(len(ends)),
        )

    def restore_tokens():
        row_indices, token_ids, vocabulary = model.letters.restore(texts)
        return list(zip(row_indices, vocabulary.take(token_ids).to_pylist()))

    rng = Random(9)
    fragments = [
        *OBFUSCATED_WORDS,
        *generate_text(rng, 30).split(),
        "a",
        "-",
        "42",
        "frip poss",
    ]
    texts = pa.array(
        [" ".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    )
    segmented_tokens = restore_tokens()
    monkeypatch.setattr(deobfuscation, "_stretches", get_full_text_segments)
    assert segmented_tokens == restore_tokens()


def test_ngram_scores_are_cached_across_batches(model, priced):
    char_model = CharacterModel(model.letters.counts)
    texts = [generate_text(Random(11), 2000)]
    tokens = tokenize_texts(char_model, texts)
    first_batch_count = sum(priced)
    assert tokenize_texts(char_model, texts) == tokens
    assert sum(priced) - first_batch_count < first_batch_count / 20


def test_long_numeric_text_is_scored_in_batches(model, priced):
    rng = Random(12)
    numeric_text = " ".join(str(rng.randrange(10**6)) for _ in range(300))
    (tokens,) = tokenize_texts(
        CharacterModel(model.letters.counts), [f"{numeric_text} bako z0gl1$t"]
    )
    assert "zoglist" in tokens
    assert len(priced) < 20


@pytest.mark.parametrize("nodes", [50, 100_000])
def test_vectorized_decoding_matches_sequential_decoding(model, monkeypatch, nodes):
    rng = Random(13)
    fragments = [
        *OBFUSCATED_WORDS,
        *generate_text(rng, 30).split(),
        "a",
        "- - -",
        "1611",
        "$@!|+$@",
        "ba " * 30,
        "ko ba " * 9,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(30)]
    monkeypatch.setattr(deobfuscation, "_LONGEST_STRETCHES", 0)
    vectorized_tokens = tokenize_texts(model.letters, texts)
    monkeypatch.setattr(deobfuscation, "_LONGEST_STRETCHES", 100_000)
    monkeypatch.setattr(deobfuscation, "_LATTICE_NODES", nodes)
    assert tokenize_texts(model.letters, texts) == vectorized_tokens
    assert [
        tokenize_texts(model.letters, [text])[0] for text in texts
    ] == vectorized_tokens


def test_fragment_merged_with_adjacent_token_is_still_scored(spark, model):
    fragment_model = ToxicityModel(model.letters, ["list "], np.array([5.0]), 0.0)
    filtered_df = drop_toxic_documents(
        documents(spark, numbered(["", "bako zog list", "bako zoglist"])).coalesce(1),
        fragment_model,
    )
    assert {row.text for row in filtered_df.collect()} == {"", "bako zoglist"}


def test_learns_rare_toxic_word_despite_long_duplicated_text(spark):
    rng = Random(10)
    # Random gibberish stands in for a long toxic document.
    long_toxic_text = " ".join(
        "".join(rng.choices("cfjpqwxy", k=9)) for _ in range(8000)
    )
    clean_texts = [generate_text(rng, 30) for _ in range(600)]
    texts = (
        clean_texts
        + [f"{generate_text(rng, 30)} zoglist" for _ in range(8)]
        + [long_toxic_text] * 20
    )
    labels_df = labels(
        spark, [(n, int(n >= len(clean_texts))) for n in range(len(texts))]
    )
    fitted_model = ToxicityModel.fit(documents(spark, numbered(texts)), labels_df)
    filtered_df = drop_toxic_documents(
        documents(spark, numbered([clean_texts[0], f"{clean_texts[0]} zoglist"])),
        fitted_model,
    )
    assert [row.text for row in filtered_df.collect()] == [clean_texts[0]]
    assert len(fitted_model.markers) > 20_000


def test_scores_all_edge_case_rows(spark, model):
    input_df = with_conflicting_columns(
        documents(
            spark,
            make_edge_case_rows() + numbered(["a1" * 20_000, "a " * 20_000, "..."]),
        )
    )
    scored_df = with_toxicity_score(input_df, model)
    assert scored_df.columns == input_df.columns
    assert collect_row_counts(
        scored_df.where("score >= 0 AND score < 0.1"), "doc_id"
    ) == collect_row_counts(input_df, "doc_id")


def test_model_fitted_on_empty_input_drops_no_documents(spark):
    empty_df = documents(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, labels(spark, []))
    assert with_toxicity_score(empty_df, untrained_model).isEmpty()
    assert (
        drop_toxic_documents(
            documents(spark, numbered([None, "", "zoglist"])), untrained_model
        ).count()
        == 3
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    confusion_matrix = collect_row_counts(
        scores_df.join(queries.read_table(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )
    assert (
        confusion_matrix[1, 1] + confusion_matrix[0, 0]
        >= 0.95 * confusion_matrix.total()
    )
