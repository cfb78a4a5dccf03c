"""Tests that each pipeline stage transforms the output of the previous stage.

The insult and the email address are synthetic.
"""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barhouse.sources.scratch import materialise
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture
def write_inputs(spark, tmp_path):
    def write(rows, labels):
        df = with_conflicting_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_transforms_input_and_handles_edge_case_rows(spark, write_inputs):
    rng = Random(13)
    texts = [
        f"{generate_text(rng, 80)} {'zoglist' * (i % 10 == 0)}" for i in range(200)
    ]
    texts += [
        f"{texts[1]} z0gl1st",
        f"{texts[2]} again",
        texts[3],
        f"{generate_text(rng, 80)} to ann@example.org",
    ]
    data_dir = write_inputs(
        numbered(texts) + make_edge_case_rows(),
        [(i, int(i % 10 == 0)) for i in range(200)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir), stage_name)
        outputs[stage_name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return {row.doc_id for row in outputs[stage_name]} & set(range(len(texts)))

    assert get_doc_ids("toxicity") == {i for i in range(len(texts)) if i % 10}
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == get_doc_ids("toxicity") - {201, 202}
    )
    (redacted_row,) = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert redacted_row.text == texts[203].replace(
        "ann@example.org", "[EMAIL]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        set(outputs["mixing"]) <= set(outputs["personal_data"])
        and max(Counter(outputs["mixing"]).values()) == 2
    )
    word_counts = Counter(
        row.doc_id for row in outputs["mixing"] for _ in split_words(row.text)
    )
    assert (
        Counter(
            chunk.doc_id for chunk in outputs["packing"] for _ in range(chunk.n_tokens)
        )
        == word_counts
    )


def test_empty_corpus_returns_no_sequences(spark, write_inputs):
    assert corpus_pipeline.run(spark, write_inputs([], [])).isEmpty()
