"""Tests that quality metrics match reference implementations and host filtering accounts for sample size."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.llm import queries, statements
from barhouse.llm.quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_documents,
    url_host,
    with_quality_metrics,
)
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.host_quality(spark, sample_dir)
    assert collect_row_counts(result_df, *result_df.columns[:7]) == run_reference_sql(
        sample_dir, statements.TEXT_METRICS_SQL
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labelled_df = result_df.where("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(labelled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = Random(11)
    random_texts = [
        "".join(rng.choices("aab  \n\r\t\x0b\x1c\xa0#é😀", k=rng.randint(0, 60)))
        for _ in range(1500)
    ]
    rows = make_edge_case_rows() + numbered(random_texts)
    metrics_df = with_quality_metrics(with_conflicting_columns(documents(spark, rows)))
    assert collect_row_counts(metrics_df, "doc_id", *METRIC_COLUMNS[:5]) == Counter(
        (row[0], *expected_quality_metrics(row[1])) for row in rows
    )


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_rejects_host_only_with_enough_failures(request, session):
    good_text = generate_text(Random(12), 80)
    bad_text = "too short"
    host_counts = {
        "spam": (10, 40),
        "unlucky": (1, 2),
        "hot": (900, 100),
        None: (5, 45),
    }
    host_counts |= {f"usual{i}": (45, 3 + i % 5) for i in range(30)}
    rows = [
        (None, text, host)
        for host, counts in host_counts.items()
        for text in [good_text] * counts[0] + [bad_text] * counts[1]
    ]
    evaluated_df = evaluate_documents(
        documents(request.getfixturevalue(session), rows), F.col("source")
    )
    expected = {
        (host,): counts[0] for host, counts in host_counts.items() if host != "spam"
    }
    assert (
        evaluated_df.count() == len(rows)
        and collect_row_counts(evaluated_df.where("kept"), "host") == expected
    )


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 60, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "documents long, failures long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_extracts_normalised_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("HTTP://WWW.Example.org:80/a?b",), ("no url",), (None,)], "url string"
    )
    assert [row[0] for row in urls_df.select(url_host(F.col("url"))).collect()] == [
        "example.org",
        None,
        None,
    ]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[:1], make_edge_case_rows()], ids=len
)
def test_evaluates_every_edge_case_row(spark, rows):
    evaluated_df = evaluate_documents(
        with_conflicting_columns(documents(spark, rows)), F.col("source")
    )
    assert collect_row_counts(
        evaluated_df.where("kept IS NOT NULL"), "doc_id"
    ) == Counter((row[0],) for row in rows)
