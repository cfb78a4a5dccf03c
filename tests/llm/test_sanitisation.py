"""Tests that PII detection matches reference regexes and that associated terms are also redacted.

All addresses, numbers and names are synthetic.
"""

import re
from collections import Counter
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from barhouse.llm import queries
from barhouse.llm.sanitisation import (
    RedactionPolicy,
    entity_spans,
    sanitise,
    with_sanitised_text,
)
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

CARD_NUMBER = "4111 1111-1111 1111"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_pii_association_rows():
    """Return rows with two names that co-occur with one email address, common words and a duplicated text."""
    rng = Random(4)

    def generate_filler():
        return " ".join(
            rng.choices("market day rain walks north table green".split(), k=12)
        )

    email_texts = [
        f"{generate_filler()} Marlowe Quixby, QUIXBY@example.org" for _ in range(6)
    ]
    duplicate_texts = ["Zebulon is at 10.1.2.3"] * 5
    return numbered(
        [
            *email_texts,
            "ask quixby",
            *duplicate_texts,
            *(generate_filler() for _ in range(200)),
        ]
    )


def test_sample_matches_reference_patterns(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = expected_spans(text), rows_by_id.pop(doc_id)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
    assert not rows_by_id


def test_spans_match_reference_patterns_for_random_texts(spark):
    rng = Random(5)
    fragments = [
        *"..@@+-_ ()😀é",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "+44 20",
        "7946",
        CARD_NUMBER,
        "x@y.zz",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        f"{'0' * 30}1.2.3.4",
        f"{'9' * 30}.2.3.4",
        "x@y.zz " * 3000,
    ]
    result_rows = (
        documents(spark, numbered(texts))
        .select("text", entity_spans(F.col("text")))
        .collect()
    )
    for text, spans in result_rows:
        assert [(span.kind, span.start, span.end) for span in spans] == expected_spans(
            text
        ), text


def test_long_inputs_avoid_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 150_000,
        "+1" + "(" * 300_000,
    ]
    span_counts_df = documents(spark, numbered(texts)).select(
        "doc_id", F.size(entity_spans(F.col("text")))
    )
    assert collect_row_counts(span_counts_df) == Counter(
        [(0, 0), (1, 0), (2, 0), (3, 1), (4, 0)]
    )


def test_generalises_or_removes_associated_terms_in_documents_with_their_entity(
    unbroadcast,
):
    rows = make_pii_association_rows()
    sanitised_by_id = dict(
        collect_row_counts(
            sanitise(documents(unbroadcast, rows)), "doc_id", "sanitised"
        ).keys()
    )
    for doc_id, text, _ in rows:
        expected = text.replace(
            "Marlowe Quixby, QUIXBY@example.org", "mar… [REMOVED], [EMAIL]"
        )
        assert sanitised_by_id[doc_id] == expected.replace("10.1.2.3", "[IP]")


def test_associated_terms_can_be_redacted_in_all_documents(spark):
    sanitised_df = sanitise(
        documents(spark, make_pii_association_rows()), RedactionPolicy(everywhere=True)
    )
    assert sanitised_df.where("doc_id = 6").first().sanitised == "ask [REMOVED]"


def test_handles_edge_case_rows_and_overlapping_entities(spark):
    redactions = {
        f"😀 {CARD_NUMBER}.": "😀 [CARD].",
        "+1 10.20.30.40 1.2.3.4@x.yy": "[PHONE][EMAIL]",
        "a1.2.3.4@x.yy!": "[EMAIL]!",
    }
    rows = make_edge_case_rows() + numbered(redactions)
    df = with_conflicting_columns(documents(spark, rows))
    result_df = with_sanitised_text(df)
    assert result_df.columns == df.columns
    expected = Counter(
        (doc_id, redactions.get(text, text), "theirs") for doc_id, text, _ in rows
    )
    assert collect_row_counts(result_df, "doc_id", "text", "spans") == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
