"""Redact PII and the terms that could re-identify it, using only DataFrame functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking one is
not enough if a nearby name occurs almost exclusively with that entity. Following Sánchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), the fraction of an entity's
information that a term discloses is their pointwise mutual information divided by the entity's information
content, both estimated from the corpus. A term that reaches the disclosure threshold is generalised to a
prefix, or removed if the prefix could also reach the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.columns import unique_column_name, text_key, text_or_empty
from barhouse.llm.frames import with_lookup
from barhouse.llm.spans import find_all, let, replace
from barhouse.operators.joins import salted_join
from barhouse.sources.scratch import materialise

# PII entity patterns. Lookbehinds and possessive quantifiers keep matching linear in the text length.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
ENTITY_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds and scope for redacting terms that reveal an entity.

    A term is revealing if it discloses at least ``max_disclosure`` of the entity's information and the two
    co-occur in at least ``min_texts`` distinct texts, too often to be explained by chance. By default it
    is replaced only in documents that mention the entity, so documents without PII are unchanged. Set
    ``everywhere`` to replace it in all documents.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    stem_letters: int = 3
    everywhere: bool = False


def entity_spans(text: Column) -> Column:
    """Return a text's PII spans (start, end, kind and normalised ``value``), ordered by kind and then start."""

    def find_entities(
        kind: str,
        input_text: Column,
        pattern: str,
        is_valid: Callable,
        normalise: Callable,
    ) -> Column:
        valid_matches = F.filter(
            find_all(input_text, pattern), lambda span: is_valid(span["match"])
        )
        return F.transform(
            valid_matches,
            lambda span: _span(
                span, F.lit(kind), normalise(span["match"]).alias("value")
            ),
        )

    def find_numeric_entities(input_text: Column) -> Column:
        return F.concat(
            find_entities("ip", input_text, IP_PATTERN, _is_ip_address, F.lower),
            find_entities(
                "card",
                input_text,
                CARD_PATTERN,
                lambda match: let(_digits(match), _is_card_number),
                _digits,
            ),
            find_entities(
                "phone",
                input_text,
                PHONE_PATTERN,
                lambda match: F.length(_digits(match)).between(8, 15),
                _digits,
            ),
        )

    def prefilter_text(condition: Column) -> Column:
        return F.when(condition, text).otherwise("")

    emails = find_entities(
        "email", prefilter_text(text.contains("@")), EMAIL_PATTERN, F.isnotnull, F.lower
    )
    return F.concat(
        emails, let(prefilter_text(text.rlike("[0-9]")), find_numeric_entities)
    )


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the ``spans`` to redact in the full text, and the ``sanitised`` text, to (doc_id, text) rows.

    Each span has a start, end, kind and replacement. Entity spans come first, ordered by kind and then
    start, and may overlap if their kinds differ. Term spans follow and never overlap an entity. A null
    text has no spans and stays null. Duplicate rows are all returned, but duplicate texts do not count as
    evidence that a term is revealing. Ids may be null, and empty input returns no rows.
    """
    spans_col = unique_column_name(documents, "found")
    spans_df = _with_spans(documents, policy, spans_col)
    return spans_df.withColumns(
        {"spans": F.col(spans_col), "sanitised": _sanitised_text(spans_col)}
    ).drop(spans_col)


def with_sanitised_text(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace ``text`` with the sanitised text, preserving all rows and other columns."""
    spans_col = unique_column_name(documents, "found")
    return (
        _with_spans(documents, policy, spans_col)
        .withColumn("text", _sanitised_text(spans_col))
        .drop(spans_col)
    )


def _with_spans(
    documents: DataFrame, policy: RedactionPolicy, output_col: str
) -> DataFrame:
    replacements_col = unique_column_name(documents, "swaps")
    joined = with_lookup(
        documents,
        text_key(),
        _build_replacement_lookup(documents, policy),
        replacements_col,
        F.col("doc_id"),
    )
    spans = let(
        entity_spans(text_or_empty()),
        lambda entities: _all_spans(entities, F.col(replacements_col)),
    )
    return joined.withColumn(output_col, spans).drop(replacements_col)


def _sanitised_text(spans_col: str) -> Column:
    return replace(
        F.col("text").cast("string"),
        F.col(spans_col),
        lambda span, _: span["replacement"],
    )


def _build_replacement_lookup(
    documents: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Build a lookup table with a term-to-replacement map for each text that contains revealing terms."""
    total_rows = max(documents.count(), 1)
    exploded_terms = F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TERM_PATTERN), 0)
        )
    )
    counts = (
        documents.select(exploded_terms.alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_rows"))
    )
    term_counts = materialise(counts, "term-counts")
    cooccurrences = _find_cooccurrences(
        documents, exploded_terms, term_counts, total_rows, policy
    )

    evidence = F.col("texts") * _pointwise_mutual_information(
        F.col("joint_rows"), F.col("term_rows"), total_rows
    )
    revealing_terms = (
        cooccurrences.groupBy("entity", "entity_rows", "term", "term_rows")
        .agg(F.sum("copies").alias("joint_rows"), F.count("*").alias("texts"))
        .where((F.col("texts") >= policy.min_texts) & (evidence >= log(total_rows)))
        .where(
            _disclosure_ratio(F.col("joint_rows"), F.col("term_rows"), total_rows)
            >= policy.max_disclosure
        )
    )
    revealing_terms = materialise(
        _with_stem_safety(revealing_terms, term_counts, total_rows, policy),
        "revealing-terms",
    )
    if policy.everywhere:
        occurrences = documents.select(text_key().alias("key"), "text").select(
            "key", exploded_terms.alias("term")
        )
        global_terms = revealing_terms.groupBy("term", "stem").agg(
            F.min("safe").alias("safe")
        )
        joined = salted_join(occurrences, global_terms, ["term"], ["key"])
        terms_to_redact = joined.groupBy(*joined.columns).agg(
            F.count("*").alias("copies")
        )
    else:
        joined = salted_join(
            cooccurrences, revealing_terms, ["entity", "term"], ["key"]
        )
        terms_to_redact = joined.groupBy("key", "copies", "term", "stem").agg(
            F.min("safe").alias("safe")
        )
    replacement = F.when(F.col("safe"), F.concat("stem", F.lit("…"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    replacements = F.map_from_entries(F.collect_list(F.struct("term", replacement)))
    return terms_to_redact.groupBy("key", F.col("copies").alias("weight")).agg(
        replacements.alias("value")
    )


def _find_recurring_entities(documents: DataFrame, min_texts: int) -> DataFrame:
    """Return (key, copies, entity, entity_rows) per text and entity, for entities in ``min_texts`` or more distinct texts.

    Entities that occur in exactly the same texts, such as those in a copied mailing list, are treated as one.
    """
    entity_hashes = F.transform(
        entity_spans(text_or_empty()),
        lambda span: F.xxhash64(span["kind"], span["value"]),
    )
    keyed = documents.select(text_key().alias("key"), "text")
    exploded = keyed.select(
        "key", F.explode(F.array_distinct(entity_hashes)).alias("name")
    )
    mentions = materialise(
        exploded.groupBy("key", "name").agg(F.count("*").alias("copies")), "mentions"
    )
    entity_stats = mentions.groupBy("name").agg(
        F.bit_xor(F.xxhash64("key")).alias("entity"),
        F.sum("copies").alias("entity_rows"),
        F.count("*").alias("texts"),
    )
    joined = salted_join(
        mentions, entity_stats.where(F.col("texts") >= min_texts), ["name"], ["key"]
    )
    return materialise(
        joined.select("key", "copies", "entity", "entity_rows").distinct(), "entities"
    )


def _find_cooccurrences(
    documents: DataFrame,
    exploded_terms: Column,
    term_counts: DataFrame,
    total_rows: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return one row per text, recurring entity and co-occurring term rare enough to reveal that entity."""
    entities = _find_recurring_entities(documents, policy.min_texts)
    # A term in more rows than this cannot reach the disclosure threshold, even if it co-occurs with every mention.
    max_term_rows = (
        F.col("entity_rows")
        * F.pow(total_rows / F.col("entity_rows"), 1 - policy.max_disclosure)
        + 1
    )
    limit_lookup = entities.groupBy("key", F.col("copies").alias("weight")).agg(
        F.max(max_term_rows).alias("value")
    )
    keyed = documents.select(text_key().alias("key"), "doc_id", "text")
    entity_docs = with_lookup(
        keyed, F.col("key"), limit_lookup, "reach", F.col("doc_id")
    ).where(F.isnotnull("reach"))
    texts = materialise(entity_docs.drop("doc_id").distinct(), "concerned-texts")
    occurrences = texts.select("key", "reach", exploded_terms.alias("term"))
    count_lookup = term_counts.select(
        F.col("term").alias("key"),
        *(F.col("term_rows").alias(n) for n in ("weight", "value"))
    )
    with_counts = with_lookup(
        occurrences,
        F.col("term"),
        count_lookup,
        "term_rows",
        F.col("key"),
        may_broadcast=False,
    )
    rare_terms = with_counts.where(F.col("term_rows") <= F.col("reach")).drop("reach")
    return materialise(
        rare_terms.join(entities, "key").where(F.col("term_rows") <= max_term_rows),
        "meetings",
    )


def _with_stem_safety(
    revealing_terms: DataFrame,
    term_counts: DataFrame,
    total_rows: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each revealing term's ``stem`` and whether it is guaranteed to be ``safe`` for the entity.

    A stem occurs in at least as many rows as its most frequent term, and co-occurs with the entity in at
    most ``entity_rows`` rows, which gives an upper bound on its disclosure.
    """
    stem = F.left("term", F.lit(policy.stem_letters))
    stems = term_counts.groupBy(stem.alias("stem")).agg(
        F.max("term_rows").alias("stem_rows")
    )
    disclosure_bound = _disclosure_ratio(
        F.least("entity_rows", "stem_rows"), F.col("stem_rows"), total_rows
    )
    is_safe = (disclosure_bound < policy.max_disclosure) & (
        F.col("stem") != F.col("term")
    )
    joined = salted_join(
        revealing_terms.withColumn("stem", stem), stems, ["stem"], ["term"]
    )
    return joined.select("entity", "term", "stem", is_safe.alias("safe"))


def _pointwise_mutual_information(
    joint_rows: Column, term_rows: Column, total_rows: int
) -> Column:
    return F.log(joint_rows / term_rows * (total_rows / F.col("entity_rows")))


def _disclosure_ratio(joint_rows: Column, term_rows: Column, total_rows: int) -> Column:
    """Divide PMI by the entity's information content. Null for an entity in every row, which carries no information."""
    return F.try_divide(
        _pointwise_mutual_information(joint_rows, term_rows, total_rows),
        F.log(total_rows / F.col("entity_rows")),
    )


def _all_spans(entities: Column, replacements: Column) -> Column:
    def to_entity_span(span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return _span(span, span["kind"], label.alias("replacement"))

    def to_term_span(span: Column) -> Column:
        return _span(
            span,
            F.lit(TERM_KIND),
            replacements[F.lower(span["match"])].alias("replacement"),
        )

    def find_revealing_terms(text: Column) -> Column:
        return F.filter(
            F.transform(find_all(text, TERM_PATTERN), to_term_span),
            lambda span: F.isnotnull(span["replacement"]),
        )

    masked_text = replace(
        text_or_empty(), entities, lambda _, width: F.repeat(F.lit(" "), width)
    )
    term_spans = F.when(
        replacements.isNotNull(), let(masked_text, find_revealing_terms)
    ).otherwise(F.array())
    return F.concat(F.transform(entities, to_entity_span), term_spans)


def _span(bounds: Column, kind: Column, extra_field: Column) -> Column:
    return F.struct(
        bounds["start"].alias("start"),
        bounds["end"].alias("end"),
        kind.alias("kind"),
        extra_field,
    )


def _digits(match: Column) -> Column:
    return F.translate(match, " ().+-", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(digits: Column) -> Column:
    def add_digit(acc: Column, position_from_right: Column) -> Column:
        digit = F.substring(digits, -position_from_right, 1).cast("int")
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return acc + F.when(position_from_right % 2 == 0, doubled).otherwise(digit)

    luhn_sum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(16, 19), luhn_sum % 10 == 0).otherwise(False)
