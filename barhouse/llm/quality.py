"""Document-level quality rules and host-level quality filtering.

A host that mostly serves low-quality pages is also likely to serve some that the rules miss. Failures are
therefore counted per host, and each host's failure rate is shrunk towards a beta prior fitted to all
hosts, so that two bad pages do not get a host rejected but two thousand do. The host results are then
joined back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import TokenisedTexts, distinct, runs, make_text_udf
from barhouse.llm.columns import unique_column_name, text_or_empty
from barhouse.llm.frames import with_lookup
from barhouse.sources.scratch import materialise

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Bounds on the prior's weight, in documents. The lower bound is the weight of a uniform prior.
PRIOR_WEIGHTS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document or rejecting a host.

    The first two are the base rules. Percentages are relative to the document's word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 30
    max_capital_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document's metrics show it is too short or too repetitive."""
        return (F.col("n_words") < self.min_words) | _exceeds_word_percent(
            "n_repeat_words", self.max_repeat_percent
        )

    def failed(self) -> Column:
        """Return whether a document's metrics violate any rule."""
        too_many_symbols = _exceeds_word_percent("n_symbols", self.max_symbol_percent)
        return (
            self.base_failed()
            | too_many_symbols
            | _exceeds_word_percent("n_capital_words", self.max_capital_percent)
        )


def url_host(url: Column) -> Column:
    """Return the lower-case host of a URL without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``. All are 0 for a null or empty text.

    The metrics count words, code points in words, symbols, non-blank lines that duplicate an earlier line,
    words covered by a trigram that occurs at least twice, and upper-case words.
    """
    metrics_udf = make_text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    metrics_col = unique_column_name(documents, "counts")
    metrics_df = documents.withColumn(metrics_col, metrics_udf(text_or_empty()))
    return metrics_df.withColumns(
        {name: F.col(metrics_col)[name] for name in METRIC_COLUMNS}
    ).drop(metrics_col)


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (host, failed) rows by host into documents, failures, smoothed ``host_rate`` and ``host_kept``."""
    counts = rule_results.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    )
    host_counts = materialise(counts, "hosts")
    has_host = F.col("host").isNotNull()
    alpha, beta = fit_beta_prior(host_counts.where(has_host))
    rate = F.when(
        has_host, (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    )
    return host_counts.withColumns(
        {
            "host_rate": rate,
            "host_kept": ~has_host | (rate <= rules.max_host_failure_rate),
        }
    )


def evaluate_documents(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each (doc_id, text) row against the document and host quality rules.

    Returns doc_id, host, the metric columns, base_failed, failed, host_rate, host_kept and kept.

    A document is kept if it passes every rule and its host is not rejected. If its host is null, only the
    document rules apply. Null and empty texts fail. Duplicate rows are each counted and returned, ids may
    be null, and empty input returns no rows. Texts are read once and never shuffled.
    """
    metrics_df = with_quality_metrics(
        documents.select("doc_id", host.alias("host"), "text")
    ).drop("text")
    flags = {"base_failed": rules.base_failed(), "failed": rules.failed()}
    rule_results = materialise(metrics_df, "measures").withColumns(flags)
    host_lookup = evaluate_hosts(rule_results, rules).select(
        F.col("host").alias("key"),
        F.col("documents").alias("weight"),
        F.struct("host_rate", "host_kept").alias("value"),
    )
    joined = with_lookup(
        rule_results,
        F.col("host"),
        host_lookup,
        "verdict",
        F.xxhash64("doc_id", *METRIC_COLUMNS),
    )
    evaluated = joined.select(*rule_results.columns, "verdict.*")
    return evaluated.withColumn("kept", ~F.col("failed") & F.col("host_kept"))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Only variance in excess of sampling noise is attributed to differences between hosts. If it cannot be
    estimated, as with a single host, the prior gets the minimum weight.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    moments = host_counts.agg(
        F.count("*"),
        *map(F.sum, (size, failures, size * size, failures * failures / size)),
    )
    host_count, total_docs, total_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        moments.first()
    )
    mean = total_failures / total_docs if host_count else 0.5
    weight, max_weight = PRIOR_WEIGHTS
    if 1 < host_count < total_docs and 0 < mean < 1:
        overdispersion = (weighted_sum_sq_rates - total_docs * mean**2) / (
            mean * (1 - mean)
        ) - (host_count - 1)
        correlation = overdispersion / (
            total_docs - sum_sq_sizes / total_docs - (host_count - 1)
        )
        weight = max(weight, 1 / max(correlation, 1 / max_weight) - 1)
    return mean * weight, (1 - mean) * weight


def _exceeds_word_percent(metric_col: str, percent: int) -> Column:
    return 100 * F.col(metric_col) > percent * F.col("n_words")


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = TokenisedTexts.of(texts)
    lines = TokenisedTexts.of_lists(pc.split_pattern(texts, "\n"))

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        word_values = vocabulary_values.to_numpy(zero_copy_only=False)[words.code]
        return np.bincount(words.row, word_values, len(texts)).astype(np.int64)

    metrics = (
        count_per_text(words.row),
        sum_per_text(pc.utf8_length(words.vocabulary)),
        sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)),
        count_per_text(lines.row)
        - count_per_text(distinct(lines.row << 32 | lines.code) >> 32),
        count_per_text(words.row[_in_repeated_window(words)]),
        sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    )
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def _in_repeated_window(words: TokenisedTexts) -> np.ndarray:
    """Return a mask of the words in windows that repeat within their text. Windows are compared exactly."""
    starts = np.flatnonzero(
        words.row[: 1 - WINDOW_WORDS] == words.row[WINDOW_WORDS - 1 :]
    )
    group_ids = words.row[starts]
    # Split the groups of matching windows by one more word per step, dropping singleton groups.
    for offset in range(WINDOW_WORDS):
        group_keys = group_ids << 32 | words.code[starts + offset]
        order = np.argsort(group_keys)
        run_starts, run_lengths = runs(group_keys[order])
        is_repeated = np.repeat(run_lengths > 1, run_lengths)
        starts = starts[order][is_repeated]
        group_ids = np.repeat(run_starts, run_lengths)[is_repeated]
    covered = np.zeros(len(words.row), bool)
    covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return covered
