"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Texts are first normalised by ``deobfuscation``. The score is a noisy-OR over *markers*, which are
deobfuscated words and their stems: a single marker can make a text toxic, however long and benign the rest
is. Markers and their weights are learnt from labels, so no language-specific word list is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    chunk_slices,
    distinct,
    lengths_to_offsets,
    make_text_udf,
)
from barhouse.llm.columns import text_or_empty
from barhouse.llm.deobfuscation import CharacterModel, SharedCharacterModel
from barhouse.sources.scratch import materialise

MAX_TRAINING_ROWS = 100_000
STEM_LENGTHS = range(3, 9)
# The assumed precision of a marker, and the log-likelihood ratio over chance (in nats) needed to select one.
MARKER_PRECISION = 0.9
MIN_LOG_LIKELIHOOD_RATIO = 4.0
L1_PENALTY = 3.0
# For a word absent from clean examples, a few toxic examples may be chance; with many, it alone flags a text.
CHANCE_EXAMPLES, TELLING_EXAMPLES = 5, 25
THRESHOLD = 0.5

_FIT_STEPS = 300


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Noisy-OR model: P(clean) = exp(-``base`` - summed ``strengths`` of the ``markers`` in a text's distinct words).

    A marker with a trailing space matches a whole word; any other matches a prefix of a longer word.
    """

    letters: CharacterModel
    markers: list[str]
    strengths: np.ndarray
    base: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Fit the language model on all documents (doc_id, text) and learn markers from labels (doc_id, toxic).

        At most ``max_training_rows`` labelled ids are used, sampled by hash. Label rows containing nulls are
        ignored, and an id with conflicting labels counts as toxic. Without toxic labels all scores are near 0.
        Every word and stem with enough evidence becomes a marker; the number of markers is not capped.
        """
        spark = documents.sparkSession
        char_model = CharacterModel.fit(documents)
        valid_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
        ).dropna()
        doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sample = materialise(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows), "labels"
        )
        examples = documents.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        num_toxic, num_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()

        candidates = _select_candidate_markers(
            _feature_counts(examples, char_model), num_toxic, num_clean
        )
        markers = candidates["feature"].to_pylist()
        marker_ids = examples.where("toxic").select(
            _marker_ids_column(spark, char_model, markers).alias("found")
        )
        patterns = (
            marker_ids.groupBy("found")
            .count()
            .orderBy(F.xxhash64("found"))
            .limit(max_training_rows)
            .toArrow()
        )
        *weights, bias = _fit_weights(
            patterns, np.append(candidates["clean"], num_clean)
        )
        return cls(
            char_model,
            markers,
            np.maximum(weights, _min_marker_weights(patterns, candidates)),
            float(bias),
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is toxic, using the full text and no other columns."""
        # Safe to broadcast: the language model has a fixed size, and markers come only from toxic training examples.
        shared_model = SharedCharacterModel(spark, self.letters)
        broadcast_params = spark.sparkContext.broadcast(
            (pa.array(self.markers, pa.string()), self.strengths, self.base)
        )

        def score(texts: pa.Array) -> pa.Array:
            markers, weights, bias = broadcast_params.value
            rows, marker_ids = _find_markers(markers, texts, shared_model.value)
            return pa.array(
                -np.expm1(-bias - np.bincount(rows, weights[marker_ids], len(texts)))
            )

        return make_text_udf(score, "double")(text_or_empty())


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, without a shuffle.

    Null and empty texts score the same as a text with no markers. Rows are scored independently, so
    duplicate rows and nulls in other columns are preserved, and empty input gives empty output.
    """
    return documents.withColumn("score", model.score(documents.sparkSession))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``."""
    return documents.where(model.score(documents.sparkSession) < threshold)


def _extract_features(
    texts: pa.Array, char_model: CharacterModel
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each deobfuscated word's row index and vocabulary id, and the vocabulary's features (null if absent).

    A word's features are the word plus a trailing space, and its stems (proper prefixes). The fragments of a
    rejoined word also count as words, so that an incorrect join cannot mask a toxic term.
    """
    rows, word_ids, words = char_model.restore(texts, with_fragments=True)
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None)
        for n in STEM_LENGTHS
    )
    return (
        rows,
        word_ids,
        pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *stems]),
    )


def _reshape_feature_ids(feature_ids: pa.Array) -> np.ndarray:
    """Reshape feature ids into a matrix with one column per vocabulary word, filling nulls with -1."""
    return feature_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)


def _distinct_pairs(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(rows << 32 | ids), 1 << 32)


def _find_markers(
    markers: pa.Array, texts: pa.Array, char_model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted row indices and marker ids, one pair for each distinct word in a text that matches the marker."""
    rows, word_ids, features = _extract_features(texts, char_model)
    markers_by_word = _reshape_feature_ids(pc.index_in(features, markers))
    hits = np.flatnonzero((markers_by_word >= 0).any(axis=0)[word_ids])
    rows, word_ids = _distinct_pairs(rows[hits], word_ids[hits])
    marker_ids = markers_by_word[:, word_ids]
    return np.divmod(
        np.sort(
            rows[np.nonzero(marker_ids >= 0)[1]] << 32 | marker_ids[marker_ids >= 0]
        ),
        1 << 32,
    )


def _count_batch_features(
    examples: pa.RecordBatch, char_model: CharacterModel
) -> pa.RecordBatch:
    rows, word_ids, features = _extract_features(examples["text"], char_model)
    rows, word_ids = _distinct_pairs(rows, word_ids)
    encoded = features.dictionary_encode()
    feature_ids = _reshape_feature_ids(encoded.indices).take(word_ids, axis=1)
    features = encoded.dictionary
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        (2 * feature_ids + is_toxic[rows])[feature_ids >= 0],
        minlength=2 * len(features),
    )
    return pa.record_batch(
        {"feature": features, "toxic": counts[1::2], "clean": counts[::2]}
    )


def _marker_ids_column(
    spark: SparkSession, char_model: CharacterModel, markers: list[str]
) -> Column:
    shared_model = SharedCharacterModel(spark, char_model)
    broadcast_markers = spark.sparkContext.broadcast(pa.array(markers, pa.string()))

    def find_marker_ids(texts: pa.Array) -> pa.Array:
        rows, marker_ids = _find_markers(
            broadcast_markers.value, texts, shared_model.value
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), marker_ids
        )

    return make_text_udf(find_marker_ids, "array<long>")(F.col("text"))


def _feature_counts(examples: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Count each ``feature`` in ``toxic`` and ``clean`` examples, once per distinct word in an example."""
    shared_model = SharedCharacterModel(examples.sparkSession, char_model)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield _count_batch_features(batch[chunk], shared_model.value)

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_features, "feature string, toxic long, clean long"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_candidate_markers(
    counts: DataFrame, num_toxic: int, num_clean: int
) -> pa.Table:
    """Select the features whose log-likelihood ratio (marker versus chance) meets the minimum."""
    base_rate = min((num_toxic + 1) / (num_toxic + num_clean + 2), 0.5)
    toxic_llr = log(MARKER_PRECISION / base_rate)
    clean_llr = log((1 - MARKER_PRECISION) / (1 - base_rate))
    log_likelihood_ratio = F.col("toxic") * toxic_llr + F.col("clean") * clean_llr
    return (
        counts.where(log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
        .toArrow()
        .sort_by("feature")
    )


def _fit_weights(patterns: pa.Table, clean_counts: np.ndarray) -> np.ndarray:
    """Fit marker weights by L1-regularised maximum likelihood. The last weight is the bias (``base``).

    ``patterns`` holds the marker combinations ``found`` in toxic examples, each with a ``count``. Clean
    examples enter the likelihood only through per-marker counts. The penalty shrinks the weight of words
    that merely co-occur with a true marker, such as the rare words in a heavily duplicated text.
    """
    marker_lists = patterns["found"].combine_chunks()
    pattern_counts = patterns["count"].to_numpy()
    pattern_ids = np.append(
        pc.list_parent_indices(marker_lists), np.arange(len(marker_lists))
    )
    marker_ids = np.append(
        marker_lists.flatten(), np.full(len(marker_lists), len(clean_counts) - 1)
    )
    weights = np.full(len(clean_counts), 0.01)
    for _ in range(_FIT_STEPS):
        weight_sums = np.bincount(
            pattern_ids, weights[marker_ids], len(marker_lists)
        ).clip(1e-9, 50)
        toxic_gradient = np.bincount(
            marker_ids,
            (pattern_counts / np.expm1(weight_sums))[pattern_ids],
            len(clean_counts),
        )
        weights *= (toxic_gradient / (clean_counts + L1_PENALTY)).clip(0.1, 10) ** 0.1
    return weights


def _min_marker_weights(patterns: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return each marker's minimum weight, since fitting gives no weight to a toxic word that never occurs alone."""
    marker_lists = patterns["found"].combine_chunks()
    _, marker_ids = _distinct_pairs(
        pc.list_parent_indices(marker_lists).to_numpy(),
        marker_lists.flatten().to_numpy(),
    )
    is_toxic_only_word = pc.and_(
        pc.ends_with(candidates["feature"], " "), pc.equal(candidates["clean"], 0)
    )
    excess_counts = np.maximum(
        np.bincount(marker_ids, minlength=len(candidates)) - CHANCE_EXAMPLES, 0
    )
    return is_toxic_only_word.to_numpy() * np.log1p(
        excess_counts / (TELLING_EXAMPLES - CHANCE_EXAMPLES)
    )
