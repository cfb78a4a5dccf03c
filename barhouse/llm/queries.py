"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import (
    extraction,
    jaccard,
    mixing,
    packing,
    quality,
    repeats,
    sanitisation,
    search,
    sharding,
    toxicity,
)
from barhouse.llm.columns import text_or_empty, word_count
from barhouse.llm.partenum import Similarity

FOLDS = 5
SHARDS = 16
QUERY_EVERY = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on all documents, excluding the held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = toxicity.with_toxicity_score(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of the entity spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *map(span.getField, fields))
            ),
            ",",
        )

    kinds = sanitisation.ENTITY_KINDS
    return sanitisation.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialise_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards and return each document's shard, slot, size and checksum."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        records,
        SHARDS,
        size=F.col("size"),
        group=F.col("text_hash"),
        identity=F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard.find_similarity_groups(
        read_table(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extraction.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source mix."""
    sampling_plan = mixing.with_copies(
        read_table(spark, data_dir, "documents")
    ).withColumn("size", word_count())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarise the result per document."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise(F.col("embedding")).alias("vector")
    )
    return search.find_top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's words into sequences of 512 to 8,192 tokens and return their positions."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    evaluated = quality.evaluate_documents(
        read_table(spark, data_dir, "documents"), host=F.col("source")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        *leading_cols, "base_failed", "kept", "failed", "host", "host_rate", "host_kept"
    )
