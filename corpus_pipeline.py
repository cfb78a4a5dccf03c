"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Every result is
written as Parquet to the shared checkpoint folder and read back, so losing an executor reruns tasks from
at most one stage. All stages except the last preserve their input columns. See the operators' docstrings
for how null, empty and very long texts, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import jaccard, mixing, packing, sanitisation, toxicity
from barhouse.llm.partenum import Similarity
from barhouse.llm.queries import read_table, toxicity_model
from barhouse.sources.scratch import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the documents and labels in ``sf_dir``."""
    return toxicity.drop_toxic_documents(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (80% Jaccard similarity on 5-word shingles)."""
    return jaccard.without_near_duplicates(docs, Similarity(words=5, percent=80))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise each document's text and recompute ``n_chars`` if that column is present."""
    sanitised = sanitisation.with_sanitised_text(docs)
    if "n_chars" not in docs.columns:
        return sanitised
    return sanitised.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default data mixture."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning the position of each chunk of each document copy."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
