"""Helpers for building small test corpora. All words, names, addresses and insults are synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ko ri su ne ta mi lo ve da an or el ish und gré".split()
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """key _key value weight size shard slot position row _range _copy _plan target copies score spans
    sanitised _found _swaps term _keeper _lookup_key node cluster document n_words _counts host kept count""".split()


def word(rng: Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(word(rng) for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with randomly chosen words deleted or replaced by one or two random words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [
            word(rng) for _ in range(rng.randint(len(words) == 1, 2))
        ]
    return " ".join(words)


def numbered(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, f"source{doc_id % 3}")
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicates and one ID with two texts."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 70)
    return [
        (-1, None, "source0"),
        (-2, "", "source1"),
        (-3, " \t\r\n\x0b\x0c \n ", None),
        (-4, "Word", None),
        (-5, "wORD", "Source0"),
        (-6, "𝔘ñí 😀 cödé x\x00y\n\n語 語 語\n語 語 語\nÉ é", "😀"),
        (-7, generate_text(rng, 30_000), "source2"),
        (-8, "x" * 50_000, "source2"),
        (-9, "again " * 5000, ""),
        *[(-10, duplicate_text, "source1")] * 3,
        (-11, generate_text(rng, 55), "source0"),
        (-11, generate_text(rng, 65), "source0"),
        (None, null_id_text, "source0"),
        (None, None, None),
        (2**63 - 2, null_id_text, "source2"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text, source) rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of rows for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(sample_dir: str, sql: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        return Counter(connection.execute(sql).fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
