"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing.

Documents are split only if they exceed the maximum length. Pieces are hash-partitioned into pools of
bounded size. Within each pool, they are assigned longest first to the open sequence, of any length, with
the least free space that fits them. If none fits, a new sequence is opened at the length with the lowest
cost per token. Finally, each sequence is shrunk to the cheapest length that fits its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import chunk_slices
from barhouse.llm.columns import text_or_empty, words
from barhouse.llm.frames import with_copy_number
from barhouse.operators.joins import salted_join
from barhouse.session import group_round_robin

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_PIECES = 20_000

_PIECE_SCHEMA = "doc_id long, text_hash long, copy long, start long, n_tokens long"
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long, capacity long"


def estimate_transformer_costs(
    lengths: Iterable[int], overhead: int = 128, crossover_length: int = 32_768
) -> dict[int, float]:
    """Estimate the cost of a sequence of each length, in tokens.

    The cost includes a fixed ``overhead`` and a quadratic attention term, which equals the linear term
    at ``crossover_length``.
    """
    return {
        length: overhead + length + length**2 / crossover_length for length in lengths
    }


def token_ids(tokenizer_file: str) -> Column:
    """Encode the ``text`` column as token ids using a Hugging Face ``tokenizers`` file."""
    from tokenizers import Tokenizer

    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        for texts in batches:
            for part in chunk_slices(texts):
                encodings = tokenizer.encode_batch(
                    texts[part].to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )

    return F.arrow_udf(encode, "array<int>")(text_or_empty())


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    tokens: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Split (doc_id, text) documents into pieces and assign each piece to a sequence.

    ``costs`` maps each allowed length to its cost. ``tokens`` is an array column, such as ``token_ids``,
    and defaults to the document's words. Each output row describes the ``n_tokens`` tokens from ``start``
    in the document (doc_id, text_hash, copy), placed at ``offset`` in ``sequence_id`` of length ``capacity``.

    Duplicate rows are all packed and are distinguished by ``copy``. Null ids are treated like any other id.
    A document with no tokens, such as a null text, yields one row with a null sequence. Empty input
    returns no rows. The result does not depend on the order or partitioning of the input.
    """
    costs = dict(
        estimate_transformer_costs(SEQUENCE_LENGTHS) if costs is None else costs
    )
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one permitted length, and all must be positive"
        )
    max_length = max(costs)
    token_count = F.coalesce(
        F.array_size(words() if tokens is None else tokens), F.lit(0)
    )
    doc_lengths = documents.select(
        *_document_key_columns(), token_count.cast("long").alias("length")
    )
    numbered = with_copy_number(doc_lengths, F.struct("doc_id", "text_hash"), "copy")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = numbered.withColumn("start", F.explode(starts))
    pieces = pieces.withColumn(
        "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(max_length))
    )
    non_empty = pieces.where("n_tokens > 0").drop("length")
    num_pools = max(ceil(non_empty.count() / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        ordered = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        sequence_ids, offsets, capacities = pack_best_fit(
            ordered["n_tokens"].to_pylist(), costs
        )
        placement_cols = {
            "sequence_id": sequence_ids * num_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }
        piece_cols = {
            name: ordered[name]
            for name in ordered.column_names
            if name not in ("draw", "pool")
        }
        return pa.table({**piece_cols, **placement_cols, "capacity": capacities})

    hashed = non_empty.withColumn(
        "draw", F.xxhash64("doc_id", "text_hash", "copy", "start")
    )
    pooled = group_round_robin(
        hashed.withColumn("pool", F.pmod("draw", F.lit(num_pools))), "pool"
    )
    placements = pooled.applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    return placements.unionByName(
        pieces.where("length = 0").drop("length"), allowMissingColumns=True
    )


def fill_sequences(
    documents: DataFrame, placements: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build sequences from ``pack_documents`` output: sequence_id, capacity, doc_ids, offsets and unpadded tokens."""
    doc_tokens = documents.select(
        F.struct(*_document_key_columns()).alias("document"),
        (words() if tokens is None else tokens).alias("tokens"),
    )
    pieces = placements.where("n_tokens > 0").withColumn(
        "document", F.struct("doc_id", "text_hash")
    )
    spans = pieces.groupBy("document").agg(
        F.collect_set(F.struct("start", "n_tokens")).alias("cuts")
    )
    doc_spans = (
        doc_tokens.dropDuplicates(["document"])
        .join(spans, "document")
        .select("*", F.inline("cuts"))
    )
    token_slice = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    piece_tokens = doc_spans.select("document", "start", token_slice.alias("tokens"))
    joined = salted_join(
        pieces, piece_tokens, ["document", "start"], ["copy"], may_broadcast=False
    )
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.flatten("pieces.tokens").alias("tokens"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in input order by best fit, returning each piece's sequence id, offset and sequence capacity."""
    remaining_tokens = sum(sizes)
    used_tokens: list[int] = []
    free_sizes: list[int] = []
    sequences_by_free_size: dict[int, list[int]] = defaultdict(list)
    placements = []
    for size in sizes:
        best_fit_index = bisect_left(free_sizes, size)
        if best_fit_index == len(free_sizes):
            sequence_id = len(used_tokens)
            free_size = _cheapest_length(costs, size, remaining_tokens)
            used_tokens.append(0)
        else:
            free_size = free_sizes[best_fit_index]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        placements.append((sequence_id, used_tokens[sequence_id]))
        used_tokens[sequence_id] += size
        remaining_tokens -= size
        if not sequences_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        sequences_by_free_size[free_size - size].append(sequence_id)
    capacities = np.array(
        [_cheapest_length(costs, used, used) for used in used_tokens], np.int64
    )
    sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return sequence_ids, offsets, capacities[sequence_ids]


def _cheapest_length(
    costs: Mapping[int, float], min_length: int, available_tokens: int
) -> int:
    """Return the length >= ``min_length`` with the lowest cost per token when filled from ``available_tokens``."""
    candidates = (length for length in costs if length >= min_length)
    return min(
        candidates,
        key=lambda length: (costs[length] / min(length, available_tokens), length),
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
