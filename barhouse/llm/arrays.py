"""NumPy and Arrow helpers for processing batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are about 20 times the size of the input text, so tasks process it in small chunks.
CHUNK_BYTES = 2 << 20
HOT_KEY_THRESHOLD = 32

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in order, each with a row index and vocabulary index."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenisedTexts:
        """Tokenise texts by splitting on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> TokenisedTexts:
        """Encode lists of tokens, dropping empty and whitespace-only tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_indices = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
                codes
            ]
            > 0
        )
        return cls(
            row_indices[is_non_blank],
            codes[is_non_blank].astype(np.int64),
            encoded.dictionary,
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already sets a limit. Results are unaffected.

    Spark defaults to batches of up to 64 MB, and both the JVM and Python keep off-heap buffers of that size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows, each about ``max_bytes`` in size. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = list(chunk_slices(texts)) or [slice(0)]
        return pa.concat_arrays([func(texts[chunk].fill_null("")) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, result_type)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_size`` elements. The last batch may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        if (count := count + len(array)) >= min_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return a partition ID for each hash, so that equal hashes are co-located."""
    return (hashes.view(np.uint64) >> np.uint64(8)).view(np.int64) % num_partitions


def partition_with_skew_handling(
    hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition ID for each entry, and the hashes identified as hot keys.

    A hot key's entries are already known to be duplicates, so only two go to its hash partition. The rest
    go to one other partition chosen by a salt that varies per chunk, which prevents skew.
    """
    partition_ids = hash_partition(hashes, num_partitions)
    sorted_hashes = np.sort(hashes)
    starts, counts = runs(sorted_hashes)
    hot_hashes = sorted_hashes[starts[counts >= HOT_KEY_THRESHOLD]]
    if len(hot_hashes) and num_partitions > 1:
        hot_indices = np.flatnonzero(
            hot_hashes[np.searchsorted(hot_hashes, hashes) % len(hot_hashes)] == hashes
        )
        hot_indices = hot_indices[np.argsort(hashes[hot_indices], kind="stable")]
        hot_starts, hot_counts = runs(hashes[hot_indices])
        salted_indices = hot_indices[concat_ranges(hot_starts + 2, hot_counts - 2)]
        salt = 1 + hash_partition(
            mix64(
                hashes[salted_indices] ^ np.bitwise_xor.reduce(sorted_hashes[starts])
            ),
            num_partitions - 1,
        )
        partition_ids[salted_indices] = (
            partition_ids[salted_indices] + salt
        ) % num_partitions
    return partition_ids, hot_hashes
