"""A log-structured index of sparse suffix arrays for finding candidate positions of long matches.

Each window of the match length selects one suffix based only on its content (a minimiser), so identical
windows select suffixes with the same leading bytes, called the *seed*. Only those suffixes, about one in
forty, are indexed, sorted lexicographically by seed.

Each new batch gets its own suffix array, which is merge-scanned against every existing level. Levels of
equal size are then merged, like carries in a binary counter. After n batches there are at most log n levels,
and each suffix has been rewritten at most log n times. All arrays are co-partitioned into buckets by seed
hash, and one task processes the same bucket across all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    partition_with_skew_handling,
    hash_partition,
    rebatch_arrays,
    runs,
    mix64,
)
from barhouse.session import group_round_robin, release_shuffles
from barhouse.sources.files import Folder
from barhouse.sources.scratch import CODEC

BUCKET_SUFFIXES = 400_000
PAGE_RECORDS = 4096
PAGE_SCHEMA = "bucket long, number long, page binary"

_SLICE_WINDOWS = 1 << 16
_NEW = -1
_SETTINGS_FILE = "settings.json"
_OUTPUT_SCHEMA = f"{PAGE_SCHEMA}, seed long, document long, position long"


class Anchors(NamedTuple):
    """Sampled suffixes, each with its text's row index, its byte offset and the run of windows that selected it."""

    row: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


class TextBuffer(NamedTuple):
    """A zero-copy view of concatenated text bytes, with the start offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Create a buffer from a binary array with no nulls."""
        large_binary = texts.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            large_binary.offset : large_binary.offset + len(large_binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


@dataclass(frozen=True)
class SuffixSampling:
    """Selects the suffixes to index, guaranteeing that no match of ``match_bytes`` bytes is missed."""

    match_bytes: int = 100

    def __post_init__(self) -> None:
        if self.match_bytes < 8:
            raise ValueError("a match must be at least 8 bytes long")

    @property
    def seed_bytes(self) -> int:
        """The seed length in bytes: about a quarter of the match length, aligned to 64-bit words."""
        return 8 * max(self.match_bytes // 32, 1)

    @property
    def span(self) -> int:
        """The number of candidate suffixes per window."""
        return self.match_bytes - self.seed_bytes + 1

    @property
    def suffix(self) -> np.dtype:
        """The structured dtype of a suffix array entry."""
        return np.dtype(
            [
                ("seed", f"S{self.seed_bytes}"),
                ("document", np.int64),
                ("position", np.int32),
            ]
        )

    def buckets_for(self, text_bytes: int) -> int:
        """Estimate the number of buckets needed to index ``text_bytes`` bytes of text."""
        return max(ceil(2 * text_bytes / (self.span + 1) / BUCKET_SUFFIXES), 1)

    def anchors(self, texts: TextBuffer) -> Iterator[Anchors]:
        """Yield the sampled suffixes in chunks, keeping memory bounded regardless of text length."""
        data, offsets = texts
        num_windows = len(data) - self.match_bytes + 1
        for start in range(0, num_windows, _SLICE_WINDOWS):
            num_suffixes = min(_SLICE_WINDOWS, num_windows - start) + self.span - 1
            prefixes = np.ndarray(num_suffixes, "<u8", data, start, (1,))
            minima = (prefixes * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) & -(
                1 << 24
            ) | np.arange(num_suffixes)
            width = 1
            while step := min(width, self.span - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            run_starts, run_lengths = runs(minima)
            positions = start + (minima[run_starts] & (1 << 24) - 1)
            rows = np.searchsorted(offsets, positions, side="right") - 1
            run_ends = np.minimum(
                start + run_starts + run_lengths,
                offsets[rows + 1] - self.match_bytes + 1,
            )
            run_starts = np.maximum(start + run_starts, offsets[rows])
            fields = (
                rows,
                positions - offsets[rows],
                run_starts - offsets[rows],
                run_ends - run_starts,
            )
            yield Anchors(*(field[run_ends > run_starts] for field in fields))


class SuffixIndex:
    """A multi-level suffix array index stored in a folder. Batches are added atomically; assumes a single writer.

    Each batch's subfolder stores the level produced by its merges and the matches it found.
    """

    def __init__(self, folder: Folder) -> None:
        settings = folder.read_json(_SETTINGS_FILE)
        self.folder = folder
        self.buckets = settings["buckets"]
        self.sampling = SuffixSampling(**settings["sampling"])

    @classmethod
    def create(
        cls, folder: Folder, buckets: int, sampling: SuffixSampling = SuffixSampling()
    ) -> SuffixIndex:
        """Create an empty index."""
        if folder.names():
            raise FileExistsError(f"{folder.path} is not empty")
        folder.write_json(
            _SETTINGS_FILE, {"buckets": buckets, "sampling": asdict(sampling)}
        )
        return cls(folder)

    @property
    def batches(self) -> list[Folder]:
        """The folders of the committed batches, oldest first."""
        return [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("batch-")
        ]

    @property
    def levels(self) -> dict[int, Folder]:
        """The active levels, keyed by rank. Level r holds the suffixes of 2 ** r batches."""
        batches = self.batches
        num_batches = len(batches)
        return {
            rank: batches[(num_batches >> rank << rank) - 1]
            for rank in range(64)
            if num_batches >> rank & 1
        }

    def add(self, batch: DataFrame) -> None:
        """Index a batch with non-null ``document`` (long) and ``text`` (binary) columns."""
        sampling = self.sampling
        buckets = self.buckets
        levels = self.levels
        # Sort so that a retried task produces the same output as the original attempt.
        texts = batch.select("document", "text").sortWithinPartitions("document")
        pages = texts.mapInArrow(
            partial(_sample_suffixes, sampling, buckets), PAGE_SCHEMA
        ).withColumn("rank", F.lit(_NEW))
        for rank, level in levels.items():
            level_pages = (
                self._read([level])
                .where(F.isnotnull("bucket"))
                .select("bucket", "number", "page")
            )
            pages = pages.unionByName(level_pages.withColumn("rank", F.lit(rank)))
        ranks = list(levels)
        merged = group_round_robin(pages, "bucket")
        merged = merged.applyInArrow(
            lambda bucket: _scan_and_merge(bucket, ranks, sampling, buckets),
            _OUTPUT_SCHEMA,
        )
        staging_folder = self.folder / f"draft-{uuid4().hex}"
        merged.write.parquet(staging_folder.path, compression=CODEC)
        staging_folder.move_to(self.folder / f"batch-{len(self.batches) + 1:09}")
        release_shuffles(self.folder.spark)

    def matches(self) -> DataFrame:
        """Return the seed hash, document and position of each sampled suffix that shares its seed with another.

        May contain duplicates: the suffix stored for a seed is emitted again by every batch that matches it.
        """
        return (
            self._read(self.batches)
            .where(F.isnotnull("seed"))
            .select("seed", "document", "position")
        )

    def _read(self, batches: list[Folder]) -> DataFrame:
        return self.folder.spark.read.schema(_OUTPUT_SCHEMA).parquet(
            *(batch.path for batch in batches)
        )


def hash_bytes(byte_matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix."""
    padded = np.pad(byte_matrix, ((0, 0), (0, -byte_matrix.shape[1] % 8)))
    hashes = np.zeros(len(byte_matrix), np.uint64)
    for word in np.ascontiguousarray(padded).view(np.uint64).T:
        hashes = mix64(hashes + word)
    return hashes.view(np.int64)


def to_pages(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise records into numbered, compressed columnar pages, preserving order within each bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    compressor = zstandard.ZstdCompressor(level=3)
    buckets, pages = [], []
    for run_start, run_length in zip(*runs(bucket_ids[order])):
        for start in range(run_start, run_start + run_length, PAGE_RECORDS):
            page = records.take(
                order[start : min(start + PAGE_RECORDS, run_start + run_length)]
            )
            buckets.append(bucket_ids[order[run_start]])
            pages.append(
                compressor.compress(
                    b"".join(page[name].tobytes() for name in page.dtype.names)
                )
            )
    columns = [
        pa.array(buckets, pa.int64()),
        np.arange(len(pages)),
        pa.array(pages, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "number", "page"])


def from_pages(pages: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """Deserialise compressed pages into a single structured array."""
    chunks = [np.empty(0, dtype)]
    for page in pages:
        content = zstandard.decompress(page.as_buffer())
        chunk = np.empty(len(content) // dtype.itemsize, dtype)
        for name, (field_dtype, offset) in dtype.fields.items():
            chunk[name] = np.frombuffer(
                content, field_dtype, len(chunk), offset * len(chunk)
            )
        chunks.append(chunk)
    return np.concatenate(chunks)


def _seed_hashes(suffixes: np.ndarray) -> np.ndarray:
    seeds = np.ascontiguousarray(suffixes["seed"])
    return hash_bytes(seeds.view(np.uint8).reshape(-1, seeds.itemsize))


def _sample_suffixes(
    sampling: SuffixSampling, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_suffixes() -> Iterator[np.ndarray]:
        for batch in batches:
            texts = TextBuffer.of(batch["text"])
            doc_ids = batch["document"].to_numpy()
            for rows, positions, _, _ in sampling.anchors(texts):
                seeds = sliding_window_view(texts.data, sampling.seed_bytes)[
                    texts.offsets[rows] + positions
                ]
                seeds = seeds.view(sampling.suffix["seed"]).ravel()
                yield np.rec.fromarrays(
                    [seeds, doc_ids[rows], positions], sampling.suffix
                )

    for chunk in rebatch_arrays(iter_suffixes(), BUCKET_SUFFIXES):
        yield to_pages(
            chunk, partition_with_skew_handling(_seed_hashes(chunk), buckets)[0]
        )


def _scan_and_merge(
    pages: pa.Table, ranks: list[int], sampling: SuffixSampling, buckets: int
) -> pa.Table:
    """Merge a new batch into one bucket. Levels store one suffix per seed; duplicates are emitted as matches."""

    def load_level(rank: int) -> np.ndarray:
        return from_pages(
            pages.filter(pc.field("rank") == rank).sort_by("number")["page"],
            sampling.suffix,
        )

    bucket = pages["bucket"][0].as_py()
    incoming = load_level(_NEW)
    incoming = incoming.take(np.argsort(incoming["seed"]))
    run_starts, run_lengths = runs(incoming["seed"])
    matches = [incoming[np.repeat(run_lengths > 1, run_lengths)]]
    incoming = incoming.take(run_starts)
    incoming = incoming[hash_partition(_seed_hashes(incoming), buckets) == bucket]

    levels_to_merge = []
    for rank in ranks:
        level = load_level(rank)
        # Both arrays are sorted, so each search resumes where the previous one ended.
        level_indices = np.searchsorted(level["seed"], incoming["seed"])
        hits = np.flatnonzero(level_indices < len(level))
        hits = hits[level["seed"][level_indices[hits]] == incoming["seed"][hits]]
        matches += [incoming[hits], level[level_indices[hits]]]
        incoming = np.delete(incoming, hits)
        if rank == len(levels_to_merge):
            levels_to_merge.append(level)
    for level in levels_to_merge:
        incoming = np.insert(
            level, np.searchsorted(level["seed"], incoming["seed"]), incoming
        )

    matched = np.concatenate(matches)
    match_columns = {
        "seed": _seed_hashes(matched),
        "document": matched["document"],
        "position": matched["position"].astype(int),
    }
    level_pages = pa.table(to_pages(incoming, np.full(len(incoming), bucket)))
    return pa.concat_tables(
        [level_pages, pa.table(match_columns)], promote_options="default"
    )
