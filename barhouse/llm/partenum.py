"""PartEnum signatures of word shingles (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins").

Similar sets have a small Hamming distance. For each band of set sizes, the shingle domain is partitioned
into enough *parts* that at least one contains at most one difference. Each part is split into three
*slices*, and a set's shingles in each pair of slices are hashed into a signature. Two similar sets
therefore share at least one signature in the smaller set's band, and usually many.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barhouse.llm.arrays import (
    TokenisedTexts,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

SLICES = 3
# Just over 0.5 is sufficient. A higher value adds spare signatures, so the most frequent can be skipped.
PARTS_PER_DIFFERENCE = 0.6
SKETCH_WORDS = 16


class ShingleSets(NamedTuple):
    """The distinct shingles of each text as sorted 64-bit hashes, concatenated into one flat array."""

    sizes: np.ndarray
    shingles: np.ndarray


class Signatures(NamedTuple):
    """Signatures for a batch of shingle sets.

    ``holder`` encodes a (set, band) pair as twice the row index, plus 1 for the lower band. A signature is
    odd if its slices are empty. Any ``prefix[holder]`` of a holder's signatures include at least one shared
    with each similar set that it is compared with in that band.
    """

    holder: np.ndarray
    value: np.ndarray
    prefix: np.ndarray

    @property
    def spare(self) -> np.ndarray:
        """The number of non-empty signatures per holder, minus its prefix length."""
        return (
            np.bincount(self.holder[self.value & 1 == 0], minlength=len(self.prefix))
            - self.prefix
        )


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity on shingles of ``words`` words, with an inclusive match threshold of ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
    size becomes a single shingle, and a text with no words has no shingles.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the set of hashed shingles for each text."""
        rows, word_ids, vocabulary = TokenisedTexts.of(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[word_ids]
        word_counts = np.bincount(rows, minlength=len(texts))
        padded = np.zeros(
            len(word_hashes) + (len(texts) + 1) * (self.words - 1), np.uint64
        )
        padded[np.arange(len(word_hashes)) + rows * (self.words - 1)] = word_hashes
        hashes = padded[: len(padded) - self.words + 1]
        for step in range(1, self.words):
            hashes = mix64(hashes) + padded[step : step + len(hashes)]
        hashes = mix64(hashes)
        starts = lengths_to_offsets(word_counts + self.words - 1)[:-1]
        ends = starts + np.maximum(word_counts - self.words + 1, word_counts > 0)
        sets = [
            distinct(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return ShingleSets(
            np.array([len(s) for s in sets], np.int64),
            np.concatenate([hashes[:0], *sets]),
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute each set's signatures in its own size band and in that of its smallest possible match."""
        limits = self._band_limits()
        own_band, lower_band = np.searchsorted(
            limits, [sets.sizes, -(-sets.sizes * self.percent // 100)]
        )
        bands = np.column_stack((own_band, lower_band)).ravel()
        sizes = np.column_stack(
            (sets.sizes, sets.sizes * (lower_band < own_band))
        ).ravel()
        num_parts = (
            np.ceil(PARTS_PER_DIFFERENCE * self._differences(limits[bands])).astype(int)
            + 1
        ) * (sizes > 0)
        # One difference in a part changes two of its signatures; changing the third takes a second difference.
        max_distance = self._differences(np.minimum(sizes, limits[bands]))
        prefix_lengths = np.minimum(2 * max_distance, num_parts + max_distance) + 1

        num_slices = SLICES * num_parts
        slice_offsets = lengths_to_offsets(num_slices)
        shingles = sets.shingles[
            concat_ranges(np.repeat(lengths_to_offsets(sets.sizes)[:-1], 2), sizes)
        ]
        slice_ids = (shingles >> np.uint64(36)).view(np.int64) * np.repeat(
            num_slices, sizes
        ) >> 28
        slice_sums = np.zeros(slice_offsets[-1], np.uint64)
        np.add.at(
            slice_sums, slice_ids + np.repeat(slice_offsets[:-1], sizes), shingles
        )
        sums_by_part = slice_sums.reshape(-1, SLICES)
        projections = (sums_by_part.sum(axis=1, keepdims=True) - sums_by_part).ravel()

        holder = np.repeat(np.arange(len(sizes)), num_slices)
        is_empty = projections == 0
        value = (
            mix64(projections + mix64(concat_ranges(bands << 40, num_slices))).view(
                np.int64
            )
            & ~1
            | is_empty
        )
        # Empty signatures match many unrelated sets, so emit them only for holders with too few non-empty ones.
        emit_mask = (
            ~is_empty | (Signatures(holder, value, prefix_lengths).spare < 0)[holder]
        )
        return Signatures(holder[emit_mask], value[emit_mask], prefix_lengths)

    def links(
        self, texts: pa.Array, side: np.ndarray, labels: np.ndarray | None
    ) -> list[tuple[int, int]]:
        """Return verified pairs of similar rows whose ``side`` values differ.

        If component ``labels`` are given, only pairs that would merge two components are checked, so a
        group of near-duplicates costs one comparison per member.
        """
        sets = self.sets(texts)
        offsets = lengths_to_offsets(sets.sizes)
        sketches = _build_parity_sketches(sets)
        bucket_rows, num_following = _bucket_by_signature(self.signatures(sets))
        row_order = np.argsort(bucket_rows, kind="stable")
        component = np.arange(len(texts)) if labels is None else labels.copy()
        pairs = []
        for start, count in zip(*runs(bucket_rows[row_order])):
            positions = row_order[start : start + count]
            row = bucket_rows[positions[0]]
            if num_following[positions].sum() < len(texts):
                candidates = distinct(
                    bucket_rows[concat_ranges(positions + 1, num_following[positions])]
                )
            else:
                candidates = np.arange(row + 1, len(texts))
            candidates = candidates[
                (component[candidates] != component[row])
                & (side[candidates] != side[row])
            ]
            sizes = sets.sizes[candidates]
            min_distance = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            min_distance = np.maximum(min_distance, abs(sizes - sets.sizes[row]))
            may_match = (100 + self.percent) * min_distance <= (100 - self.percent) * (
                sizes + sets.sizes[row]
            )
            row_shingles = sets.shingles[offsets[row] : offsets[row + 1]]
            for candidate in candidates[may_match][
                np.argsort(min_distance[may_match])
            ].tolist():
                if component[candidate] == component[row]:
                    continue
                candidate_shingles = sets.shingles[
                    offsets[candidate] : offsets[candidate + 1]
                ]
                union_size = len(
                    distinct(np.concatenate((row_shingles, candidate_shingles)))
                )
                if (
                    100 * (len(row_shingles) + len(candidate_shingles) - union_size)
                    >= self.percent * union_size
                ):
                    pairs.append((row, candidate))
                    if labels is not None:
                        component[component == component[candidate]] = component[row]
        return pairs

    def _differences(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two sets that meet the threshold."""
        return smaller_size * (100 - self.percent) // self.percent

    def _band_limits(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets always fall in the same or adjacent bands."""
        growth = max((100 / self.percent) ** 2, 1.25)
        limits = [1]
        while limits[-1] < 1 << 31:
            limits.append(max(limits[-1] + 1, int(limits[-1] * growth)))
        return np.array(limits)


def _bucket_by_signature(signatures: Signatures) -> tuple[np.ndarray, np.ndarray]:
    """Bucket rows by their rarest signatures (prefix filtering), dropping single-entry buckets.

    Return the row indices in bucket order, and the number of entries that follow each in its bucket.
    """
    order = np.argsort(signatures.value, kind="stable")
    holder = signatures.holder[order]
    value = signatures.value[order]
    _, frequency = runs(value)
    rarest_first = np.argsort(
        holder << 32 | (value & 1) << 31 | np.repeat(frequency, frequency),
        kind="stable",
    )
    starts, counts = runs(holder[rarest_first])
    prefix_lengths = np.minimum(counts, signatures.prefix[holder[rarest_first[starts]]])
    probes = np.sort(rarest_first[concat_ranges(starts, prefix_lengths)])
    starts, counts = runs(value[probes])
    num_following = np.repeat(starts + counts - 1, counts) - np.arange(len(probes))
    is_shared = np.repeat(counts > 1, counts)
    return holder[probes][is_shared] >> 1, num_following[is_shared]


def _build_parity_sketches(sets: ShingleSets) -> np.ndarray:
    """Build parity bitmaps whose Hamming distance is a lower bound on the distance between their sets."""
    bit_index = sets.shingles % np.uint64(64 * SKETCH_WORDS)
    word_index = np.repeat(np.arange(len(sets.sizes)) * SKETCH_WORDS, sets.sizes) + (
        bit_index // 64
    ).view(np.int64)
    sketches = np.zeros(len(sets.sizes) * SKETCH_WORDS, np.uint64)
    np.bitwise_xor.at(sketches, word_index, np.uint64(1) << bit_index % 64)
    return sketches.reshape(-1, SKETCH_WORDS)
