"""Exact substring deduplication: remove every byte of a long substring that also starts earlier in the corpus.

The suffix index identifies the sampled suffixes that share a seed. Only for those is the text around the
seed fetched, as a *fragment* covering the windows that selected the suffix. Identical windows have the
same seed at the same offset, so fragments are grouped by seed and their suffixes are sorted on the full
match length. In each run of identical windows, all but the earliest are duplicates. Matching compares
the actual bytes; hashes are only used to co-locate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    hash_partition,
    rebatch_arrays,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    runs,
)
from barhouse.llm.columns import text_or_empty
from barhouse.llm.frames import with_lookup
from barhouse.llm.suffix_index import (
    PAGE_SCHEMA,
    SuffixSampling,
    SuffixIndex,
    TextBuffer,
    from_pages,
    hash_bytes,
    to_pages,
)
from barhouse.session import group_round_robin
from barhouse.sources.scratch import materialise, scratch_folder

DEFAULT_BATCHES = 4
CELL_FRAGMENTS = 100_000
# To limit skew, the windows of a seed with more suffixes than this are partitioned individually.
HOT_SEED_THRESHOLD = 100_000

_MAX_DOC_ID = (1 << 63) - 1
_REMOVAL_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"


def remove_repeats(
    documents: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = DEFAULT_BATCHES,
    crowded: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove duplicate substrings from (doc_id, text) rows, keeping the earliest occurrence.

    Returns doc_id, n_bytes, the maximal ``removed`` spans (start, end) and the ``kept`` bytes for each row.

    Texts are treated as UTF-8 bytes, with null as empty, so a span boundary may split a character.
    Occurrences are ordered by document id, then by offset. Overlapping occurrences count, matches never
    cross documents, and matching runs on the original input. Duplicate rows are treated as one document and
    get the same result. Different texts with the same id are ordered by hash, and null ids sort last. Empty
    input returns no rows. Documents are added to a temporary index in ``batches`` id ranges, which does not
    affect the result.
    """
    texts = to_index_input(documents)
    quantiles = [i / batches for i in range(1, batches + 1)]
    total_bytes, boundaries = texts.agg(
        F.sum(F.length("text")), F.percentile_approx(_document_sort_key(), quantiles)
    ).first()
    with scratch_folder(documents.sparkSession, "suffixes").temporary_child() as folder:
        index = SuffixIndex.create(
            folder, sampling.buckets_for(total_bytes or 0), sampling
        )
        for batch_filter in _id_range_filters(sorted({*(boundaries or [])[:-1]})):
            index.add(texts.where(batch_filter))
        matched_positions = _collect_matched_positions(index, crowded)
    return _remove_matched_spans(texts, matched_positions, sampling)


def to_index_input(documents: DataFrame) -> DataFrame:
    """Convert documents to the schema expected by ``SuffixIndex.add``."""
    text = text_or_empty().cast("binary")
    return documents.select(
        "doc_id",
        F.xxhash64(_document_sort_key(), text).alias("document"),
        text.alias("text"),
    )


def remove_indexed_repeats(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_repeats``, for documents that have all been added to a persistent index, in any order."""
    return _remove_matched_spans(
        to_index_input(documents),
        _collect_matched_positions(index, HOT_SEED_THRESHOLD),
        index.sampling,
    )


def _document_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def _id_range_filters(boundaries: list[int]) -> Iterator[Column]:
    above_lower_bound = F.lit(True)
    for boundary in boundaries:
        yield above_lower_bound & (_document_sort_key() <= boundary)
        above_lower_bound = _document_sort_key() > boundary
    yield above_lower_bound


def _collect_matched_positions(index: SuffixIndex, crowded: int) -> DataFrame:
    """Collect matched suffixes per ``document`` into ``marks``, encoded as 2 * position, plus 1 for a hot seed."""
    matches = index.matches()
    seed_counts = matches.groupBy(F.col("seed").alias("key")).agg(
        F.count("*").alias("weight"), F.lit(1).alias("value")
    )
    flagged = with_lookup(
        matches,
        F.col("seed"),
        seed_counts.where(F.col("weight") > crowded),
        "flag",
        F.col("document"),
    )
    encoded_positions = F.collect_set(2 * F.col("position") + F.zeroifnull("flag"))
    return materialise(
        flagged.groupBy("document").agg(F.sort_array(encoded_positions).alias("marks")),
        "matched-suffixes",
    )


def _remove_matched_spans(
    texts: DataFrame, matched_positions: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    num_partitions = ceil(
        (matched_positions.agg(F.sum(F.size("marks"))).first()[0] or 1) / CELL_FRAGMENTS
    )
    # Both joins read the same columns of texts, so Spark can reuse the shuffle.
    matched_texts = texts.join(matched_positions.hint("merge"), "document").withColumn(
        "order", _document_sort_key()
    )
    pages = matched_texts.sortWithinPartitions("document").mapInArrow(
        partial(_partition_fragments, sampling, num_partitions), PAGE_SCHEMA
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_partition_repeats(batches, sampling)

    spans = group_round_robin(pages, "bucket").applyInArrow(
        find_repeats, "document long, span long"
    )
    document_spans = spans.groupBy("document").agg(F.collect_set("span").alias("spans"))
    removal = F.arrow_udf(_merge_and_remove_spans, _REMOVAL_SCHEMA)(
        F.when(F.isnotnull("spans"), F.col("text")), "spans"
    )
    return texts.join(document_spans.hint("merge"), "document", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removal["removed"].alias("removed"),
        F.coalesce(removal["kept"], "text").alias("kept"),
    )


def _fragment_dtype(sampling: SuffixSampling) -> np.dtype:
    """Return the structured dtype of a fragment.

    ``context`` holds the bytes around a seed, starting at document offset ``origin``. It contains
    ``windows`` consecutive windows from offset ``first`` and is zeroed outside them. ``route`` is the
    partition key, shared by all fragments whose windows may match.
    """
    key_fields = [(name, np.int64) for name in ("route", "order", "document")]
    extent_fields = [(name, np.int32) for name in ("origin", "first", "windows")]
    context_field = ("context", np.uint8, sampling.match_bytes + sampling.span - 1)
    return np.dtype([context_field, *key_fields, *extent_fields, ("is_copy", bool)])


def _extract_fragments(
    sampling: SuffixSampling, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the fragments for the matched suffixes in a batch of texts."""
    texts = TextBuffer.of(batch["text"])
    dtype = _fragment_dtype(sampling)
    match_keys = (
        pc.list_parent_indices(batch["marks"]).to_numpy() << 33
        | batch["marks"].flatten().to_numpy()
    )
    contexts = sliding_window_view(
        np.pad(texts.data, sampling.span - 1), dtype["context"].itemsize
    )
    for anchors in sampling.anchors(texts):
        anchor_key = anchors.row << 33 | anchors.position << 1
        match_key = match_keys[
            np.searchsorted(match_keys, anchor_key) % len(match_keys)
        ]
        row, position, first_window, windows, match_key = (
            field[match_key & ~1 == anchor_key] for field in (*anchors, match_key)
        )
        fragments = np.zeros(len(row), dtype)
        fragments["context"] = context = contexts[texts.offsets[row] + position]
        fragments["route"] = (
            hash_bytes(context[:, sampling.span - 1 : sampling.match_bytes]) & ~1
            | match_key & 1
        )
        fragments["order"], fragments["document"] = (
            batch[name].to_numpy()[row] for name in ("order", "document")
        )
        fragments["origin"] = origin = position - sampling.span + 1
        fragments["first"], fragments["windows"] = first_window - origin, windows
        yield _mask_outside_windows(fragments, sampling)


def _mask_outside_windows(
    fragments: np.ndarray, sampling: SuffixSampling
) -> np.ndarray:
    offset = np.arange(fragments["context"].shape[1], dtype=np.int32)
    start = fragments["first"][:, None]
    end = start + fragments["windows"][:, None] + sampling.match_bytes - 1
    fragments["context"] *= (offset >= start) & (offset < end)
    return fragments


def _partition_fragments(
    sampling: SuffixSampling, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash fragments into ``cells`` partitions. Duplicates found map-side are shuffled with their text zeroed."""
    extracted = (
        fragments
        for batch in batches
        for fragments in _extract_fragments(sampling, batch)
    )
    for chunk in rebatch_arrays(extracted, CELL_FRAGMENTS):
        fragments = _deduplicate_fragments(chunk)
        is_duplicate = fragments["is_copy"]
        fragments["context"][is_duplicate] = fragments["route"][is_duplicate] = 0
        is_hot = fragments["route"] & 1 == 1
        partition_ids = hash_partition(
            np.where(is_duplicate, fragments["document"], fragments["route"]), cells
        )
        yield to_pages(fragments[~is_hot], partition_ids[~is_hot])

        hot_fragments, step = fragments[is_hot], CELL_FRAGMENTS // sampling.span + 1
        for hot_chunk in (
            hot_fragments[start : start + step]
            for start in range(0, len(hot_fragments), step)
        ):
            exploded = np.repeat(hot_chunk, hot_chunk["windows"])
            exploded["first"], exploded["windows"] = (
                concat_ranges(hot_chunk["first"], hot_chunk["windows"]),
                1,
            )
            exploded["route"] = partition_keys = hash_bytes(
                _mask_outside_windows(exploded, sampling)["context"]
            )
            yield to_pages(exploded, hash_partition(partition_keys, cells))


def _deduplicate_fragments(fragments: np.ndarray) -> np.ndarray:
    """Return the distinct fragments in corpus order, flagging those with the same windows as an earlier one."""
    start = fragments["origin"] + fragments["first"]
    order = np.lexsort(
        (fragments["windows"], start, fragments["document"], fragments["order"])
    )
    order = order[
        run_start_mask(
            fragments["document"][order], start[order], fragments["windows"][order]
        )
    ]
    fragments = fragments.take(order)
    extents = np.column_stack(
        [fragments[name] for name in ("first", "windows", "is_copy")]
    ).view(np.uint8)
    key_bytes = np.hstack((fragments["context"], extents))
    dedup_keys = pa.Array.from_buffers(
        pa.binary(key_bytes.shape[1]), len(key_bytes), [None, pa.py_buffer(key_bytes)]
    )
    # Dictionary indices are assigned in order of first appearance.
    fragments["is_copy"] |= ~run_start_mask(
        np.maximum.accumulate(dedup_keys.dictionary_encode().indices.to_numpy())
    )
    return fragments


def _find_partition_repeats(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampling
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one partition's fragments. Only distinct fragments are kept in memory."""
    unique_fragments = np.empty(0, _fragment_dtype(sampling))
    incoming = (
        from_pages([page], unique_fragments.dtype)
        for batch in batches
        for page in batch["page"]
    )
    for chunk in rebatch_arrays(incoming, CELL_FRAGMENTS):
        fragments = _deduplicate_fragments(np.concatenate((unique_fragments, chunk)))
        duplicates, unique_fragments = (
            fragments[fragments["is_copy"]],
            fragments[~fragments["is_copy"]],
        )
        yield _encode_spans(
            duplicates,
            duplicates["first"],
            duplicates["first"] + duplicates["windows"],
            sampling,
        )

    _, group_ids, group_sizes = np.unique(
        unique_fragments["route"], return_inverse=True, return_counts=True
    )
    unique_fragments = unique_fragments[group_sizes[group_ids] > 1]
    edges = np.diff(
        _repeated_window_mask(unique_fragments, sampling), prepend=False, append=False
    )
    row, offset = np.nonzero(edges)
    yield _encode_spans(
        unique_fragments.take(row[::2]), offset[::2], offset[1::2], sampling
    )


def _repeated_window_mask(
    fragments: np.ndarray, sampling: SuffixSampling
) -> np.ndarray:
    """Return a (fragment, offset) mask of the windows that duplicate an earlier window."""
    is_repeated = np.zeros((len(fragments), sampling.span), bool)
    corpus_order = np.lexsort(
        (fragments["origin"], fragments["document"], fragments["order"])
    )
    position_rank = np.cumsum(
        run_start_mask(
            *(fragments[name][corpus_order] for name in ("document", "origin"))
        )
    )
    start = fragments["first"][corpus_order]
    end = start + fragments["windows"][corpus_order]
    for offset in range(sampling.span):
        active = np.flatnonzero((start <= offset) & (offset < end))
        windows = fragments["context"][
            corpus_order[active], offset : offset + sampling.match_bytes
        ]
        suffixes = windows.view(f"S{sampling.match_bytes}").ravel()
        order = np.argsort(suffixes, kind="stable")
        run_starts, run_lengths = runs(suffixes[order])
        ranked = active[order]
        is_repeated[corpus_order[ranked], offset] = position_rank[ranked] > np.repeat(
            position_rank[ranked[run_starts]], run_lengths
        )
    return is_repeated


def _encode_spans(
    fragments: np.ndarray, start: np.ndarray, end: np.ndarray, sampling: SuffixSampling
) -> pa.RecordBatch:
    """Convert runs of windows to byte spans, packing each span's start and end into one 64-bit integer."""
    origin = fragments["origin"].astype(np.int64)
    span = (origin + start) << 32 | (origin + end + sampling.match_bytes - 1)
    return pa.record_batch({"document": fragments["document"], "span": span})


def _merge_and_remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them. A text without spans stays null."""
    starts, ends, kept = [], [], []
    for text, text_spans in zip(texts, spans):
        start, end = np.divmod(
            np.sort(
                text_spans.values.to_numpy()
                if text_spans.is_valid
                else np.empty(0, np.int64)
            ),
            1 << 32,
        )
        running_max_end = np.maximum.accumulate(end)
        is_run_start = start > np.append(-1, running_max_end)[:-1]
        starts.append(start[is_run_start])
        ends.append(running_max_end[np.roll(is_run_start, -1)])
        content = text.as_py()
        gaps = zip([0, *ends[-1].tolist()], [*starts[-1].tolist(), None])
        kept.append(
            content
            and b"".join(content[gap_start:gap_end] for gap_start, gap_end in gaps)
        )
    bounds = [
        np.concatenate([np.empty(0, np.int64), *arrays]) for arrays in (starts, ends)
    ]
    offsets = lengths_to_offsets(
        np.array([len(text_starts) for text_starts in starts], np.int64)
    )
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [removed, pa.array(kept, pa.binary())], ["removed", "kept"]
    )
