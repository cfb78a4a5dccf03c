"""Size-balanced sharding by range partitioning on sampled splitters.

Records are ordered by a hashed key. A size-weighted sample gives the quantile boundaries of the key
ranges. Exact statistics are then computed per range, and oversized ranges are resampled and split again.
A shard is a run of consecutive ranges. Only the samples and one row per range are collected to the
driver, and row numbers are assigned per range, so no task ever holds a whole shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barhouse.llm.columns import unique_column_name, text_or_empty, uniform
from barhouse.llm.frames import with_copy_number
from barhouse.sources.scratch import CODEC, materialise

SAMPLES_PER_PIECE = 8
MIN_PIECES = 16
MIN_RANGES_PER_SHARD = 16
# A key has up to three hexadecimal parts of this width: the hashes of the group, record and copy number.
_KEY_PART_WIDTH = 16
_MAX_KEY_SENTINEL = "~"


@dataclass(frozen=True)
class BalanceConfig:
    """Shard balancing limits. ``tolerance`` and ``whole_group`` are fractions of one shard's bytes.

    A shard boundary lies within half of ``tolerance`` of its ideal position, unless that would split a
    record or a small group. A group is kept intact if its size is at most ``whole_group`` or no larger than
    the largest record. ``max_range_bytes`` caps the size of a range, which is numbered by a single task.
    """

    tolerance: float = 0.005
    whole_group: float = 0.05
    max_range_bytes: int = 1 << 30


def document_size() -> Column:
    """Return the byte length of ``text`` plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    identity: Column,
    balance=BalanceConfig(),
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Records in the same ``group`` get adjacent slots and are split across shards only when balancing
    requires it. Null is treated as a regular ``group`` or ``identity`` value, and a ``size`` that is null or
    below 1 counts as 1. Duplicate rows each get their own slot. Small inputs may leave some shards empty.
    The result does not depend on the order or partitioning of the input.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, copy_col, range_col, assignment_col = (
        unique_column_name(df, stem) for stem in ("key", "copy", "range", "place")
    )
    key_size_columns = [
        F.col(key_col).alias("key"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    ]
    keyed = df.withColumn(key_col, F.concat(_key_part(group), _key_part(identity)))
    sizes = materialise(keyed.select(*key_size_columns), "shard-keys")
    if not sizes.groupBy("key").count().where("count > 1").isEmpty():
        numbered = with_copy_number(keyed, F.col(key_col), copy_col)
        keyed = numbered.withColumn(
            key_col, F.concat(key_col, _key_part(F.col(copy_col)))
        ).drop(copy_col)
        sizes = keyed.select(*key_size_columns)

    splitters, key_ranges = _choose_ranges(sizes, num_shards, balance)
    assignments = df.sparkSession.createDataFrame(
        list(_assign_ranges_to_shards(key_ranges, num_shards)),
        f"{range_col} int, {assignment_col} struct<shard: int, first_slot: long>",
    )
    with_range = keyed.withColumn(range_col, _range_number(splitters, F.col(key_col)))
    # Safe to broadcast with one row per range: a few dozen per shard, and two per ``max_range_bytes``.
    assigned = with_range.join(F.broadcast(assignments), range_col)
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col))
    shard_columns = {
        "shard": F.col(assignment_col)["shard"],
        "slot": F.col(assignment_col)["first_slot"] + rank - 1,
    }
    return assigned.withColumns(shard_columns).drop(key_col, range_col, assignment_col)


def write_shards(
    documents: DataFrame, path: str, num_shards: int, balance=BalanceConfig()
) -> None:
    """Write documents to a new Parquet directory partitioned by shard, keeping identical texts adjacent."""
    sharded = assign_shards(
        documents,
        num_shards,
        size=document_size(),
        group=F.col("text"),
        identity=F.col("doc_id"),
        balance=balance,
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression=CODEC
    )


def _key_part(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), _KEY_PART_WIDTH, "0")


def _range_number(splitters: list[str], key: Column) -> Column:
    """Return the key's range index: the number of splitters less than or equal to it."""
    boundaries = np.array(splitters, f"S{3 * _KEY_PART_WIDTH + 1}")

    def find_range(keys: pa.Array) -> pa.Array:
        search_keys = keys.to_numpy(zero_copy_only=False).astype(boundaries.dtype)
        return pa.array(
            np.searchsorted(boundaries, search_keys, side="right"), pa.int32()
        )

    return F.arrow_udf(find_range, "int")(key)


def _choose_ranges(
    sizes: DataFrame, num_shards: int, balance: BalanceConfig
) -> tuple[list[str], list[Row]]:
    """Split key ranges until none is oversized, then return the splitters and per-range statistics."""
    splitters: list[str] = []
    for attempt in count():
        with_range = sizes.withColumn("number", _range_number(splitters, F.col("key")))
        range_stats = with_range.groupBy("number").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.max("size").alias("largest"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
        )
        key_ranges = sorted(range_stats.collect())
        oversized_ranges = list(_find_oversized_ranges(key_ranges, num_shards, balance))
        if not oversized_ranges:
            return splitters, key_ranges
        splitters = sorted(
            {*splitters, *_sample_splitters(with_range, oversized_ranges, attempt)}
        )


def _find_oversized_ranges(
    key_ranges: list[Row], num_shards: int, balance: BalanceConfig
) -> Iterator[dict]:
    """Yield each range to split, with its target subrange size and the key prefix length to split on."""
    shard_bytes = sum(key_range.bytes for key_range in key_ranges) / num_shards
    max_task_bytes = min(shard_bytes / MIN_RANGES_PER_SHARD, balance.max_range_bytes)
    max_group_bytes = max(
        [
            balance.whole_group * shard_bytes,
            *(key_range.largest for key_range in key_ranges),
        ]
    )
    end = 0
    for range_id, size, row_count, _, min_key, max_key in key_ranges:
        start, end = end, end + size
        crosses_boundary = start // shard_bytes != (end - 1) // shard_bytes
        is_oversized = size > max_task_bytes or (
            crosses_boundary and size > balance.tolerance * shard_bytes
        )
        if not is_oversized or row_count == 1:
            continue
        prefix_length = next(
            width
            for width in count(_KEY_PART_WIDTH, _KEY_PART_WIDTH)
            if min_key[:width] != max_key[:width]
        )
        if prefix_length == _KEY_PART_WIDTH or size > min(
            max_group_bytes, balance.max_range_bytes
        ):
            yield {
                "number": range_id,
                "piece_bytes": min(size / MIN_PIECES, max_task_bytes / 2),
                "digits": prefix_length,
            }


def _sample_splitters(
    df: DataFrame, oversized_ranges: list[dict], seed: int
) -> Iterator[str]:
    """Yield quantile boundaries for each oversized range, using a size-weighted sample of its keys."""
    ranges_to_split = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(oversized_ranges)
    )
    bytes_per_sample = F.col("piece_bytes") / SAMPLES_PER_PIECE
    sample = (
        df.join(F.broadcast(ranges_to_split), "number")
        .where(uniform(seed, "key") * bytes_per_sample < F.col("size"))
        .groupBy("number", "piece_bytes", F.left("key", "digits").alias("prefix"))
        .agg(F.sum(F.greatest("size", F.ceil(bytes_per_sample))).alias("weight"))
    )
    for (_, piece_bytes), keys in groupby(
        sorted(sample.collect()), key=lambda row: row[:2]
    ):
        cumulative_weight = 0
        for key in keys:
            if key.weight >= piece_bytes:
                yield key.prefix
            cumulative_weight += key.weight
            if cumulative_weight >= piece_bytes:
                yield key.prefix + _MAX_KEY_SENTINEL
                cumulative_weight = 0


def _assign_ranges_to_shards(
    key_ranges: list[Row], num_shards: int
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield ``(range number, (shard, first slot))``, assigning each range to the shard containing its midpoint."""
    total_bytes = sum(key_range.bytes for key_range in key_ranges)
    byte_offset, rows_per_shard = 0, Counter()
    for key_range in key_ranges:
        shard = (2 * byte_offset + key_range.bytes) * num_shards // (2 * total_bytes)
        yield key_range.number, (shard, rows_per_shard[shard])
        byte_offset += key_range.bytes
        rows_per_shard[shard] += key_range.rows
