"""Pairwise comparison of the rows in each group, without materialising the pairs.

Each group is split into blocks of bounded size, and each pair of blocks is a *tile*. A task compares a tile's
two blocks as matrices and returns only the matches, so a skewed group is spread over many balanced tasks.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import salted_join
from barhouse.session import repartition_by_key

BLOCK_ROWS = 1024
_MATRIX_COLUMNS = 2048

# Takes two blocks of a group, or the same block twice, and returns the result columns.
Comparison = Callable[[pa.Table, pa.Table], dict[str, np.ndarray]]


def compare_in_tiles(
    df: DataFrame,
    group_key: Sequence[str],
    id_column: str,
    compare: Comparison,
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to each tile, covering every pair of rows in a group exactly once.

    Pairs in which both rows are ``passive`` are never compared. ``df`` is evaluated
    more than once.
    """
    is_passive = F.col("passive")
    block_counts = df.groupBy(*group_key).agg(
        F.ceil(F.count_if(~is_passive) / block_rows).alias("_active"),
        F.ceil(F.count_if(is_passive) / block_rows).alias("_passive"),
    )
    split_groups = block_counts.where("_active <> 1 OR _passive > 0")
    with_counts = salted_join(df, split_groups, group_key, [id_column], "left").fillna(
        {"_active": 1, "_passive": 0}
    )
    active_blocks = F.col("_active")
    id_hash = F.xxhash64(id_column)
    block_id = F.when(
        is_passive, active_blocks + F.pmod(id_hash, "_passive")
    ).otherwise(F.pmod(id_hash, active_blocks))
    fanout = F.when(is_passive, active_blocks).otherwise(
        active_blocks + F.col("_passive")
    )
    replicated = with_counts.where(active_blocks > 0).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), fanout - 1))
    )
    tile_id = F.xxhash64(
        *group_key, F.least(block_id, "_other"), F.greatest(block_id, "_other")
    )
    tiled = replicated.select(
        *df.columns,
        tile_id.alias("_tile"),
        F.signum(block_id - F.col("_other")).alias("_side"),
    )

    def compare_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        side = tile["_side"].to_numpy()
        if side[0] == 0:
            yield pa.record_batch(compare(tile, tile))
        elif side.min() < side.max():
            yield pa.record_batch(compare(tile.filter(side < 0), tile.filter(side > 0)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            if results := [
                batch for tile in tiles if len(tile) > 1 for batch in compare_tile(tile)
            ]:
                yield pa.concat_batches(results)

    return (
        repartition_by_key(tiled, "_tile")
        .sortWithinPartitions("_tile")
        .mapInArrow(process_partition, schema)
    )


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two columns of integer sets."""
    row_indices = [pc.list_parent_indices(sets).to_numpy() for sets in (left, right)]
    elements = [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    common = np.intersect1d(*elements)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        columns = common[start : start + _MATRIX_COLUMNS]
        left_matrix, right_matrix = (
            np.zeros((len(sets), len(columns)), np.float32) for sets in (left, right)
        )
        for matrix, indices, values in zip(
            (left_matrix, right_matrix), row_indices, elements
        ):
            mask = np.isin(values, columns)
            matrix[indices[mask], np.searchsorted(columns, values[mask])] = 1
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield lists of complete tiles, buffering each batch's last tile as it may continue in the next batch."""
    buffer = []
    for batch in batches:
        rows = pa.concat_tables([*buffer, pa.table(batch)]).combine_chunks()
        offsets = [0, *np.flatnonzero(np.diff(rows["_tile"].to_numpy())) + 1]
        yield [rows[start:end] for start, end in zip(offsets, offsets[1:])]
        buffer = [rows[offsets[-1] :]]
    yield buffer
