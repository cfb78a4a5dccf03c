"""Find highly correlated stock pairs without materialising the full cross join.

Return histories are quantised and compared block by block. One matrix product gives an upper bound on the
correlations between two blocks, and only the pairs that survive pruning are evaluated on their common days.
Pairs near or above the threshold are emitted as candidates for exact verification. The matrix work is
quadratic in the number of stocks, but task size is bounded. Locality-sensitive hashing does not help at
thresholds like 0.75: it needs so many bands that most unrelated stocks collide in at least one.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.numbers import correlation
from barhouse.operators.tiles import compare_in_tiles
from barhouse.session import shuffle_partitions, repartition_by_key
from barhouse.sources.scratch import materialise

PERIOD_DAYS = 91
BAND_BITS = 9
# Target size of the packed histories in one block.
BLOCK_BYTES = 16 << 20
# How far below the threshold a candidate's approximate correlation may be. Far exceeds the quantisation error.
QUANTISATION_MARGIN = 0.01
# If more than this fraction of pairs survives pruning, dense matrix products are cheaper than indexing those pairs.
_SPARSE_FRACTION_THRESHOLD = 1 / 48


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.75,
    min_days: int = 200,
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Return pairs whose correlation reaches ``threshold`` over at least ``min_days`` common days.

    There are no false positives, and only rounding can cause false negatives. Each task multiplies
    bands of ``2 ** band_bits`` histories at a time, which affects memory usage but not the result.
    """
    series = materialise(_build_period_series(returns, min_days), "return-series")
    other_series = series.select(
        F.col("stock_id").alias("other_stock_id"),
        "period",
        F.col("returns").alias("others"),
    )
    return (
        _find_candidate_pairs(series, threshold, min_days, band_bits)
        .join(series, "stock_id")
        .join(other_series, ["other_stock_id", "period"])
        .select(
            "stock_id",
            "other_stock_id",
            F.inline(F.arrays_zip("returns", "others")).alias("x", "y"),
        )
        .dropna()
        .groupBy("stock_id", "other_stock_id")
        .agg(
            F.count("*").alias("common_days"),
            correlation("x", "y").alias("correlation"),
        )
        .where((F.col("common_days") >= min_days) & (F.col("correlation") >= threshold))
    )


def _build_period_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Build a dense ``returns`` array, one element per day, for each eligible stock and ``period``."""
    epoch_day = F.unix_date("trade_date")
    stock_window = Window.partitionBy("stock_id")
    entry = F.struct(
        F.pmod(epoch_day, F.lit(PERIOD_DAYS)), F.col("daily_return").cast("double")
    )
    periods = returns.groupBy(
        "stock_id", F.floor(epoch_day / PERIOD_DAYS).alias("period")
    ).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_day"),
        F.count("daily_return").alias("days"),
    )
    dense_returns = F.transform(
        F.sequence(F.lit(0), F.lit(PERIOD_DAYS - 1)),
        lambda offset: F.col("by_day")[offset],
    )
    return (
        periods.withColumn("all_days", F.sum("days").over(stock_window))
        .where(F.col("all_days") >= max(min_days, 2))
        .select("stock_id", "period", dense_returns.alias("returns"))
    )


def _find_candidate_pairs(
    series: DataFrame, threshold: float, min_days: int, band_bits: int
) -> DataFrame:
    """Return the distinct pairs whose approximate correlation is near or above the threshold."""
    periods = F.collect_list(F.struct("period", "returns")).alias("periods")
    histories = repartition_by_key(series, "stock_id").groupBy("stock_id").agg(periods)
    packed = histories.select(
        "stock_id", "periods.period", "periods.returns"
    ).mapInArrow(
        _pack_histories,
        "stock_id long, period array<long>, traded binary, packed binary",
    )
    members = materialise(
        packed.withColumns({"market": F.lit(0), "passive": F.lit(False)}),
        "packed-series",
    )
    num_stocks, total_bytes = members.agg(
        F.count("*"), F.zeroifnull(F.sum(F.length("packed")))
    ).first()
    num_blocks = max(
        total_bytes / BLOCK_BYTES, sqrt(2 * shuffle_partitions(series.sparkSession))
    )
    block_rows = max(ceil(num_stocks / num_blocks), 1 << band_bits)
    compare = partial(
        _correlate_blocks, threshold - QUANTISATION_MARGIN, min_days, 1 << band_bits
    )
    return compare_in_tiles(
        members,
        ["market"],
        "stock_id",
        compare,
        "stock_id long, other_stock_id long",
        block_rows,
    )


def _pack_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each history as a per-day validity bitmap and median-centred, scaled float16 returns."""
    for batch in batches:
        bitmaps, packed = [], []
        for periods in batch["returns"]:
            returns = periods.values.flatten().to_numpy(zero_copy_only=False)
            is_valid = np.isfinite(returns)
            centred = returns[is_valid] - np.median(returns[is_valid])
            scale = np.finfo(np.float16).max / (abs(centred).max(initial=0) or 1)
            bitmaps.append(
                np.packbits(is_valid.reshape(-1, PERIOD_DAYS), axis=1).tobytes()
            )
            packed.append((centred * scale).astype(np.float16).tobytes())
        key_columns = {name: batch[name] for name in ("stock_id", "period")}
        yield pa.record_batch({**key_columns, "traded": bitmaps, "packed": packed})


class _Band:
    """Date-aligned histories with zero mean and unit norm. Days outside the ``known`` mask are zero-filled."""

    def __init__(
        self, ids: np.ndarray, returns: np.ndarray, is_majority_day: np.ndarray
    ) -> None:
        is_valid = np.isfinite(returns)
        self.ids = ids
        self.known = is_valid.astype(np.float32)
        self.days = is_valid.sum(axis=1)
        self.most_gaps = (is_majority_day & ~is_valid).sum(axis=1).max()
        self.unusual_days = (is_valid & ~is_majority_day).sum(axis=1)
        values = np.where(is_valid, returns, 0).astype(np.float32)
        values -= (
            self.known * (values.sum(axis=1) / self.known.sum(axis=1).clip(1))[:, None]
        )
        self.values = values / np.linalg.norm(values, axis=1, keepdims=True).clip(1e-9)
        magnitudes_desc = -np.sort(-abs(self.values), axis=1)
        self._sums, self._squares = (
            np.pad(magnitudes_desc**n, ((0, 0), (1, 0))).cumsum(axis=1) for n in (1, 2)
        )

    def stretched(self, max_gaps: int) -> np.ndarray:
        """Return vectors whose dot products are an upper bound on any positive correlation.

        The other history may be missing up to ``max_gaps`` days. In the worst case these remove this
        history's largest moves, which reduces its norm and shifts its mean the most.
        """
        row = np.arange(len(self.ids))
        dropped_days = np.minimum(self.unusual_days + max_gaps, self.days)
        shift = self._sums[row, dropped_days] / np.sqrt(
            (self.days - dropped_days).clip(1), dtype=np.float32
        )
        norm = np.sqrt((1 - self._squares[row, dropped_days] - shift**2).clip(1e-12))
        return np.column_stack((self.values, shift)) / norm[:, None]


def _split_into_bands(blocks: list[pa.Table], band_rows: int) -> list[list[_Band]]:
    """Align histories on the union of their trading days and split each block into bands with similar gap counts."""
    combined = pa.concat_tables(blocks)
    periods = combined["period"].combine_chunks()
    unique_periods, period_index = np.unique(
        periods.flatten().to_numpy(), return_inverse=True
    )
    stock_index = np.repeat(
        np.arange(len(combined)), periods.value_lengths().to_numpy()
    )
    bitmaps = np.frombuffer(b"".join(combined["traded"].to_pylist()), np.uint8).reshape(
        len(period_index), -1
    )
    traded = np.unpackbits(bitmaps, axis=1, count=PERIOD_DAYS).view(bool)
    period_returns = np.full(traded.shape, np.nan, np.float16)
    period_returns[traded] = np.frombuffer(
        b"".join(combined["packed"].to_pylist()), np.float16
    )
    returns = np.full(
        (len(combined), len(unique_periods), PERIOD_DAYS), np.nan, np.float16
    )
    returns[stock_index, period_index] = period_returns
    returns = returns.reshape(len(combined), -1)

    is_valid = np.isfinite(returns)
    is_trading_day = is_valid.any(axis=0)
    is_majority_day = is_valid.sum(axis=0) * 2 > len(combined)
    majority_day_counts = (is_valid & is_majority_day).sum(axis=1)
    ids = combined["stock_id"].to_numpy()

    def build_bands(rows: np.ndarray) -> list[_Band]:
        chunks = np.split(
            rows[np.argsort(majority_day_counts[rows])],
            range(band_rows, len(rows), band_rows),
        )
        return [
            _Band(
                ids[chunk],
                returns[chunk].compress(is_trading_day, axis=1),
                is_majority_day[is_trading_day],
            )
            for chunk in chunks
        ]

    return [
        build_bands(rows)
        for rows in np.split(
            np.arange(len(combined)), [len(block) for block in blocks[:-1]]
        )
    ]


def _correlate_blocks(
    least: float, min_days: int, band_rows: int, left: pa.Table, right: pa.Table
) -> dict[str, np.ndarray]:
    """Return pairs across two blocks, or within one, correlated above ``least`` over at least ``min_days`` days."""
    bands = _split_into_bands([left] if left is right else [left, right], band_rows)
    pairs = []
    for x, y in (
        combinations_with_replacement(*bands, 2) if left is right else product(*bands)
    ):
        row, column = _correlate_bands(least, min_days, x, y)
        ids = np.stack((x.ids[row], y.ids[column]))
        pairs.append(ids[:, row < column] if x is y else ids)
    return dict(
        zip(("stock_id", "other_stock_id"), np.sort(np.hstack(pairs), axis=0).copy())
    )


def _correlate_bands(
    least: float, min_days: int, x: _Band, y: _Band
) -> tuple[np.ndarray, np.ndarray]:
    candidates = np.flatnonzero(
        x.stretched(y.most_gaps) @ y.stretched(x.most_gaps).T >= least
    )
    meets_threshold = partial(_meets_correlation_threshold, least, min_days)
    if least <= 0 or len(candidates) > _SPARSE_FRACTION_THRESHOLD * len(x.ids) * len(
        y.ids
    ):
        return np.nonzero(
            meets_threshold(lambda a, b: a @ b.T, x.values, x.known, y.values, y.known)
        )
    row, column = np.divmod(candidates, len(y.ids))
    is_match = meets_threshold(
        np.vecdot, x.values[row], x.known[row], y.values[column], y.known[column]
    )
    return row[is_match], column[is_match]


def _meets_correlation_threshold(
    least: float,
    min_days: int,
    dot: Callable,
    x: np.ndarray,
    x_known: np.ndarray,
    y: np.ndarray,
    y_known: np.ndarray,
) -> np.ndarray:
    """Check the rows paired by ``dot`` for at least ``min_days`` common days and Pearson correlation above ``least``."""
    days = dot(x_known, y_known)
    x_sum = dot(x, y_known)
    y_sum = dot(x_known, y)
    variance_product = (days * dot(x**2, y_known) - x_sum**2) * (
        days * dot(x_known, y**2) - y_sum**2
    )
    return (days >= min_days) & (
        days * dot(x, y) - x_sum * y_sum > least * np.sqrt(variance_product.clip(0))
    )
