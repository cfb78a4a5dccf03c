"""Skew-aware row numbering and lag/lead for groups of any size.

A window processes each group in a single task. That is fine for a stock's clean bars (at most one per
day), but not for a user's requests, a bar's versions or a whole table. This module samples the data
to find groups too large for one task and range-partitions them into slices. Windows run per slice,
and one summary row per slice propagates counts and first/last values across slice boundaries. Sampling
affects only the partitioning, never the result. If no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barhouse.session import shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.barhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SAMPLES_PER_SLICE = 32

_SLICE = "_slice"
# The default format drops microseconds, so all bounds within one millisecond would sort before its rows.
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True, eq=False)
class OrderedRows:
    """Rows in ascending ``order`` within each ``group``. The sort key must be unique within a group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    in_cut_group: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedRows:
        """Sample ``df`` and range-partition its oversized groups. Empty ``group_cols`` gives a global ordering."""
        sort_cols = [
            F.col(col) if isinstance(col, str) else col
            for col in (*group_cols, *order_by)
        ]
        sort_key = F.struct(
            *(col.alias(f"part_{n}") for n, col in enumerate(sort_cols))
        )
        group_hash = F.xxhash64(F.lit(0), *group_cols)
        keys = df.select(group_hash.alias("group_hash"), sort_key.alias("sort_key"))

        bounds_json, num_bounds, skewed_groups = _sample_range_bounds(keys)
        bounds = F.from_json(
            F.lit(bounds_json), ArrayType(keys.schema["sort_key"].dataType), _EXACT_JSON
        )
        in_skewed_group = group_hash.isin(skewed_groups) if group_cols else F.lit(True)
        slice_id = F.when(
            in_skewed_group, _find_range_index(bounds, num_bounds, sort_key)
        ).otherwise(0)
        sliced = df.withColumn(_SLICE, slice_id)
        return cls(
            sliced, group_cols, order_by, in_skewed_group if num_bounds else None
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice column."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``. Slice assignments are preserved, so no extra shuffle is needed."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, columns: dict[str, Column]) -> OrderedRows:
        """Add columns, for example to preserve ``scan`` results that the next scan would overwrite."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, lag_lead_col: Column | None = None) -> OrderedRows:
        """Set the columns ``position`` (1-based), ``group_size``, ``previous`` and ``following``.

        The last two are the lag and lead of ``lag_lead_col``, and are null at group boundaries.
        """
        value_df = self.sliced.withColumn(
            "_value", F.struct(F.lit(lag_lead_col).alias("value"))
        )
        slice_window = Window.partitionBy(*self.group, _SLICE)
        ordered_window = slice_window.orderBy(*self.order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed_df = value_df.withColumns(
            {
                "position": F.row_number().over(ordered_window).cast("long"),
                "group_size": F.count("*").over(unbounded_window),
                "previous": F.lag("_value").over(ordered_window),
                "following": F.lead("_value").over(ordered_window),
            }
        )
        if self.in_cut_group is not None:
            windowed_df = self._carry_across_cuts(value_df, windowed_df)
        unwrapped = {name: F.col(name)["value"] for name in ("previous", "following")}
        return replace(self, sliced=windowed_df.withColumns(unwrapped).drop("_value"))

    def _carry_across_cuts(
        self, value_df: DataFrame, windowed_df: DataFrame
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            value_df.where(self.in_cut_group)
            .groupBy(*self.group, _SLICE)
            .agg(
                F.count("*").alias("_rows"),
                F.min_by("_value", sort_key).alias("_first"),
                F.max_by("_value", sort_key).alias("_last"),
            )
        )
        group_window = Window.partitionBy(*self.group)
        ordered_window = group_window.orderBy(_SLICE)
        slice_key = F.struct(*self.group, _SLICE)
        adjustments = summaries.select(
            slice_key.alias("_slice_key"),
            (F.sum("_rows").over(ordered_window) - F.col("_rows")).alias(
                "_rows_before"
            ),
            F.sum("_rows").over(group_window).alias("_group_rows"),
            F.lag("_last").over(ordered_window).alias("_before"),
            F.lead("_first").over(ordered_window).alias("_after"),
        )
        # Safe to broadcast: about one range bound per shuffle partition, and at most two slices per bound.
        joined = windowed_df.join(
            F.broadcast(adjustments), slice_key == F.col("_slice_key"), "left"
        )
        return joined.withColumns(
            {
                "position": F.col("position") + F.coalesce("_rows_before", F.lit(0)),
                "group_size": F.coalesce("_group_rows", "group_size"),
                "previous": F.coalesce("previous", "_before"),
                "following": F.coalesce("following", "_after"),
            }
        ).drop(*adjustments.columns)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, sorted ascending by ``order_by``."""
    return (
        OrderedRows.of(df, group_cols, order_by)
        .scan()
        .rows.select(*df.columns, "position")
    )


def descending_sort_key(column: Column | str) -> Column:
    """Return a key that reverses an integer column's sort order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def _sample_range_bounds(keys: DataFrame) -> tuple[str, int, list[int]]:
    """Sample range bounds for oversized groups and return (bounds as JSON, bound count, group hashes)."""
    spark = keys.sparkSession
    row_count = keys.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(min_slice_rows, row_count // shuffle_partitions(spark), 1)
    if row_count <= rows_per_slice:
        return "[]", 0, []
    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    rank = F.row_number().over(Window.partitionBy("group_hash").orderBy("sort_key"))
    sample = keys.sample(fraction=step / rows_per_slice, seed=0).withColumn(
        "rank", rank
    )
    bounds = sample.where(F.col("rank") % step == 0).agg(
        F.to_json(F.sort_array(F.collect_list("sort_key")), _EXACT_JSON),
        F.count("*"),
        F.collect_set("group_hash"),
    )
    return tuple(bounds.first())


def _find_range_index(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``sort_key`` using binary search."""
    strides = F.lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
