"""Compute each sector's normal range of daily returns by iterative sigma clipping.

Clipping needs only a sector's exact moments and the tails of its distribution. Each Spark pass computes
these for the remaining returns, and a task then runs as many iterations as the tails allow. Clipping uses
integer arithmetic, so a return exactly on a limit is always kept and the tail size never affects the result.
"""

from collections.abc import Iterator
from functools import reduce
from math import isqrt, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.numbers import TICKS_PER_UNIT, to_ticks
from barhouse.operators.joins import salted_join
from barhouse.operators.newest import top_n_per_group
from barhouse.sources.scratch import materialise

CLIP_SIGMAS = 3
# The largest limit for which Spark still applies the top-N filter on the map side.
TAIL_VALUES = 999

_STATE_SCHEMA = """sector string, rounds long, returns long, kept long, lower_limit double, upper_limit double,
    lowest long, highest long, at_rest boolean"""


def compute_sigma_clipped_limits(
    returns: DataFrame, tail_values: int = TAIL_VALUES
) -> DataFrame:
    """Return the converged clipping limits for each sector with at least two returns."""
    value_counts = returns.groupBy(
        "sector", to_ticks("daily_return").alias("ticks")
    ).count()
    histogram = value_counts.withColumns(
        {"rounds": F.lit(0), "returns": F.lit(None).cast("long")}
    )
    states = []
    while not states or not states[-1].where("NOT at_rest").isEmpty():
        histogram = materialise(histogram, "return-histogram")
        states.append(
            materialise(
                _summarise_histograms(histogram, tail_values).mapInArrow(
                    _sigma_clip_batches, _STATE_SCHEMA
                ),
                "limits",
            )
        )
        unconverged = states[-1].where("NOT at_rest")
        with_limits = salted_join(
            histogram.select(*value_counts.columns), unconverged, ["sector"], ["ticks"]
        )
        histogram = with_limits.where("ticks BETWEEN lowest AND highest").select(
            *histogram.columns
        )

    converged = reduce(DataFrame.unionByName, states).where("at_rest AND returns >= 2")
    discarded = (F.col("returns") - F.col("kept")).alias("discarded")
    return converged.select(
        "sector",
        F.col("rounds").cast("int"),
        "kept",
        discarded,
        "lower_limit",
        "upper_limit",
    )


def _summarise_histograms(histogram: DataFrame, tail_values: int) -> DataFrame:
    """Compute the moments and the ``low`` and ``high`` tails of each sector's return histogram."""

    def collect_tail(name: str, order: Column) -> DataFrame:
        tail_bins = top_n_per_group(histogram, ["sector"], [order], tail_values)
        return tail_bins.groupBy("sector").agg(
            F.collect_list(F.array("ticks", "count")).alias(name)
        )

    ticks = F.col("ticks").cast("decimal(10, 0)")
    count = F.col("count").cast("decimal(16, 0)")
    moments = histogram.groupBy("sector", "rounds", "returns").agg(
        F.array(F.sum(count), F.sum(ticks * count), F.sum(ticks * ticks * count)).alias(
            "moments"
        )
    )
    return moments.join(collect_tail("low", F.asc("ticks")), "sector").join(
        collect_tail("high", F.desc("ticks")), "sector"
    )


def _sigma_clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                _sigma_clip_sector(**summary.as_py())
                for summary in batch.to_struct_array()
            ]
        )


def _sigma_clip_sector(
    sector: str, rounds: int, returns: int | None, moments: list, low: list, high: list
) -> dict:
    """Clip until convergence or until a tail is exhausted, in which case more outliers may remain."""
    n, total, sum_squares = map(int, moments)
    returns = returns or n
    tail_counts = dict(low + high)
    lowest, highest = min(tail_counts), max(tail_counts)
    while True:
        scaled_variance = n * sum_squares - total**2
        dof = max(n - 1, 1)
        scaled_margin = isqrt(CLIP_SIGMAS**2 * n * scaled_variance // dof)
        lowest, highest = max(lowest, -((scaled_margin - total) // n)), min(
            highest, (total + scaled_margin) // n
        )
        outliers = [ticks for ticks in tail_counts if not lowest <= ticks <= highest]
        rounds += bool(outliers)
        if not outliers or lowest > max(low)[0] or highest < min(high)[0]:
            break
        for ticks in outliers:
            count = tail_counts.pop(ticks)
            n = n - count
            total = total - count * ticks
            sum_squares = sum_squares - count * ticks**2
    mean = total / n
    margin = CLIP_SIGMAS * sqrt(scaled_variance / (n * dof))
    return {
        "sector": sector,
        "rounds": rounds,
        "returns": returns,
        "kept": n,
        "lower_limit": (mean - margin) / TICKS_PER_UNIT,
        "upper_limit": (mean + margin) / TICKS_PER_UNIT,
        "lowest": lowest,
        "highest": highest,
        "at_rest": not outliers,
    }
