"""Skew-aware joins for data with hot keys, such as the market index."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.session import shuffle_partitions

_SALT = "_salt"
# The approx_top_k sketch's count error is a small multiple of (row count / number of tracked keys).
_TRACKED_PER_PARTITION = 16
_MAX_TRACKED = 1_000_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` that has few rows per join key.

    A lookup within the session's broadcast threshold is broadcast without salting. Otherwise, one pass over
    ``facts`` finds the hot keys: those with more rows than an average shuffle partition. Each hot key gets
    one salt bucket per partition's worth of rows, assigned by hashing the ``spread_by`` columns. Only the
    lookup rows for hot keys are replicated.

    Disable ``may_broadcast`` for stored array columns, whose file size is a poor estimate of in-memory size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if may_broadcast and _is_within_broadcast_threshold(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)

    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    if hot_keys := _hot_keys(facts, key_hash):
        salt_counts = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        num_salts = F.when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
        facts = facts.withColumn(_SALT, F.pmod(F.hash(*spread_by), num_salts))
        lookup = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        on = [*on, _SALT]
    return facts.join(
        lookup if may_broadcast else lookup.hint("merge"), list(on), how
    ).drop(_SALT)


def hot_key_filter(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than an average shuffle partition, or None if none do."""
    key_hash = F.xxhash64(*key_cols)
    hot_keys = _hot_keys(df, key_hash)
    return key_hash.isin(*hot_keys) if hot_keys else None


def _hot_keys(facts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to the estimated number of average-sized partitions its rows would fill."""
    num_partitions = shuffle_partitions(facts.sparkSession)
    num_tracked = min(_TRACKED_PER_PARTITION * num_partitions, _MAX_TRACKED)
    top_k = F.call_function(
        "approx_top_k",
        key_hash,
        F.lit(min(num_partitions, num_tracked)),
        F.lit(num_tracked),
    )
    total, key_counts = facts.agg(F.count("*"), top_k).first()
    return {
        key: ceil(count * num_partitions / total)
        for key, count in key_counts
        if count * num_partitions > total
    }


def _is_within_broadcast_threshold(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
