"""Skew-tolerant DataFrame helpers that avoid collisions with the caller's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.columns import unique_column_name
from barhouse.operators.ordering import with_position
from barhouse.session import shuffle_partitions
from barhouse.sources.scratch import materialise

BROADCAST_BYTES_SETTING = "spark.barhouse.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    spread_by: Column,
    may_broadcast: bool = True,
) -> DataFrame:
    """Add the lookup's ``value`` as ``output_col`` using a null-safe left join on ``key``.

    ``lookup`` has one row per ``key``, with that key's row count in ``df`` as ``weight``. It is broadcast
    if ``may_broadcast`` is set and its measured size is within the limit. Otherwise, hot keys are salted
    by ``spread_by`` in proportion to their row counts. Only the lookup rows of hot keys are replicated.
    """
    lookup = materialise(lookup.select("key", "weight", "value"), "lookup")
    key_col, salt_col, num_salts_col = (
        unique_column_name(df, prefix)
        for prefix in ("lookup_key", "lookup_salt", "lookup_salts")
    )
    key_matches = key.eqNullSafe(F.col(key_col))
    lookup_cols = [F.col("key").alias(key_col), F.col("value").alias(output_col)]
    if may_broadcast and _fits_broadcast_limit(lookup):
        return df.join(
            F.broadcast(lookup.select(*lookup_cols)), key_matches, "left"
        ).drop(key_col)

    total_weight = lookup.agg(F.sum("weight")).first()[0] or 0
    rows_per_partition = max(total_weight / shuffle_partitions(df.sparkSession), 1)
    num_salts = F.greatest(F.ceil(F.col("weight") / rows_per_partition), F.lit(1))
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys = lookup.where(num_salts > 1).select(
        lookup_cols[0], num_salts.alias(num_salts_col)
    )
    with_salt_counts = df.join(F.broadcast(hot_keys), key_matches, "left").drop(key_col)
    salted_lookup = lookup.select(
        *lookup_cols, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(salt_col)
    )
    salt_matches = F.pmod(
        F.xxhash64(spread_by), F.coalesce(num_salts_col, F.lit(1))
    ) == F.col(salt_col)
    return with_salt_counts.join(
        salted_lookup.hint("merge"), key_matches & salt_matches, "left"
    ).drop(key_col, salt_col, num_salts_col)


def with_copy_number(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add a zero-based row number within each ``key`` as ``output_col``."""
    wrapped = df.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = with_position(materialise(wrapped, "serials"), ["key"], ["serial"])
    numbered_row = F.col("row").withField(output_col, F.col("position") - 1)
    return materialise(
        numbered.select(numbered_row.alias("row")).select("row.*"), "numbered"
    )


def _fits_broadcast_limit(lookup: DataFrame) -> bool:
    """Check the JSON size against the broadcast limit, as compressed size is a poor proxy for arrays in memory."""
    (size_bytes,) = lookup.agg(
        F.sum(F.octet_length(F.to_json(F.struct("key", "value"))))
    ).first()
    return (size_bytes or 0) <= int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
