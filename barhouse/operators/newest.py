"""Top-N and latest-row selection per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position_col``.

    Spark pushes a rank filter of up to 1000 rows down to a map-side limit, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(position_col, row_number).where(F.col(position_col) <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. The limit is applied before the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", row_number)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the greatest ``order_by`` values. Nulls rank lowest."""
    descending = [F.desc(name) for name in order_by]
    return top_n_per_group(df, key_cols, descending, 1, "_age").drop("_age")


def latest_row_struct(
    columns: Sequence[str], order_by: Sequence[str], among: Column | None = None
) -> Column:
    """Build an aggregate returning a struct of ``columns`` from the row with the greatest ``order_by`` values.

    If ``among`` is given, only rows matching that predicate are considered; the result is null if none match.
    """
    sort_key = F.struct(*order_by)
    return F.max_by(
        F.struct(*columns), sort_key if among is None else F.when(among, sort_key)
    )
