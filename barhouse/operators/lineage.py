"""Audit queries over the versioned raw table: bar version history and batch lineage."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.dates import HOUR_MICROS, micros_between
from barhouse.functions.numbers import quotient, zero_if_null
from barhouse.operators.joins import salted_join
from barhouse.operators.newest import latest_row_struct
from barhouse.operators.ordering import OrderedRows
from barhouse.operators.staging import (
    is_valid_bar,
    newest_bars,
    reduce_bar_versions,
    symbol_ids,
)
from barhouse.schemas import BAR_FIELDS, LANDING_ORDER, RAW_KEY
from barhouse.settings import STUCK_RUN_HOURS
from barhouse.sources.scratch import materialise


def version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with a validity interval and ``deliveries`` count per version.

    Reloading identical values extends the current version; reverting to earlier values starts a new one.
    """
    values = F.struct(*BAR_FIELDS)
    version_start = F.struct("ingested_at", "position")
    deliveries = OrderedRows.of(raw, RAW_KEY, LANDING_ORDER).scan(values)
    versions = deliveries.where(~values.eqNullSafe(F.col("previous")))
    versions = versions.with_columns(
        {"start": version_start, "delivered": F.col("group_size")}
    )
    next_start = F.coalesce("following.position", F.col("delivered") + 1)
    return versions.scan(F.col("start")).rows.select(
        *RAW_KEY,
        F.col("position").alias("version_no"),
        *BAR_FIELDS,
        "batch_id",
        F.col("ingested_at").alias("valid_from"),
        F.col("following.ingested_at").alias("valid_to"),
        (next_start - F.col("start.position")).alias("deliveries"),
    )


def find_bad_batches(run_log: DataFrame) -> DataFrame:
    """Return the batch IDs of failed or unfinished runs."""
    return run_log.where(F.col("status").isin("FAILED", "RUNNING")).select("batch_id")


def compute_rollback_changes(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the effect of rolling back ``batches`` on each bar whose latest version came from one of them.

    The bar is restored to its latest remaining version, or deleted if none remains.
    """
    removed = batches.select("batch_id", F.lit(True).alias("removed"))
    marked = salted_join(raw, removed, ["batch_id"], ["id"], "left")
    removed_batch = F.when(F.col("removed"), F.col("batch_id")).alias("batch_id")
    marked = materialise(
        marked.select(*RAW_KEY, *LANDING_ORDER, *BAR_FIELDS, removed_batch, "removed"),
        "marked-bars",
    )
    current = latest_row_struct(["id", "batch_id", "removed"], LANDING_ORDER).alias(
        "current"
    )
    fallback = latest_row_struct(
        ["id", *BAR_FIELDS], LANDING_ORDER, among=F.isnull("removed")
    ).alias("other")
    versions = reduce_bar_versions(
        marked, lambda df, key_cols: df.groupBy(*key_cols).agg(current, fallback)
    )
    return versions.where("current.removed").select(
        *RAW_KEY,
        F.col("current.id").alias("removed_id"),
        F.col("current.batch_id").alias("removed_batch_id"),
        F.when(F.isnull("other"), "deleted").otherwise("restored").alias("outcome"),
        F.col("other.id").alias("restored_id"),
        *(f"other.{name}" for name in BAR_FIELDS),
    )


def trace_batches(
    run_log: DataFrame, raw: DataFrame, stocks: DataFrame, today: date
) -> DataFrame:
    """Count the superseded, clean and rejected rows of every logged or landed batch."""
    landed_stats = raw.groupBy("batch_id").agg(
        F.count("*").alias("rows_landed"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )
    is_clean = is_valid_bar(today) & F.isnotnull("stock_id")
    current_stats = (
        newest_bars(raw)
        .join(symbol_ids(stocks), "symbol", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rows_current"), F.count_if(is_clean).alias("rows_clean")
        )
    )
    return (
        run_log.join(
            landed_stats.join(current_stats, "batch_id", "left"), "batch_id", "full"
        )
        .fillna(0, ["rows_landed", "rows_current", "rows_clean"])
        .select(
            "batch_id",
            "status",
            F.col("rows_inserted").alias("rows_logged"),
            "rows_landed",
            (F.col("rows_landed") - F.col("rows_current")).alias("rows_superseded"),
            "rows_clean",
            (F.col("rows_current") - F.col("rows_clean")).alias("rows_rejected"),
            "first_trade_date",
            "last_trade_date",
        )
    )


def unfinished_runs(run_log: DataFrame, raw: DataFrame, now: datetime) -> DataFrame:
    """Return runs still RUNNING after ``STUCK_RUN_HOURS``, with their landed and current row counts."""
    is_overdue = F.col("run_started_at") < now - timedelta(hours=STUCK_RUN_HOURS)
    stuck_runs = run_log.where((F.col("status") == "RUNNING") & is_overdue)
    landed_stats = raw.groupBy("batch_id").agg(F.count("*").alias("rows_landed"))
    current_stats = (
        newest_bars(raw).groupBy("batch_id").agg(F.count("*").alias("rows_current"))
    )
    hours_open = quotient(micros_between("run_started_at", F.lit(now)), HOUR_MICROS)
    return stuck_runs.join(
        landed_stats.join(current_stats, "batch_id", "left"), "batch_id", "left"
    ).select(
        "log_id",
        "batch_id",
        "run_started_at",
        hours_open.alias("hours_open"),
        zero_if_null("rows_landed"),
        zero_if_null("rows_current"),
    )
