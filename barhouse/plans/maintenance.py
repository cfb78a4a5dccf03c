"""Maintenance of a versioned raw table: compaction, quarantine and batch rollback."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.dates import month_number
from barhouse.operators.joins import salted_join
from barhouse.operators.lineage import compute_rollback_changes
from barhouse.operators.staging import compact_bars, reduce_bar_versions, rejected_bars
from barhouse.schemas import LONG, RAW_KEY, RAW_PRICES, extend
from barhouse.sources.files import Folder
from barhouse.sources.stored_table import StoredTable
from barhouse.sources.warehouse import Warehouse


def versioned_raw_table(folder: Folder) -> StoredTable:
    """Return a raw table that holds every ingested version of each bar."""
    return StoredTable(folder, RAW_PRICES, [*RAW_KEY, "id"], month_number("trade_date"))


def compact(raw: DataFrame, folder: Folder) -> StoredTable:
    """Write the latest version of each bar, with the bar's total number of versions."""
    schema = extend(RAW_PRICES, versions=LONG)
    table = StoredTable(folder, schema, RAW_KEY, month_number("trade_date"))
    table.overwrite(reduce_bar_versions(raw, compact_bars), arranged=True)
    return table


def refresh_quarantine(
    warehouse: Warehouse, raw: DataFrame, stocks: DataFrame, today: date
) -> None:
    """Overwrite the quarantine table with the bars that staging currently rejects, dropping corrected ones."""
    with warehouse.exclusive():
        warehouse.quarantine.overwrite(rejected_bars(raw, stocks, today))


def revert_batches(raw: StoredTable, batches: DataFrame) -> DataFrame:
    """Delete all rows of the given batches and return the changes to bars whose latest version they wrote.

    All versions of a bar share a month partition, so only the affected months are rewritten.
    """
    month = F.trunc("trade_date", "month").alias("trade_date")
    batch_months = raw.read().select("batch_id", month).distinct()
    partitions = raw.partitions_of(batch_months.join(batches, "batch_id"))
    existing_rows = raw.read(partitions)
    remaining_rows = salted_join(
        existing_rows, batches, ["batch_id"], ["id"], "left_anti"
    )
    raw.overwrite(
        raw.arrange(remaining_rows, existing_rows.count()), partitions, arranged=True
    )
    return compute_rollback_changes(existing_rows, batches)
