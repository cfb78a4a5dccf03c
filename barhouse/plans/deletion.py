"""Cascading deletes of stocks and the rows that reference them."""

from pyspark.sql import DataFrame

from barhouse.operators.joins import salted_join
from barhouse.plans.reports import StepListener, log_step
from barhouse.sources.scratch import materialise, temporary_scratch
from barhouse.sources.stored_table import StoredTable
from barhouse.sources.warehouse import Warehouse


def delete_stocks(
    warehouse: Warehouse, stocks: DataFrame, on_step: StepListener = log_step
) -> None:
    """Delete registered stocks by ``stock_id``, along with their watchlist entries, metrics and prices.

    The stock table is processed last, so an interrupted run leaves no orphan rows and a rerun completes
    the deletion. Raw bars and rows with unregistered IDs are kept.
    """
    with warehouse.exclusive(), temporary_scratch(warehouse.spark):
        registered_ids = (
            warehouse.stocks.read()
            .select("stock_id")
            .join(stocks, "stock_id", "left_semi")
        )
        stock_ids = materialise(registered_ids, "retired-stocks")
        for name in ("watchlist", "metrics", "withheld", "prices", "stocks"):
            _delete_from(warehouse.tables()[name], stock_ids)
            on_step(name)


def _delete_from(table: StoredTable, ids: DataFrame) -> None:
    """Delete the rows with the given stock IDs, rewriting only the affected partitions."""
    matching_rows = salted_join(table.read(), ids, ["stock_id"], table.key, "left_semi")
    if partitions := table.partitions_of(matching_rows):
        table.overwrite(
            salted_join(
                table.read(partitions), ids, ["stock_id"], table.key, "left_anti"
            ),
            partitions,
        )
