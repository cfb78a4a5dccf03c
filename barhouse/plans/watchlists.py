"""Apply a batch of user add and remove requests to the watchlist table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.serving.watch_requests import (
    ENTRY_KEY,
    compact_requests,
    entry_changes,
    resolve_requests,
)
from barhouse.sources.scratch import materialise, temporary_scratch
from barhouse.sources.warehouse import Warehouse


def update_watchlists(
    warehouse: Warehouse, api_requests: DataFrame, stocks: DataFrame
) -> None:
    """Validate the requests and apply all resulting inserts and deletes in a single write."""
    with warehouse.exclusive(), temporary_scratch(warehouse.spark):
        existing = warehouse.watchlist.read()
        resolved_requests = materialise(
            resolve_requests(api_requests, stocks), "watch-requests"
        )
        changes = entry_changes(existing, compact_requests(resolved_requests), stocks)
        unchanged = existing.join(changes, ENTRY_KEY, "left_anti")
        warehouse.watchlist.overwrite(
            unchanged.unionByName(changes.where(F.isnotnull("added_on")))
        )
