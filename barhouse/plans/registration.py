"""Register new instruments in the stock table. Existing symbols are never updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import utc_now
from barhouse.operators.constraints import listing_rules
from barhouse.operators.newest import top_n_per_group
from barhouse.plans.reports import logger
from barhouse.sources.warehouse import Warehouse


def register_stocks(warehouse: Warehouse, stocks: DataFrame) -> None:
    """Insert the stocks whose exact symbol is not yet registered.

    The supplied ``stock_id`` values are kept if the table is empty; otherwise new IDs are generated.
    The write is skipped if there is nothing to insert.
    """
    with warehouse.exclusive():
        if warehouse.stocks.is_empty():
            warehouse.stocks.append(stocks)
            return
        new_stocks = stocks.drop("stock_id").join(
            warehouse.stocks.read(), "symbol", "left_anti"
        )
        if not new_stocks.isEmpty():
            warehouse.stocks.append(new_stocks, only_added=True)


def register_listings(warehouse: Warehouse, listings: DataFrame) -> None:
    """Register each new symbol's first valid listing as an active stock.

    Listings that violate a constraint are written to ``rejected_listings`` with the reason.
    """
    checked_listings = listings.withColumn(
        "reason", first_matching_rule(listing_rules())
    )
    first_listings = top_n_per_group(
        checked_listings.where(F.isnull("reason")), ["symbol"], ["listing_id"], 1
    )
    new_stocks = first_listings.withColumns(
        {"is_active": F.lit(True), "created_at": F.lit(utc_now())}
    )
    with warehouse.exclusive():
        warehouse.rejected_listings.overwrite(
            checked_listings.where(F.isnotnull("reason"))
        )
        register_stocks(warehouse, new_stocks)
        logger.info(
            "%d listings were rejected", warehouse.rejected_listings.read().count()
        )
