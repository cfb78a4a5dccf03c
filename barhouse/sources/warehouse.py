"""Warehouse tables under a single root folder, with a lease that allows one writer at a time."""

from contextlib import AbstractContextManager
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from barhouse import schemas
from barhouse.functions.dates import month_number, utc_date
from barhouse.schemas import FACT_KEY, RAW_KEY
from barhouse.sources.files import Folder
from barhouse.sources.lease import LEASE_TTL, Lease
from barhouse.sources.stored_table import StoredTable


class Warehouse:
    """All stored tables. Bars and logs are partitioned by month to limit what a daily run rewrites."""

    def __init__(
        self, spark: SparkSession, path: str, lease_ttl: timedelta = LEASE_TTL
    ) -> None:
        root = Folder(spark, path)
        trade_month = month_number("trade_date")
        run_month = month_number(utc_date("run_started_at"))
        check_month = month_number(utc_date("checked_at"))

        self.spark, self.path = spark, path
        self._lease = Lease(root / "leases", lease_ttl)
        table = partial(StoredTable, guard=self._lease.verify)
        self.raw = table(root / "raw", schemas.RAW_PRICES, RAW_KEY, trade_month, "id")
        self.prices = table(
            root / "prices", schemas.PRICES, FACT_KEY, trade_month, "price_id"
        )
        self.metrics = table(root / "metrics", schemas.METRICS, FACT_KEY, trade_month)
        self.stocks = table(
            root / "stocks", schemas.STOCKS, ["symbol"], id_column="stock_id"
        )
        self.watchlist = table(
            root / "watchlist",
            schemas.WATCHLIST,
            ["user_id", "stock_id"],
            id_column="watchlist_id",
        )
        self.run_log = table(
            root / "run_log", schemas.RUN_LOG, ["batch_id"], run_month, "log_id"
        )
        self.check_log = table(
            root / "check_log",
            schemas.CHECK_LOG,
            partition=check_month,
            id_column="check_id",
        )
        self.withheld = table(root / "withheld", schemas.WITHHELD_PRICES, FACT_KEY)
        self.quarantine = table(root / "quarantine", schemas.QUARANTINE, RAW_KEY)
        self.rejected_listings = table(
            root / "rejected_listings", schemas.REJECTED_LISTINGS
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return all tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, StoredTable)
        }

    def create_tables(self) -> None:
        """Create the tables that do not exist yet."""
        for table in self.tables().values():
            table.create()

    def exclusive(
        self, take_over: bool = False, wait: timedelta = timedelta(0)
    ) -> AbstractContextManager:
        """Return a context manager that holds the write lease. See ``Lease.held``."""
        return self._lease.held(take_over, wait)
