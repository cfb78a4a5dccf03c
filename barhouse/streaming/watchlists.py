"""Maintain watchlists from the stream of add and remove requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import salted_join
from barhouse.schemas import INT, WATCHLIST, extend
from barhouse.serving.watch_requests import (
    ENTRY_KEY,
    REQUEST_ORDER,
    is_add,
    filter_watchlist_calls,
)
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.sources.scratch import materialise
from barhouse.streaming.job import StreamJob, hash_bucket

# Precedence among an entry's rows, lowest to highest: an add, an initial entry, any change after a remove.
ADDED, STARTING, CLEARED = range(3)


class WatchlistStream(StreamJob):
    """Maintains ``entries`` as if all requests seen so far had been applied in event-time order.

    The state holds the latest remove and all adds per user and symbol, since a late remove may fall between
    any two adds. Each change carries its precedence, so a micro-batch never has to look up stored entries.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        initial_entries: DataFrame,
        stocks: DataFrame,
        buckets: int = 8,
    ) -> None:
        super().__init__(folder)
        self.families = stocks.groupBy(F.upper("symbol").alias("lookup")).agg(
            F.collect_list("stock_id").alias("ids")
        )
        schema = extend(WATCHLIST, precedence=INT)
        bucket = hash_bucket("user_id", buckets)
        self.entries = ChangeTable(
            folder / "entries", schema, ENTRY_KEY, bucket, ["precedence"]
        )
        if self.entries.changes.head().version == 0:
            (max_id,) = initial_entries.agg(F.zeroifnull(F.max("watchlist_id"))).first()
            self.entries.upsert(
                initial_entries.withColumn("precedence", F.lit(STARTING)),
                first_id=max_id + 1,
            )

    def prepare(self, api_requests: DataFrame) -> DataFrame:
        order_key = F.struct(*REQUEST_ORDER)
        grouped = (
            filter_watchlist_calls(api_requests)
            .where(F.isnotnull("lookup"))
            .groupBy("user_id", "lookup")
        )
        return grouped.agg(
            F.max(F.when(~is_add(), order_key)).alias("removed"),
            F.collect_set(F.when(is_add(), order_key)).alias("adds"),
        )

    def apply(self, batch: DataFrame) -> None:
        first_id = self.entries.changes.head().notes["first_id"]
        has_remove = F.isnotnull("removed")
        first_add = F.array_min(
            F.filter("adds", lambda add: ~has_remove | (add > F.col("removed")))
        )
        net_changes = materialise(
            batch.withColumn("add", first_add).drop("adds"), "request-effects"
        )
        stock_changes = salted_join(
            net_changes, self.families, ["lookup"], ["user_id"]
        ).withColumn("stock_id", F.explode("ids"))

        add_request = F.when(F.col("stock_id") == F.array_min("ids"), F.col("add"))
        # Derive a new entry's ID from the call that added it, so the ID is stable across micro-batches.
        id_offset = 2 * F.abs(add_request["call_id"]) - (
            add_request["call_id"] < 0
        ).cast("long")
        entry_columns = {
            "watchlist_id": first_id + id_offset,
            "added_on": add_request["requested_at"],
            "precedence": F.when(has_remove, CLEARED).otherwise(ADDED),
        }
        self.entries.upsert(
            stock_changes.withColumns(entry_columns),
            deleted=F.isnull("added_on"),
            first_id=first_id,
        )
