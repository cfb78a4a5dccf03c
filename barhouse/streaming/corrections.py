"""Raise and retract alerts for significant vendor revisions to close prices as rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.dates import month_number
from barhouse.functions.numbers import percent_change, zero_if_null
from barhouse.operators.staging import symbol_ids
from barhouse.schemas import (
    DATE,
    FACT_KEY,
    LANDING_ORDER,
    LONG,
    PRICE,
    RAW_KEY,
    TIMESTAMP,
    WIDE_PERCENT,
    table,
)
from barhouse.session import state_on_disk
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.sources.scratch import materialise
from barhouse.streaming.job import StreamJob

ALERT_THRESHOLD_PERCENT = 1

ALERTS_SCHEMA = table(
    stock_id=LONG,
    trade_date=DATE,
    first_close=PRICE,
    latest_close=PRICE,
    revision_pct=WIDE_PERCENT,
    corrected_at=TIMESTAMP,
    watchers=LONG,
)


class CorrectionAlertStream(StreamJob):
    """Maintains ``alerts`` for bars whose first and latest positive closes differ by more than the threshold.

    The closes are tracked by a streaming aggregation, so each micro-batch re-evaluates only its own bars.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, stocks: DataFrame, watchlist: DataFrame) -> None:
        super().__init__(folder)
        watcher_counts = watchlist.groupBy("stock_id").agg(
            F.count("*").alias("watchers")
        )
        self.watched = materialise(
            symbol_ids(stocks).join(watcher_counts, "stock_id", "left"), "watchers"
        )
        self.alerts = ChangeTable(
            folder / "alerts", ALERTS_SCHEMA, FACT_KEY, month_number("trade_date")
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with on-disk state, since one row per bar ever seen outgrows the default on-heap store."""
        with state_on_disk(self.folder.spark):
            return super().start(*streams, every=every)

    def prepare(self, raw: DataFrame) -> DataFrame:
        version = F.struct(*LANDING_ORDER, "close")
        grouped = raw.where(F.col("close") > 0).groupBy(*RAW_KEY)
        return grouped.agg(
            F.min(version).alias("first"), F.max(version).alias("latest")
        )

    def apply(self, batch: DataFrame) -> None:
        reloaded_bars = materialise(
            batch.where(F.col("first") != F.col("latest")), "reloaded-bars"
        )
        first_close = F.col("first.close")
        latest_close = F.col("latest.close")
        alerts = reloaded_bars.join(self.watched, "symbol").withColumns(
            {
                "first_close": first_close,
                "latest_close": latest_close,
                "revision_pct": percent_change(latest_close, first_close, WIDE_PERCENT),
                "corrected_at": F.col("latest.ingested_at"),
                "watchers": zero_if_null("watchers"),
            }
        )
        self.alerts.upsert(
            alerts,
            deleted=F.abs(latest_close - first_close) * 100
            <= first_close * ALERT_THRESHOLD_PERCENT,
        )
