"""Track gaps in data delivery for each symbol as rows arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.dates import DAY_MICROS, micros_between, period_number
from barhouse.schemas import LONG, TEXT, TIMESTAMP, table
from barhouse.settings import GATE_STALE_DAYS
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.streaming.job import StreamJob

GAP_THRESHOLD_MICROS = GATE_STALE_DAYS * DAY_MICROS

ACTIVITY_SCHEMA = table(symbol=TEXT, period=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP)


class DeliveryGapTracker(StreamJob):
    """Stores each symbol's first and last delivery time per tumbling window in ``activity``.

    The window length equals the gap threshold, so a gap cannot fit inside one window and always falls between
    two consecutive rows. Late rows update the streaming aggregation like any other row.
    """

    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.activity = ChangeTable(
            folder / "activity", ACTIVITY_SCHEMA, ["symbol", "period"], F.col("period")
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        grouped = raw.groupBy(
            "symbol", period_number("ingested_at", GAP_THRESHOLD_MICROS).alias("period")
        )
        return grouped.agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )

    def apply(self, batch: DataFrame) -> None:
        self.activity.upsert(batch)

    def silences(self) -> DataFrame:
        """Return all delivery gaps. An ongoing gap is measured up to the latest delivery across all symbols."""
        activity = self.activity.read()
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("symbol").orderBy("period")
        )
        gap_end = F.coalesce("resumed_at", activity.agg(F.max("last_at")).scalar())
        gaps = activity.withColumn("resumed_at", resumed_at).where(
            _is_delivery_gap("last_at", gap_end)
        )
        return gaps.select(
            "symbol", F.col("last_at").alias("silent_from"), "resumed_at"
        )


def _is_delivery_gap(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) > GAP_THRESHOLD_MICROS
