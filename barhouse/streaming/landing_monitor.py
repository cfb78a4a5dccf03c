"""Streaming hourly counts of ingested, late and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import count_rule_matches
from barhouse.functions.dates import month_number, utc_date, utc_hour_start
from barhouse.operators.quality import landing_rules
from barhouse.schemas import LONG, TEXT, TIMESTAMP, table
from barhouse.settings import INCREMENTAL_DAYS
from barhouse.sources.files import Folder
from barhouse.sources.scratch import materialise
from barhouse.sources.stored_table import StoredTable
from barhouse.streaming.job import StreamJob


class LandingMonitor(StreamJob):
    """Counts raw rows per hour and source and upserts the totals into ``counts``.

    The streaming aggregation keeps one small state row per hour and source. Each micro-batch
    emits the full totals for the hours it updates, so the write is idempotent.
    """

    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        days_late = F.datediff(utc_date("ingested_at"), "trade_date")
        self.rules = {**landing_rules(), "backdated": days_late > INCREMENTAL_DAYS}
        schema = table(
            hour_start=TIMESTAMP,
            source=TEXT,
            **dict.fromkeys(["row_count", *self.rules], LONG)
        )
        month = month_number(utc_date("hour_start"))
        self.counts = StoredTable(
            folder / "counts", schema, ["hour_start", "source"], month
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        grouped = raw.groupBy(
            utc_hour_start("ingested_at").alias("hour_start"), "source"
        )
        return grouped.agg(
            F.count("*").alias("row_count"), *count_rule_matches(self.rules)
        )

    def apply(self, batch: DataFrame) -> None:
        self.counts.upsert(materialise(batch, "hourly-counts"))
