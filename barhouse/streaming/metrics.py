"""Incrementally update metrics as new, late and corrected bars arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.dates import month_number
from barhouse.operators.incremental import (
    stage_bars_around_changes,
    change_points,
    recomputed_metrics,
)
from barhouse.operators.staging import is_invalid_bar, newest_bars
from barhouse.schemas import (
    BAR_TYPES,
    DATE,
    FACT_KEY,
    LONG,
    METRIC_TYPES,
    RAW_KEY,
    TEXT,
    TIMESTAMP,
    table,
)
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.sources.stored_table import StoredTable
from barhouse.streaming.job import BarStream

LANDED_BARS_SCHEMA = table(
    symbol=TEXT, trade_date=DATE, **BAR_TYPES, ingested_at=TIMESTAMP, id=LONG
)
LIVE_METRICS_SCHEMA = table(stock_id=LONG, trade_date=DATE, **METRIC_TYPES)


class MetricsStream(BarStream):
    """Keeps ``metrics`` equal to a full rebuild from all raw rows seen so far.

    Each micro-batch recomputes only the affected stocks, around the changed dates. Unlike the
    warehouse metrics table, this one deletes a bar's row when the bar becomes invalid.
    """

    def __init__(
        self, folder: Folder, stocks: DataFrame, today: date | None = None
    ) -> None:
        super().__init__(folder, stocks, today)
        month = month_number("trade_date")
        self.bars = StoredTable(folder / "bars", LANDED_BARS_SCHEMA, RAW_KEY, month)
        self.metrics = ChangeTable(
            folder / "metrics", LIVE_METRICS_SCHEMA, FACT_KEY, month
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return raw.select(*LANDED_BARS_SCHEMA.names)

    def apply(self, batch: DataFrame) -> None:
        self.bars.accumulate(batch, newest_bars)
        today, changed_bars = self.current_day(), batch
        if (needs_revalidation := self.came_due(self.metrics, today)) is not None:
            changed_bars = batch.unionByName(self.bars.read().where(needs_revalidation))
        changes = change_points(changed_bars, self.stocks, today)
        staged_bars = stage_bars_around_changes(
            self.bars.read, changes, today, versioned=True
        )

        invalid_keys = batch.where(is_invalid_bar(today)).select(*RAW_KEY).distinct()
        deletes = invalid_keys.join(changes, "symbol").join(
            staged_bars, list(FACT_KEY), "left_anti"
        )
        updates = recomputed_metrics(staged_bars).unionByName(
            deletes.select(*FACT_KEY), allowMissingColumns=True
        )
        self.metrics.upsert(updates, deleted=F.isnull("close"), today=today.isoformat())
