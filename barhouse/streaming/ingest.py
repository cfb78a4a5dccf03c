"""Streaming ingestion of vendor responses into the raw and clean bar tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.dates import month_number
from barhouse.functions.numbers import zero_if_null
from barhouse.operators.newest import latest_per_key
from barhouse.operators.staging import is_invalid_bar, symbol_ids
from barhouse.schemas import (
    BAR_TYPES,
    DATE,
    DOWNLOAD_ORDER,
    FACT_KEY,
    INT,
    LONG,
    RAW_KEY,
    TEXT,
    TIMESTAMP,
    table,
)
from barhouse.session import run_concurrently
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.sources.scratch import materialise
from barhouse.sources.vendor import deduplicate_downloads, parse_responses
from barhouse.streaming.job import BarStream

_LINEAGE_TYPES = {
    "batch_id": TEXT,
    "download_id": LONG,
    "fetched_at": TIMESTAMP,
    "line_no": INT,
}
RAW_BARS_SCHEMA = table(symbol=TEXT, trade_date=DATE, **BAR_TYPES, **_LINEAGE_TYPES)
CLEAN_BARS_SCHEMA = table(stock_id=LONG, trade_date=DATE, **BAR_TYPES, **_LINEAGE_TYPES)


class IngestStream(BarStream):
    """Upserts a stream of downloads into ``raw`` and publishes the valid bars to ``clean``.

    Rows carry their download lineage, which stops a late-arriving older response from overwriting
    a newer one without looking up stored rows. Seeded rows have no download lineage, so any
    download supersedes them.
    """

    def __init__(
        self, folder: Folder, stocks: DataFrame, today: date | None = None
    ) -> None:
        super().__init__(folder, stocks, today)
        month = month_number("trade_date")
        self.raw = ChangeTable(
            folder / "raw", RAW_BARS_SCHEMA, RAW_KEY, month, DOWNLOAD_ORDER
        )
        self.clean = ChangeTable(
            folder / "clean", CLEAN_BARS_SCHEMA, FACT_KEY, month, DOWNLOAD_ORDER
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize both tables from a raw snapshot with one version of each bar."""
        self.raw.upsert(
            snapshot.withColumns(dict.fromkeys(DOWNLOAD_ORDER, F.lit(None)))
        )
        self._publish(self.raw.read())

    def apply(self, batch: DataFrame) -> None:
        bars = parse_responses(deduplicate_downloads(batch)).select(
            *RAW_BARS_SCHEMA.names
        )
        bars = materialise(
            latest_per_key(bars, RAW_KEY, DOWNLOAD_ORDER), "arrived-bars"
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.raw.upsert(bars),
            lambda: self._publish(bars),
        )

    def _publish(self, bars: DataFrame) -> None:
        """Upsert bars into ``clean``. An invalid bar becomes a delete, as it supersedes the previous valid version."""
        today = self.current_day()
        if (needs_revalidation := self.came_due(self.clean, today)) is not None:
            bars = latest_per_key(
                bars.unionByName(self.raw.read().where(needs_revalidation)),
                RAW_KEY,
                DOWNLOAD_ORDER,
            )
        tracked_bars = bars.join(symbol_ids(self.stocks), "symbol").withColumn(
            "volume", zero_if_null("volume")
        )
        self.clean.upsert(
            tracked_bars, deleted=is_invalid_bar(today), today=today.isoformat()
        )
