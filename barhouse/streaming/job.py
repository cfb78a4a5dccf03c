"""Base classes for streaming jobs, providing a storage folder, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.dates import utc_now
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.sources.scratch import temporary_scratch


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in one folder and resumes from the checkpoint on restart."""

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the stored tables. Must be idempotent, since Spark replays the micro-batch after a crash."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running at the trigger interval ``every``, e.g. "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def _handle(self, batch: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(self.folder.spark):
            self.apply(batch)


class BarStream(StreamJob):
    """A job that validates bars as of ``today``, defaulting to the UTC date on which each micro-batch runs."""

    def __init__(self, folder: Folder, stocks: DataFrame, today: date | None) -> None:
        super().__init__(folder)
        self.stocks, self.today = stocks, today

    def current_day(self) -> date:
        """Return the as-of date for validation. Later trade dates count as future-dated."""
        return self.today or utc_now().date()

    @staticmethod
    def came_due(output_table: ChangeTable, today: date) -> Column | None:
        """Return a filter for bars that were future-dated at the last write, or None if the date has not advanced."""
        validated_on = date.fromisoformat(
            output_table.changes.head().notes.get("today", today.isoformat())
        )
        return F.col("trade_date") > validated_on if validated_on < today else None


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return a hash bucket number for partitioning tables whose key has no time column."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))
