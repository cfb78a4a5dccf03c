"""A merge-on-read keyed table for streams, whose micro-batches are too frequent to rewrite monthly partitions.

Writes append changes, reads select the latest row per key, and a partition is compacted after it
accumulates several writes. Update cost therefore scales with batch size rather than table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.operators.newest import latest_per_key
from barhouse.schemas import BOOLEAN, LONG, extend
from barhouse.sources.files import Folder
from barhouse.sources.stored_table import StoredTable


class ChangeTable:
    """A change log that resolves each key to its latest row by ``order``, breaking ties by latest write."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        partition: Column,
        order: Sequence[str] = (),
    ) -> None:
        self.schema = schema
        self.key = key
        self.order = order
        change_schema = extend(schema, revision=LONG, is_live=BOOLEAN)
        self.changes = StoredTable(folder, change_schema, key, partition)

    def upsert(
        self, rows: DataFrame, deleted: Column | bool = False, **metadata: object
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows where ``deleted`` is true become tombstones."""
        revision = F.lit(self.changes.head().version)
        changes_df = rows.withColumns(
            {"revision": revision, "is_live": ~F.lit(deleted)}
        )
        self.changes.accumulate(changes_df, self._newest, **metadata)

    def read(self) -> DataFrame:
        """Return the current rows. Partitions unchanged since compaction are read without a shuffle."""
        snapshot = self.changes.head()
        compacted_partitions = {
            partition
            for partition, names in snapshot.folders.items()
            if len(names) == 1
        }
        deduplicated_df = self._newest(
            self.changes.read(snapshot.folders.keys() - compacted_partitions, snapshot)
        )
        latest_df = self.changes.read(compacted_partitions, snapshot).unionByName(
            deduplicated_df
        )
        return latest_df.where("is_live").select(*self.schema.names)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.key, [*self.order, "revision"])
