"""Atomic writes and upserts for plain Parquet tables.

Spark's Parquet tables do not support ``MERGE``, and overwriting partitions in place exposes partial
results to readers. Each write therefore goes to a new folder, and a small versioned commit file then
lists the folders in each partition. Only the partitions affected by a write are read and rewritten.
Data files are never deleted, so an existing DataFrame keeps reading the snapshot it was created from.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.session import tasks_for
from barhouse.sources.files import Folder
from barhouse.sources.inputs import single_row
from barhouse.sources.scratch import CODEC, materialise

_PART = "part"
# Maximum number of writes a partition may accumulate before it is compacted.
MAX_PIECES = 8


class ConcurrentWriteError(RuntimeError):
    """Raised on a conflict with another writer. No data from the rejected write is visible."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data folders by partition, the changed partitions and the commit metadata.

    ``earlier_ids`` is the high-water mark of surrogate ids across all previous snapshots.
    """

    version: int = 0
    folders: Mapping[int, Sequence[str]] = field(default_factory=dict)
    changed: Sequence[int] = ()
    notes: Mapping[str, object] = field(default_factory=dict)
    earlier_ids: int = 0


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table with a declared schema.

    ``partition`` is an integer expression that must be constant for a given key. ``id_column`` names a
    surrogate id: rows written without one are assigned unique ids above any previously stored.
    ``guard`` is a pre-commit hook that can abort the commit by raising.

    Writes rebalance rows into evenly sized files. Pass ``arranged`` to skip that shuffle when the input is
    already in well-sized tasks; each task then writes one file per table partition it has rows for.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str] = ()
    partition: Column | None = None
    id_column: str | None = None
    guard: Callable[[], None] | None = None

    def head(self) -> Commit:
        """Return the latest commit, or an empty version 0 if the table does not exist."""
        names = self._commits.names()
        return self._load_commit(names[-1]) if names else Commit()

    def commits_after(self, version: int) -> list[Commit]:
        """Return the commits after ``version``, oldest first."""
        commit_names = (
            name for name in self._commits.names() if name > _commit_name(version)
        )
        return [self._load_commit(name) for name in commit_names]

    def is_empty(self) -> bool:
        """Return whether the table is empty, without reading any data files."""
        return not self.head().folders

    def read(
        self, partitions: Iterable[int] | None = None, snapshot: Commit | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) from a snapshot (default: the latest)."""
        spark = self.folder.spark
        data_dir = self.folder / "data"
        folders = (snapshot or self.head()).folders
        selected_partitions = folders if partitions is None else sorted(set(partitions))
        paths = [
            (data_dir / name).path
            for partition in selected_partitions
            for name in folders.get(partition, ())
        ]
        if not paths:
            return single_row(spark, self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def months_from(self, day: date) -> list[int]:
        """Return the partitions that may contain dates on or after ``day``. Assumes monthly partitioning."""
        return [
            month
            for month in self.head().folders
            if month >= day.year * 100 + day.month
        ]

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows`` in sorted order."""
        if self.partition is None:
            return [] if rows.isEmpty() else [0]
        return sorted(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )

    def arrange(self, rows: DataFrame, count: int) -> DataFrame:
        """Range-partition ``rows``, sizing tasks by estimated ``count`` rather than bytes. Evaluates them twice."""
        range_columns = (
            [*self.key] if self.partition is None else [self.partition, *self.key]
        )
        return rows.repartitionByRange(
            tasks_for(rows.sparkSession, count), *range_columns
        )

    def highest_id(self) -> int:
        """Return the surrogate id high-water mark, reading only the partitions changed by the last commit."""
        head = self.head()
        if self.id_column is None or head.folders.keys().isdisjoint(head.changed):
            return head.earlier_ids
        latest_max_id = (
            self.read(head.changed, head).agg(F.max(self.id_column)).first()[0]
        )
        return max(head.earlier_ids, latest_max_id)

    def unused_folders(self) -> list[str]:
        """List the folders of replaced partitions and uncommitted writes, for a retention job to delete."""
        data_dir = self.folder / "data"
        referenced_folders = {
            name for names in self.head().folders.values() for name in names
        }
        all_folders = (
            name
            for write_id in data_dir.names()
            for name in self._written(write_id).values()
        )
        return [
            (data_dir / name).path
            for name in all_folders
            if name not in referenced_folders
        ]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.head().version == 0:
            self._save_commit(Commit(version=1))

    def append(
        self, rows: DataFrame, *, arranged: bool = False, **metadata: object
    ) -> list[int]:
        """Append rows without checking for duplicate keys, and return the affected partitions."""
        return self._write(self.head(), rows, [], metadata, arranged)

    def accumulate(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        **metadata: object,
    ) -> list[int]:
        """Append rows, then apply ``compact`` to the partitions with more than ``MAX_PIECES`` writes."""
        affected_partitions = self.append(rows, **metadata)
        if fragmented := [
            partition
            for partition, names in self.head().folders.items()
            if len(names) > MAX_PIECES
        ]:
            self.overwrite(compact(self.read(fragmented)), fragmented, **metadata)
        return affected_partitions

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[int] | None = None,
        *,
        arranged: bool = False,
        **metadata: object,
    ) -> None:
        """Overwrite the whole table, or only the given partitions."""
        head = self.head()
        self._write(
            head,
            rows,
            head.folders if partitions is None else partitions,
            metadata,
            arranged,
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        arranged: bool = False,
        **metadata: object,
    ) -> list[int]:
        """Rewrite the partitions affected by ``rows`` as ``combine(existing, rows)`` and return them.

        ``rows`` is evaluated twice, so materialise it first if it is expensive to compute.
        """
        head = self.head()
        partitions = self.partitions_of(rows) if head.folders else []
        return self._write(
            head,
            combine(self.read(partitions, head), rows),
            partitions,
            metadata,
            arranged,
        )

    def upsert(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        *,
        arranged: bool = False,
        **metadata: object,
    ) -> None:
        """Insert new keys and update existing ones. Nulls overwrite existing values, and no rows are deleted.

        ``rows`` must be unique by key. Existing rows retain their id and the columns in ``keep``.
        """
        if self.is_empty():
            self.append(rows, arranged=arranged, **metadata)
        else:
            self.merge(
                rows,
                lambda existing, updates: self._overlay(existing, updates, keep),
                arranged=True,
                **metadata,
            )

    def supersede(
        self, rows: DataFrame, keys_df: DataFrame, **metadata: object
    ) -> None:
        """Bulk-upsert pre-partitioned rows that replace most existing ones in full, including their ids.

        ``keys_df`` is a cheap source of just the keys in ``rows``. Anti-joining on it first means the replaced
        rows need not be shuffled, and the new rows never are.
        """
        head, join_keys = self.head(), list(self.key)
        affected_partitions = self.partitions_of(keys_df) if head.folders else []
        if affected_partitions:
            existing = self.read(affected_partitions, head)
            retained_keys = materialise(
                existing.select(join_keys).join(keys_df, join_keys, "left_anti"),
                "staying-keys",
            )
            retained = existing.join(
                retained_keys,
                [existing[key].eqNullSafe(retained_keys[key]) for key in join_keys],
                "left_semi",
            )
            rows = self._conform(rows).unionByName(retained.hint("rebalance"))
        self._write(head, rows, affected_partitions, metadata, arranged=True)

    @property
    def _commits(self) -> Folder:
        return self.folder / "commits"

    def _load_commit(self, name: str) -> Commit:
        content = self._commits.read_json(name)
        if content.pop("schema") != self.schema.simpleString():
            raise ValueError(f"{self.folder.path} was written with another schema")
        content["folders"] = {
            int(partition): names for partition, names in content["folders"].items()
        }
        return Commit(**content)

    def _save_commit(self, commit: Commit) -> None:
        if self.guard:
            self.guard()
        content = {"schema": self.schema.simpleString(), **asdict(commit)}
        if not self._commits.create_json(_commit_name(commit.version), content):
            raise ConcurrentWriteError(
                f"{self.folder.path} changed while it was being written"
            )

    def _write(
        self,
        base: Commit,
        rows: DataFrame,
        replaced_partitions: Iterable[int],
        metadata: dict,
        arranged: bool = False,
    ) -> list[int]:
        write_id, replaced_partitions, highest_id = (
            uuid4().hex,
            set(replaced_partitions),
            self.highest_id(),
        )
        writer = self._laid_out(rows, highest_id, arranged).write.partitionBy(_PART)
        writer.parquet((self.folder / "data" / write_id).path, compression=CODEC)

        new_folders = self._written(write_id)
        folders = {
            partition: [*names]
            for partition, names in base.folders.items()
            if partition not in replaced_partitions
        }
        for partition, name in new_folders.items():
            folders.setdefault(partition, []).append(name)
        changed_partitions = sorted(replaced_partitions | set(new_folders))
        self._save_commit(
            Commit(base.version + 1, folders, changed_partitions, metadata, highest_id)
        )
        return changed_partitions

    def _written(self, write_id: str) -> dict[int, str]:
        prefix = f"{_PART}="
        names = (
            name
            for name in (self.folder / "data" / write_id).names()
            if name.startswith(prefix)
        )
        return {int(name.removeprefix(prefix)): f"{write_id}/{name}" for name in names}

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.id_column and self.id_column not in rows.columns:
            rows = rows.withColumn(self.id_column, F.lit(None))
        return rows.select(*self.schema.names).to(self.schema)

    def _laid_out(self, rows: DataFrame, highest_id: int, arranged: bool) -> DataFrame:
        """Rebalance for even file sizes despite partition skew, sort by key for row-group skipping, and assign ids."""
        rows = self._conform(rows).withColumn(
            _PART, F.lit(0) if self.partition is None else self.partition
        )
        if self.partition is not None and not arranged:
            rows = rows.hint("rebalance", _PART)
        rows = rows.sortWithinPartitions(_PART, *self.key)
        if self.id_column is None:
            return rows
        # Assign ids after the last shuffle so that a retried task cannot duplicate another task's ids.
        generated_id = F.monotonically_increasing_id() + (highest_id + 1)
        return rows.withColumn(self.id_column, F.coalesce(self.id_column, generated_id))

    def _overlay(
        self, existing: DataFrame, rows: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        old_df = existing.select(*self.key, F.struct(*value_columns).alias("old"))
        new_df = self._conform(rows).select(
            *self.key, F.struct(*value_columns).alias("new")
        )

        def merge_column(name: str) -> Column:
            preferred, fallback = (
                ("old", "new") if name in (*keep, self.id_column) else ("new", "old")
            )
            return F.coalesce(preferred, fallback)[name].alias(name)

        return old_df.join(new_df, list(self.key), "full").select(
            *self.key, *map(merge_column, value_columns)
        )


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
