"""Tests for stored tables, the write lease and scratch directories."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barhouse.schemas import LONG, TEXT, table
from barhouse.sources import stored_table
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.lease import Lease, RunStopped
from barhouse.sources.scratch import materialise, scratch_folder, temporary_scratch
from barhouse.sources.stored_table import ConcurrentWriteError, StoredTable
from barhouse.sources.warehouse import Warehouse
from tests.support import make_dataframe, values

ITEMS_SCHEMA = table(id=LONG, key=LONG, value=LONG, origin=TEXT)


@pytest.fixture
def items(folder):
    return StoredTable(folder, ITEMS_SCHEMA, ["key"], F.floor(F.col("key") / 10), "id")


def rows(spark, values_by_key, origin="first"):
    return make_dataframe(
        spark,
        ITEMS_SCHEMA,
        [{"key": k, "value": v, "origin": origin} for k, v in values_by_key.items()],
    )


def test_upsert_matches_dict_update_semantics(spark, items):
    rng, expected, origins, ids = Random(2), {}, {}, {}
    for batch_id in map(str, range(4)):
        batch = {rng.randrange(-15, 25): rng.choice([None, 1, 2]) for _ in range(12)}
        items.upsert(rows(spark, batch, batch_id), keep=["origin"])
        expected |= batch
        origins = dict.fromkeys(batch, batch_id) | origins

        stored = values(items.read(), "key", "value", "origin", "id")
        assert [row[:3] for row in stored] == [
            (k, expected[k], origins[k]) for k in sorted(expected)
        ]
        assert all(
            ids.setdefault(key, row_id) == row_id for key, _, _, row_id in stored
        )
        assert len(set(ids.values())) == len(ids)


def test_upsert_rewrites_only_affected_partitions_and_retains_old_files(spark, items):
    items.upsert(rows(spark, {1: 1, 11: 1}))
    first_commit = items.head()
    snapshot = items.read()
    items.upsert(rows(spark, {11: 2}))

    assert (
        items.head().changed == [1]
        and items.head().folders[0] == first_commit.folders[0]
    )
    assert values(snapshot, "key", "value") == [(1, 1), (11, 1)]
    assert items.unused_folders() == [
        f"{items.folder.path}/data/{first_commit.folders[1][0]}"
    ]


def test_overwrite_with_empty_dataframe_clears_partition(spark, items):
    items.append(rows(spark, {1: 1, 11: 1}))
    items.overwrite(rows(spark, {}), [0])
    assert values(items.read(), "key") == [11]


def test_failed_write_leaves_table_unchanged(spark, items):
    items.upsert(rows(spark, {1: 1}))
    failing_expr = F.when(F.col("key") == 30, F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException):
        items.upsert(
            materialise(rows(spark, {1: 2, 30: 2}), "batch").withColumn(
                "value", failing_expr
            )
        )
    assert values(items.read(), "key", "value") == [(1, 1)]


def test_merge_fails_when_concurrent_writer_commits_first(spark, items):
    def merge_with_concurrent_write(existing, incoming):
        items.append(rows(spark, {2: 2}))
        return existing.unionByName(incoming)

    with pytest.raises(ConcurrentWriteError):
        items.merge(rows(spark, {1: 1}), merge_with_concurrent_write)
    assert values(items.read(), "key") == [2]


def test_lease_is_held_by_one_run_at_a_time(spark, tmp_path):
    first, second = (Warehouse(spark, str(tmp_path)) for _ in range(2))

    def acquire_and_release(warehouse, **options):
        with warehouse.exclusive(**options):
            pass

    with first.exclusive():
        acquire_and_release(first)
        with pytest.raises(ConcurrentWriteError):
            acquire_and_release(second)
    acquire_and_release(second)

    with first.exclusive():
        acquire_and_release(second, take_over=True)
        with pytest.raises(ConcurrentWriteError, match="taken over"):
            first.create_tables()


def test_lease_is_renewed_while_held_and_expires_after_run_stops(folder):
    ttl = timedelta(seconds=1)
    with pytest.raises(RunStopped), Lease(folder, ttl).held():
        with pytest.raises(ConcurrentWriteError), Lease(folder).held(wait=2 * ttl):
            pass
        raise RunStopped
    with pytest.raises(ConcurrentWriteError), Lease(folder).held():
        pass
    with Lease(folder).held(wait=10 * ttl):
        assert not any(name.endswith("released") for name in folder.names())


def test_exactly_one_concurrent_lease_acquisition_or_commit_succeeds(folder):
    barrier = Barrier(4, timeout=60)

    def try_acquire_lease(trial_dir):
        with ExitStack() as stack:
            barrier.wait()
            try:
                return stack.enter_context(Lease(trial_dir).held()) is None
            except ConcurrentWriteError:
                return False
            finally:
                barrier.wait()

    def try_commit(trial_dir):
        barrier.wait()
        return (trial_dir / "commits").create_json("1.json", {})

    with ThreadPoolExecutor(4) as pool:
        for trial_dir in (folder / str(n) for n in range(100)):
            assert (
                sum(pool.map(try_acquire_lease, [trial_dir] * 4))
                == sum(pool.map(try_commit, [trial_dir] * 4))
                == 1
            )


def test_scratch_uses_checkpoint_dir_and_removes_only_temporary_dirs(spark):
    persistent_dir = scratch_folder(spark, "lasting")
    persistent_dir.create()
    with temporary_scratch(spark):
        temp_dir = scratch_folder(spark, "passing")
        temp_dir.create()
    assert temp_dir.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Path(persistent_dir.path).exists() and not Path(temp_dir.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")


def test_compaction_preserves_change_table_contents(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PIECES", 2)
    change_table = ChangeTable(
        folder, ITEMS_SCHEMA, ["key"], F.floor(F.col("key") / 10)
    )
    rng, expected = Random(6), {}
    for _ in range(6):
        batch = {rng.randrange(20): rng.choice([None, 1, 2]) for _ in range(8)}
        change_table.upsert(rows(spark, batch), deleted=F.isnull("value"))
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert values(change_table.read(), "key", "value") == sorted(expected.items())
        assert all(
            len(data_dirs) <= 2
            for data_dirs in change_table.changes.head().folders.values()
        )
