"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barhouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Bar files are a third smaller than with the default codec, with no slowdown.
CODEC = "zstd"

_temporary: ContextVar[Folder | None] = ContextVar("temporary_scratch", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new, uniquely named scratch folder accessible to all executors."""
    return (_temporary.get() or _application_folder(spark)) / f"{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this block on exit. DataFrames that read them must not be used afterwards."""
    with _application_folder(spark).temporary_child() as folder:
        token = _temporary.set(folder)
        try:
            yield
        finally:
            _temporary.reset(token)


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    downstream column pruning and gives Spark size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix).path
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> Folder:
    return (
        Folder(spark, _shared_root(spark))
        / f"barhouse-{spark.sparkContext.applicationId}"
    )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="barhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
