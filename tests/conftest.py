"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from barhouse.operators.ordering import MIN_SLICE_ROWS_SETTING
from barhouse.session import start_session
from barhouse.sources.files import Folder
from barhouse.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs that finish before optimised JIT compilation would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a fractional-hour UTC offset: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_path():
    return (
        str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
        if "TEST_DATA_DIR" in os.environ
        else None
    )


@pytest.fixture(scope="session")
def sample_dir(sample_path):
    return sample_path or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "folder"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that forces the large-input code paths: sliced groups and no broadcast joins."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
