"""Fixtures for the corpus tests."""

import pytest

from barhouse.llm.frames import BROADCAST_BYTES_SETTING
from barhouse.operators.ordering import MIN_SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session that forces every lookup to use the salted shuffle join meant for large tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
