"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("strata-tests", master="local[4]", shuffle_partitions=4,
                            **{"spark.ui.showConsoleProgress": "false",
                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()
