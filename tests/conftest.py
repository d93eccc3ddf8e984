"""Shared Spark session for the tests: local mode, few shuffle partitions."""

import os
import tempfile

import pytest

from storeshift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="storeshift-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeshift-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
