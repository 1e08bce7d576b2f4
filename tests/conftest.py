"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("barlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barlake-test-")
