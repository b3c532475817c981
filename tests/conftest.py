"""Shared Spark session and data folder fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelstats.runtime.session import SESSION_DEFAULTS
from tests.datasets import generate_dirty_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session in a non-UTC time zone, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest sample data folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A sample data folder large enough for sketches and samples to be approximate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A data folder with many nulls, ties, extreme values, hot keys and malformed lines."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data folder whose tables have no rows."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
