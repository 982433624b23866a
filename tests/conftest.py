"""Shared fixtures for the Spark session and table stores."""

import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward
from tests.support import assert_scalable, write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose any dependence on its time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelfolio-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.ui.retainedExecutions", "100")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def scalable_writes():
    """Assert that every Parquet write, including intermediate tables, has a scalable query plan."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


def get_sample_store_path(name):
    """Return the path of the sample store `name` under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_store():
    """A store with about 60,000 ratings, plus raw input lines."""
    return get_sample_store_path("sf0.01")


@pytest.fixture(scope="session")
def small_store():
    """A store with about 6,000 ratings, plus raw input lines."""
    return get_sample_store_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory):
    """A store of handwritten rows covering the edge cases that the jobs must handle."""
    return write_store(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory):
    """A store in which every table exists but is empty."""
    return write_store(tmp_path_factory.mktemp("empty"))
