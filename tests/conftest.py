"""Shared fixtures for the Spark session and test data directories."""

import os
import pickle
from pathlib import Path

import pytest
from pyspark import SparkContext

from claimrisk.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Checksum files would double the cost of the many tiny writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def portable_broadcasts():
    """Assert that broadcast values can be unpickled without ``claimrisk``.

    Executors may not have the package installed, and unlike functions, broadcasts do not ship it.
    """
    original_broadcast = SparkContext.broadcast

    def validate_and_broadcast(context: SparkContext, value: object):
        assert isinstance(value, bytes) or b"claimrisk." not in pickle.dumps(value)
        return original_broadcast(context, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", validate_and_broadcast)
        yield


def _sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
