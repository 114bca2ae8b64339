import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coldspot.runtime import session_settings
from tests.odd_tables import make_edge_case_tables
from tests.support import NO_BROADCAST, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow one retry per task, since a cluster would also retry failed tasks.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with a large UTC offset and daylight saving to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def tables(tmp_path):
    """Provide a factory that writes the named tables from tuples (all others empty) and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)


@pytest.fixture
def output_dir(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    return tmp_path / "landing zone"
