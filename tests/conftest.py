import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.tables import EDGE_CASE_ROWS, read_rows, write_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone skipped 30 December 2011, which exposes time-zone-dependent results.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables made up mostly of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in EDGE_CASE_ROWS.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in EDGE_CASE_ROWS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory with each sample table reordered and split across three files."""
    data_dir = tmp_path_factory.mktemp("reordered")
    for table_name in EDGE_CASE_ROWS:
        rows = read_rows(sample_dir, table_name)[::-1]
        for file_index in range(3):
            write_table(data_dir, table_name, rows[file_index::3])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to mimic large-table plans."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
