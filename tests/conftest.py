"""Spark session and dataset fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.extracts import generate_edge_case_tables, write_extract
from wardline.operators import sizing
from wardline.session import build_session, scoped_settings

# Thresholds low enough that a few hundred rows exercise the code paths meant for terabytes.
LARGE_INPUT_CONF = {
    sizing.SMALL_INPUT_BYTES: "-1",
    sizing.BROADCAST_BYTES: "-1",
    sizing.MIN_TASK_ROWS: "20",
    sizing.BUCKET_BYTES: "8000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny tasks, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_input_plans(spark):
    with scoped_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small input", "large input"])
def either_plan(request):
    if request.param == "large input":
        request.getfixturevalue("large_input_plans")


@pytest.fixture(scope="session")
def sample_extract():
    """Return the path to an extract of about 25,000 realistic visits."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    """Write an extract of a few hundred rows with frequent edge cases and return its path."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_extract(request):
    return request.getfixturevalue(f"{request.param}_extract")
