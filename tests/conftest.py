"""Spark session and test data fixtures. TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tunelift.session import build_session, session_settings
from tunelift.storage.workspace import OUTPUT_FOLDER_CONFIG_KEY

# Disable automatic broadcast joins and force groups to span multiple Arrow batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 6g pyspark-shell")
    # Spark's Python workers also need to import the package.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(Path(__file__).parents[1]), os.getenv("PYTHONPATH")])
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tunelift-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, with about 2,000 videos."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, duplicates, malformed text and hot keys."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans on small inputs, with a session time zone far from UTC."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def output_dir(spark, tmp_path):
    """Configure and yield a temporary directory for reports' side outputs."""
    with session_settings(spark, {OUTPUT_FOLDER_CONFIG_KEY: str(tmp_path / "output")}):
        yield tmp_path / "output"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
