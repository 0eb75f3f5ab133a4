"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from wattledger.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with an unusual time zone to expose code that depends on that setting."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the sample, edge-case and empty data directories, keyed by name."""
    samples_dir = os.environ["TEST_DATA_DIR"]
    tables = awkward.tables()
    empty_tables = {name: table.slice(0, 0) for name, table in tables.items()}
    return {
        "small": f"{samples_dir}/sf0.001",
        "medium": f"{samples_dir}/sf0.01",
        "large": f"{samples_dir}/sf0.1",
        "awkward": awkward.write_tables(tables, tmp_path_factory.mktemp("awkward")),
        "empty": awkward.write_tables(empty_tables, tmp_path_factory.mktemp("empty")),
    }
