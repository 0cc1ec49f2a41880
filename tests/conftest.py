from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import configured
from uptake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving time exposes jobs that treat timezone-naive timestamps as instants.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Tiny tables would otherwise be coalesced into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def few_partitions(spark) -> Iterator[None]:
    """Use fewer partitions for training tests, whose hundreds of queries are dominated by task startup overhead."""
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), target_dir)
    return str(target_dir)
