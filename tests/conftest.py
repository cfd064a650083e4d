"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables
from tidegauge import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Reduce setup overhead, which dominates the thousands of tiny jobs that the tests run.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.getActiveSession() or build_session(
        "tidegauge tests", "local[*]", settings
    )


@pytest.fixture(scope="session")
def sample():
    """Return a function mapping a scale factor (0.001, 0.01 or 0.1) to its sample data path."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def warehouse(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from lists of rows. Omitted tables are empty."""

    def build(**tables) -> Warehouse:
        return Warehouse.in_folder(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
        )

    return build
