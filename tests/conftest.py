"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import DataFrameFactory
from wagemill.session import build_session
from wagemill.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session in a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameFactory:
    """Return a factory for small input DataFrames."""
    return DataFrameFactory(spark)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store in a temporary directory."""
    return Store.open(spark, str(tmp_path / "store"), buckets=2)
