"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seriesprep.session import FAST_PLANNING_CONFIG
from seriesprep.sources.folders import Folder
from tests.odd_tables import make_edge_case_tables, write_table
from tests.support import LARGE_DATA_CONFIG, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config(map=FAST_PLANNING_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory containing the tables from ``make_edge_case_tables``."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in make_edge_case_tables().items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths for large datasets."""
    with configured(spark, LARGE_DATA_CONFIG):
        yield
