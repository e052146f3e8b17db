"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the `sf0.001`, `sf0.01` and `sf0.1` datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dewlake.session import SETTINGS
from dewlake.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_inputs, write_empty_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession tuned for many short jobs."""
    derby_log = (
        f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby') / 'derby.log'}"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-XX:ReservedCodeCacheSize=512m {derby_log}",
        )
        .config(map=SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))
