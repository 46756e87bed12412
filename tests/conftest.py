"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nestmill.session import configure
from nestmill.sources.warehouse import Warehouse
from tests import awkward
from tests.inputs import Inputs, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the jobs on the input tables in this folder instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    return configure(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def inputs(request, data_dir, tmp_path_factory) -> Inputs:
    """The smallest sample tables, with generated edge-case rows appended."""
    if tables_dir := request.config.getoption("--tables", None):
        return Inputs(tables_dir)
    sample = Inputs(data_dir / "sf0.001")
    rows = {
        name: sample.table(name) + edge_cases
        for name, edge_cases in awkward.tables().items()
    }
    return Inputs(write_tables(tmp_path_factory.mktemp("inputs"), **rows))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
