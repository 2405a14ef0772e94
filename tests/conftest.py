"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from graphkiln.storage import Workspace
from tests import awkward_tables
from tests.support import LARGE_SCALE_SETTINGS, SETTINGS_BY_TABLES, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[*]").config(
        "spark.sql.shuffle.partitions", "8"
    )
    quiet_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    builder.config(
        "spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem"
    )
    builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    session = (
        builder.config("spark.driver.memory", "4g").config(map=quiet_conf).getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request, spark):
    """Run a test with the default settings, and again with every group split and broadcast joins disabled."""
    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "large_scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=list(SETTINGS_BY_TABLES))
def data_dir(request, spark):
    """Yield each source data directory. The corner-case data runs with large-scale plans and a non-UTC time zone."""
    with settings(spark, SETTINGS_BY_TABLES[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
