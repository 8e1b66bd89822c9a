"""Shared Spark session and input dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.invented import generate_tables
from tests.support import InputDataset
from transitgraph import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # This time zone has a DST transition during the test week, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Zurich",
        # Compilation and memory allocation dominate the runtime on small inputs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> InputDataset:
    """One week of data for a rail network with about 400 stations."""
    return InputDataset(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> InputDataset:
    """A small synthetic rail dataset with many edge cases and malformed rows."""
    return InputDataset.of(
        spark, tmp_path_factory.mktemp("odd"), **generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> InputDataset:
    return InputDataset.of(spark, tmp_path_factory.mktemp("empty"))
