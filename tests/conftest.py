"""Shared fixtures for Spark sessions and test extracts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.session import build_session
from tests.extracts import generate_dirty_tables, write_extract

# The tests run thousands of tiny jobs, which gain nothing from a large heap or from the optimising JIT compiler.
FAST_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    session = build_session(
        "ordermill-tests",
        master="local[*]",
        settings={
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled, so small inputs exercise the same shuffle paths as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def rigid_spark(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast and AQE disabled, so jobs must handle key skew themselves."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
