"""Shared fixtures for Spark sessions and test data folders."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from reeltally.session import build_session
from reeltally.sources import filesystem
from tests import edge_cases
from tests.support import write_data_dir

# Force large-table query plans on small tables: no broadcast joins, and several tasks per stage.
# The time zone is far from UTC, which must not affect results.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Thousands of tiny plans run once each, so the JVM's optimizing compiler only costs time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in AT_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


def generated_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return generated_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_dir("sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("edge_cases"), edge_cases.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that fails a job after it writes its data but before it commits."""

    def fail_commit(*args):
        raise OSError("stopped by the test")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "create_marker", fail_commit)
            yield

    return inject_commit_failure
