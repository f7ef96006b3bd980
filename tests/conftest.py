"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gustline.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in an unusual time zone, which must not affect any result."""
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # On tables this small, JIT optimization takes longer than running the code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def nothing_left_running(spark: SparkSession) -> Iterator[None]:
    """Assert that each test leaves no active streams or cached DataFrames.

    A stream that leaked cached data on every micro-batch would exhaust executor memory.
    """
    yield
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the path to the recorded dataset of about 150 stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with ties, boundary values, duplicates and malformed data."""
    return DataFolder(tmp_path_factory.mktemp("awkward")).add_all(
        generate_edge_case_tables()
    )


@pytest.fixture
def data(spark: SparkSession, tmp_path: Path) -> DataFolder:
    """Return an empty data folder."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def work(tmp_path: Path) -> str:
    """Return the path to a fresh work folder."""
    return str(tmp_path / "work")


@pytest.fixture
def configured(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configured: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable auto-broadcast joins and lower the hot-key salting threshold to mimic large-scale plans."""
    monkeypatch.setattr("gustline.operators.joins.HOT_ROWS", 20)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
