"""Pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from barflow.session import build_session
from tests.support.rough_market import write_market_tables, write_dirty_market_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "3",
        # A half-hour offset from both UTC and market time exposes any dependence on the session zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.log.level": "OFF",
    }
    return build_session("tests", settings)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_market_data(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_market_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)
