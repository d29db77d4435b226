"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ebbline import build_session
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark configs for one test. Teardown restores defaults, not previous values."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple shuffle partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset of about 4,000 invoice lines and 200 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset of about 40,000 invoice lines and 2,000 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small retail dataset of mostly dirty records and return its path."""
    return shop.write_tables(tmp_path_factory.mktemp("odd"), **shop.make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write every input table with no rows and return the directory path."""
    return shop.write_tables(tmp_path_factory.mktemp("empty"))
