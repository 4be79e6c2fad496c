"""Shared SparkSession and dataset fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.side_by_side import ConcurrentTestRunner
from tillroll.session import create_spark_session
from tillroll.sources.folders import generate_unique_name


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers",
        "alone: the test looks at the whole session, so no other may run beside it",
    )
    config.pluginmanager.register(ConcurrentTestRunner(), "side_by_side")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving time exposes any step that interprets loaded_at as local time.
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the smallest supplied dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a supplied dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tidy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small hand-written dataset that passes every check and audit."""
    return made_up.write(tmp_path_factory.mktemp("tidy"), made_up.make_clean_tables())


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a synthetic dataset with many nulls, ties, duplicates, skewed keys and edge-case strings."""
    return made_up.write(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return made_up.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_sets(small: str, medium: str, messy: str, empty: str) -> dict[str, str]:
    """Dataset paths by name, for tests that run against several datasets."""
    return {"small": small, "medium": medium, "messy": messy, "empty": empty}


@pytest.fixture
def schema() -> str:
    """A unique schema name for each test."""
    return generate_unique_name("test")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
