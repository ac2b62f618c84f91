"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sharetrail.runtime import get_local_session
from tests.helpers import write_tables
from tests.samples import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Java 17 defaults to US-ASCII on machines without a locale. Results must not depend on the default encoding.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -XX:TieredStopAtLevel=1",
        "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session(settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory made up mostly of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that creates a new data directory from rows keyed by table name."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)
