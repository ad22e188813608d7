"""Shared test fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from nextread.session import build_session
from tests import made_up
from tests.support import get_sample_folder, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to sample tables large enough to reach every configured limit."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small input tables that consist mostly of edge cases."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a full set of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables with a learnable signal: users read articles from their preference cluster."""
    return write_inputs(
        tmp_path_factory.mktemp("planted"), **made_up.make_clustered_tables()
    )
