"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shopwright.session import build_session, configure, create_local_dataframe
from shopwright.storage.warehouse import Warehouse
from tests.support.shop import EdgeCaseShopGenerator, make_arrow_table, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory (three scale factors). Skip dependent tests if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small source dataset with nulls, duplicates, conflicting keys and ties, and return its directory."""
    return write_shop(
        tmp_path_factory.mktemp("odd_shop"), **EdgeCaseShopGenerator(seed=1).tables()
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def source(spark: SparkSession) -> Callable[[str, Iterable[dict]], DataFrame]:
    """Return a factory that builds a DataFrame with a raw table's schema. Omitted columns default to null."""
    return lambda table_name, rows: spark.createDataFrame(
        make_arrow_table(table_name, rows)
    )


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large data: no auto-broadcast or partition coalescing, low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return configure(session)
