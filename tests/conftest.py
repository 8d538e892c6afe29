"""Spark session and data directory fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_input_tables
from touchline.operators.slices import MIN_BYTES_TO_SLICE_CONF, ROWS_PER_SLICE_CONF
from touchline.session import start_session
from touchline.sources.tables import SHARDS_CONF, Warehouse

pytest_plugins = ["tests.side_by_side"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Spark session in a time zone with DST, to catch time-zone-dependent results. Failed tasks are retried once."""
    session = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """Spark session with table sharding and skew thresholds low enough to slice a user with a few dozen rows."""
    session = spark.newSession()
    session.conf.set(MIN_BYTES_TO_SLICE_CONF, "0")
    session.conf.set(ROWS_PER_SLICE_CONF, "5")
    session.conf.set(SHARDS_CONF, "3")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
