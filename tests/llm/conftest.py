"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import SparkSession

from touchline.llm.frames import MAX_BROADCAST_BYTES_KEY
from touchline.llm.tables import configure_worker_pythonpath


@pytest.fixture(scope="package")
def spark(spark) -> SparkSession:
    """Spark session with few shuffle partitions and small Arrow batches, so each task processes multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    configure_worker_pythonpath(session)
    return session


@pytest.fixture(scope="package")
def frugal_spark(spark) -> SparkSession:
    """Spark session with a near-zero broadcast limit, to simulate joins where both sides are too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "40")
    return session
