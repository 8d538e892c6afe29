"""Ingestion of the session feed into an append-only log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.feeds import valid_deliveries
from touchline.plans.upserts import quarantine
from touchline.sources.schemas import SESSION_FEED
from touchline.sources.tables import Warehouse
from touchline.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
    replay,
    state_on_disk,
    checkpointed_writer,
)

SESSION_LOG = "session_log"


def ingest_sessions(
    warehouse: Warehouse, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append valid, deduplicated deliveries to a log partitioned by ``event_date``, and quarantine invalid ones.

    Duplicates can arrive at any time, so every delivery ID is retained in an on-disk state store.
    """
    deduplicated_df = valid_deliveries(feed, SESSION_FEED).dropDuplicates(
        ["delivery_id"]
    )
    # Repartition by date to avoid small files, splitting high-volume dates into ranges of about a million delivery IDs.
    partitioned_df = deduplicated_df.repartition(
        "event_date", F.shiftright("delivery_id", 20)
    )
    log_writer = (
        checkpointed_writer(partitioned_df, warehouse, SESSION_LOG, trigger)
        .format("parquet")
        .partitionBy("event_date")
    )
    quarantine_writer = checkpointed_writer(
        feed, warehouse, f"{SESSION_LOG}_quarantine", trigger
    )
    with state_on_disk(feed.sparkSession):
        log_query = log_writer.start(f"{warehouse.path}/{SESSION_LOG}")
    return [
        log_query,
        start_foreach_batch(
            quarantine_writer,
            lambda batch_df: quarantine(warehouse, {SESSION_FEED: batch_df}),
        ),
    ]


def read_session_log(warehouse: Warehouse) -> DataFrame:
    """Read all deliveries ingested into the session log so far."""
    log_df = warehouse.spark.read.schema(SESSION_FEED.ddl).parquet(
        f"{warehouse.path}/{SESSION_LOG}"
    )
    return log_df.select(*SESSION_FEED.columns)


def stream_session_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session feed into the log, and return one row per valid delivery."""
    warehouse = Warehouse.scratch(spark)
    await_all(ingest_sessions(warehouse, replay(spark, data_dir, SESSION_FEED)))
    return read_session_log(warehouse)
