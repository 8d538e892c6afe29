"""Helpers for reading feeds as streams and for starting and awaiting streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.plans.upserts import Deliveries, merge_feeds
from touchline.session import run_concurrently
from touchline.sources.derived import DerivedTable
from touchline.sources.folders import (
    COMPRESSION_OPTIONS,
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from touchline.sources.inputs import read_input
from touchline.sources.schemas import FeedSpec, TableSpec
from touchline.sources.tables import Warehouse

Trigger = Mapping[str, object]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``."""

AVAILABLE_NOW: Trigger = {"availableNow": True}
REPLAY_MICRO_BATCHES = 3

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the declared schema."""
    options = {"maxFilesPerTrigger": files_per_increment} if files_per_increment else {}
    return spark.readStream.schema(spec.ddl).options(**options).parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay all rows of a stored feed as a stream of micro-batches, in no particular order."""
    input_df = read_input(spark, data_dir, spec)
    path = f"{create_scratch_folder(spark, 'arrivals')}/{spec.name}"
    input_df.repartition(
        increments * max(input_df.rdd.getNumPartitions(), 1)
    ).write.options(**COMPRESSION_OPTIONS).parquet(path)
    file_count = sum(name.endswith(".parquet") for name in Folder(spark, path).names())
    return read_stream(
        spark, path, spec, files_per_increment=max(file_count // increments, 1)
    )


def replay_feeds(spark: SparkSession, data_dir: str, *feeds: FeedSpec) -> Deliveries:
    """Return a replay stream for each stored feed, keyed by feed."""
    streams = run_concurrently(
        spark, *(partial(replay, spark, data_dir, feed) for feed in feeds)
    )
    return dict(zip(feeds, streams, strict=True))


def checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, name: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint in the warehouse, alongside its target tables."""
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.path}/checkpoints/{name}"
    ).trigger(**trigger)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, since their state would outgrow the heap.

    Existing session settings take precedence. Each partition opens a RocksDB instance, so local mode uses one
    shuffle partition per core.
    """
    settings = dict(_ROCKSDB_SETTINGS)
    spark_context = spark.sparkContext
    if spark_context.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = spark_context.defaultParallelism
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    writer: DataStreamWriter, process_batch: Callable[[DataFrame], object]
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, then cleans up the scratch space it used."""

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    return writer.foreachBatch(process_with_cleanup).start()


def upsert_updates(
    aggregate_df: DataFrame, warehouse: Warehouse, spec: TableSpec, trigger: Trigger
) -> StreamingQuery:
    """Upsert a streaming aggregate. Each update holds the full row for its key, so writes are idempotent."""
    writer = checkpointed_writer(
        aggregate_df, warehouse, spec.name, trigger
    ).outputMode("update")
    return start_foreach_batch(writer, warehouse[spec].upsert)


def start_feed_merge(
    warehouse: Warehouse,
    streams: Deliveries,
    derived_tables: Sequence[DerivedTable],
    trigger: Trigger,
) -> list[StreamingQuery]:
    """Start a query that merges each micro-batch into the feeds' target tables and updates the derived tables.

    The feeds share one query, so their merges never race. State is stored in the tables rather than in the query, so
    the previous version of a corrected row can be looked up. Replaying a micro-batch is idempotent because it contains
    no newer records.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        if len(streams) > 1:
            # Filters are not pushed down to a micro-batch's sources, so materialize it to avoid scanning
            # all feeds on every pass over one of them.
            batch_df = materialize(batch_df, COMPRESSION_OPTIONS)
        feed_batches = {
            feed: batch_df.where(F.col("feed") == feed.name).select(*feed.columns)
            for feed in streams
        }
        merge_feeds(warehouse, feed_batches, derived_tables)

    tagged_streams = (
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return [
        start_foreach_batch(
            checkpointed_writer(
                combined_df, warehouse, derived_tables[-1].spec.name, trigger
            ),
            merge_batch,
        )
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
