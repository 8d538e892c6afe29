"""Test that streaming queries produce correct tables when restarted after a stop or a failure mid-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shop import TABLES, received_at_minute
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    to_sorted_tuples,
)
from touchline.definitions import load_sql_definitions
from touchline.operators.responses import failed_responses
from touchline.sources.folders import CHECKPOINT_DIR_CONF
from touchline.sources.inputs import read_input
from touchline.sources.schemas import (
    CONVERSION_FEED,
    FEEDS,
    RESPONSES,
    SESSION_FEED,
    SESSIONS,
)
from touchline.sources.tables import Warehouse
from touchline.streaming import attribution, responses, traffic
from touchline.streaming.runtime import (
    AVAILABLE_NOW,
    await_all,
    start_feed_merge,
    read_stream,
    replay,
)


class FeedSimulator:
    """Simulate out-of-order arrival by writing each feed to its input directory in two halves, newest first."""

    def __init__(self, spark, data_dir: str, root: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root

    def deliver(self, batch_index: int) -> None:
        for spec in (*FEEDS, RESPONSES):
            table = pq.read_table(f"{self.data_dir}/{spec.name}.parquet").sort_by(
                [("received_at", "descending")]
            )
            midpoint = table.num_rows // 2
            num_duplicates = 0 if spec is RESPONSES else 10
            (self.root / spec.name).mkdir(exist_ok=True)
            batch = (
                table[midpoint - num_duplicates :] if batch_index else table[:midpoint]
            )
            pq.write_table(batch, self.root / spec.name / f"{batch_index}.parquet")

    def stream(self, spec):
        return read_stream(self.spark, str(self.root / spec.name), spec)

    def feeds(self):
        return {feed: self.stream(feed) for feed in FEEDS}

    def run_with_a_restart(self, start_queries) -> None:
        for batch_index in range(2):
            self.deliver(batch_index)
            await_all(start_queries())


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path) -> FeedSimulator:
    return FeedSimulator(spark, awkward_dir, tmp_path)


@pytest.fixture
def expected(awkward_dir):
    return (
        lambda name: connect_duckdb(awkward_dir)
        .sql(load_sql_definitions()[name])
        .to_arrow_table()
    )


def test_traffic_views(warehouse, arrivals, expected):
    arrivals.run_with_a_restart(
        lambda: traffic.start_traffic_refresh(warehouse, arrivals.feeds())
    )
    assert_same_rows(
        warehouse[traffic.HourlyTraffic.spec].read(), expected("stream_hourly_traffic")
    )
    assert_same_rows(
        warehouse[traffic.ChannelSpend.spec].read(), expected("stream_channel_spend")
    )
    assert_same_rows(
        warehouse[traffic.OpenJourneys.spec].read(), expected("stream_open_journeys")
    )


def test_order_scoring(spark, awkward_dir, warehouse, arrivals, expected):
    sessions = read_input(spark, awkward_dir, SESSIONS)
    arrivals.run_with_a_restart(
        lambda: attribution.score_arriving_orders(
            warehouse, arrivals.stream(CONVERSION_FEED), sessions
        )
    )
    assert_same_rows(
        warehouse[attribution.OrderCredit.spec].read(),
        expected("stream_conversion_scoring"),
    )


def test_response_ingestion_and_scorer_health(
    spark, awkward_dir, warehouse, arrivals, expected
):
    arrivals.run_with_a_restart(
        lambda: [
            *responses.ingest_responses(warehouse, arrivals.stream(RESPONSES)),
            *responses.monitor_scorer_health(warehouse, arrivals.stream(RESPONSES)),
        ]
    )
    assert_same_rows(
        warehouse[responses.RECEIVED_CREDIT].read(), expected("stream_response_intake")
    )
    assert_same_rows(
        warehouse[responses.SCORER_HEALTH].read(), expected("stream_scorer_health")
    )
    quarantined_df = spark.read.parquet(
        f"{warehouse.path}/{responses.QUARANTINED_RESPONSES}"
    ).select("batch_id", "reason")
    failed_df = failed_responses(read_input(spark, awkward_dir, RESPONSES)).select(
        "batch_id", "reason"
    )
    assert_same_rows(quarantined_df.where("reason != 'incomplete_score'"), failed_df)
    assert not quarantined_df.where("reason = 'incomplete_score'").isEmpty()


@pytest.mark.alone
def test_micro_batches_clean_up_scratch_dirs(spark, tmp_path):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    initial_entries = set(scratch_dir.iterdir())
    (input_dir := tmp_path / "in").mkdir()
    for i, row in enumerate(TABLES[SESSIONS]):
        pq.write_table(
            make_arrow_table(SESSION_FEED, [(i, received_at_minute(i), *row)]),
            input_dir / f"{i}.parquet",
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    feed = read_stream(spark, str(input_dir), SESSION_FEED, files_per_increment=1)
    await_all(
        start_feed_merge(
            warehouse, {SESSION_FEED: feed}, [traffic.HourlyTraffic()], AVAILABLE_NOW
        )
    )
    assert warehouse[traffic.HourlyTraffic.spec].read().count() == 6
    assert (
        set(scratch_dir.iterdir()) == initial_entries
        and warehouse.obsolete_folders() == []
    )


def test_replay_delivers_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    batches = []
    stream = replay(spark, awkward_dir, SESSION_FEED)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_sorted_tuples(batch_df))
    )
    await_all(
        [writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))]
    )
    assert len(batches) == 3
    assert_same_rows(
        [row for batch in batches for row in batch],
        read_input(spark, awkward_dir, SESSION_FEED),
    )
