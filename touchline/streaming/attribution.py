"""Streaming updates to attribution credit and the channel report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.journeys import Journeys
from touchline.operators.scoring import Scorer, score_journeys, with_scores
from touchline.plans.refresh import report_tables
from touchline.plans.setup import scratch_copy
from touchline.plans.upserts import Deliveries
from touchline.sources.derived import DerivedTable
from touchline.sources.inputs import read_input
from touchline.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    FEEDS,
    REPORT,
    SESSIONS,
    SOURCE_TABLES,
    TableSpec,
)
from touchline.sources.tables import Change, Table, Warehouse
from touchline.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_feed_merge,
    replay,
    replay_feeds,
)


def start_report_refresh(
    warehouse: Warehouse,
    streams: Deliveries,
    scorer: Scorer = score_journeys,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Merge the feeds into the source tables, rescore affected journeys and recompute the affected report dates."""
    return start_feed_merge(warehouse, streams, report_tables(scorer), trigger)


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into copies of the source tables, and return the final channel report."""
    warehouse = scratch_copy(spark, data_dir, *SOURCE_TABLES)
    await_all(start_report_refresh(warehouse, replay_feeds(spark, data_dir, *FEEDS)))
    return warehouse[REPORT].read()


class OrderCredit(DerivedTable):
    """Attribution credit for incoming conversions, using the built-in scorer and a static sessions table."""

    spec = TableSpec(
        "order_credit",
        {
            "conv_id": "string",
            "session_id": "string",
            "channel_name": "string",
            "ihc": "double",
            "ihc_revenue": "double",
        },
        key=("conv_id",),
        spread_by="session_id",
        shard_by="conv_id",
    )
    inputs = (CONVERSIONS,)

    def __init__(self, sessions: DataFrame):
        self.sessions = sessions

    def compute(self, conversions: DataFrame) -> DataFrame:
        """Compute attribution credit and attributed revenue for the given conversions."""
        scored = with_scores(
            Journeys.build(self.sessions, conversions.select(*CONVERSIONS.columns))
        )
        return scored.rows.withColumn("ihc_revenue", F.col("ihc") * F.col("revenue"))

    def follow(self, table: Table, conversions: Change) -> Change:
        """Score new and updated conversions and return the resulting change set."""
        return table.change(self.compute(conversions.after), keys=conversions.after)


def score_arriving_orders(
    warehouse: Warehouse,
    feed: DataFrame,
    sessions: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Score each conversion as it arrives on the feed, replacing its rows when it is corrected."""
    return start_feed_merge(
        warehouse, {CONVERSION_FEED: feed}, [OrderCredit(sessions)], trigger
    )


def stream_conversion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streamed conversion feed against the stored sessions, and return the final attribution credit."""
    warehouse = Warehouse.scratch(spark)
    feed = replay(spark, data_dir, CONVERSION_FEED)
    await_all(
        score_arriving_orders(warehouse, feed, read_input(spark, data_dir, SESSIONS))
    )
    return warehouse[OrderCredit.spec].read()
