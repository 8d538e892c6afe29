"""Streaming views of traffic, spend and open journeys. Each session is counted once, using its latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import format_instant
from touchline.operators.journeys import (
    JOURNEY_ORDER,
    find_skewed_users,
    orders_with_valid_time,
    timed_sessions,
)
from touchline.operators.reporting import cost_entries
from touchline.operators.slices import Slices
from touchline.plans.upserts import Deliveries
from touchline.sources.derived import DerivedTable, SummedTable
from touchline.sources.folders import materialize
from touchline.sources.schemas import CONVERSIONS, COSTS, FEEDS, SESSIONS, TableSpec
from touchline.sources.tables import Change, Table, Warehouse
from touchline.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_feed_merge,
    replay_feeds,
)


class HourlyTraffic(SummedTable):
    """Sessions, exact distinct users and engagement per channel and hour."""

    spec = TableSpec(
        "hourly_traffic",
        {
            "channel_name": "string",
            "hour_start": "string",
            **dict.fromkeys(
                (
                    "sessions",
                    "users",
                    "holder_sessions",
                    "closer_sessions",
                    "impressions",
                ),
                "bigint",
            ),
        },
        key=("channel_name", "hour_start"),
    )
    inputs = (SESSIONS,)

    @staticmethod
    def _with_hour(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn(
            "hour_start",
            F.expr("concat(event_date, ' ', left(event_time, 2), ':00:00')"),
        )

    def affected(self, sessions: Change) -> Sequence[tuple[DataFrame, DataFrame]]:
        """Return before and after versions of all sessions sharing a user, channel and hour with a changed session.

        Distinct user counts are additive at this grain, so they can also be updated incrementally.
        """
        stored_df = self._with_hour(sessions.table.near(sessions.touched, "user_id"))
        changed_keys_df = (
            self._with_hour(sessions.touched)
            .select("user_id", *self.spec.key)
            .distinct()
        )
        stored_df, changed_keys_df, _ = Slices.find(
            "user_id", ["session_id"], stored_df
        ).salted(stored_df, changed_keys_df, "salt")
        affected_df = materialize(
            stored_df.join(
                changed_keys_df, changed_keys_df.columns, "left_semi"
            ).select(sessions.after.columns)
        )
        return [(affected_df, sessions.applied_to(affected_df))]

    def compute(self, sessions: DataFrame) -> DataFrame:
        """Aggregate session, user and engagement counts by channel and hour."""
        return (
            self._with_hour(timed_sessions(sessions))
            .groupBy(*self.spec.key)
            .agg(
                F.count("*").alias("sessions"),
                F.count_distinct("user_id").alias("users"),
                F.expr("count_if(holder_engagement = 1) AS holder_sessions"),
                F.expr("count_if(closer_engagement = 1) AS closer_sessions"),
                F.expr("count_if(impression_interaction = 1) AS impressions"),
            )
        )


class ChannelSpend(SummedTable):
    """Sessions and spend per channel and day. A cost counts once its session exists, regardless of arrival order."""

    spec = TableSpec(
        "channel_spend",
        {
            "channel_name": "string",
            "date": "string",
            "sessions": "bigint",
            "billed_sessions": "bigint",
            "cost": "double",
        },
        key=("channel_name", "date"),
        optional=("cost",),
    )
    inputs = (SESSIONS, COSTS)
    amounts = {"cost": "billed_sessions"}

    def affected(
        self, sessions: Change, costs: Change
    ) -> Sequence[tuple[DataFrame, DataFrame]]:
        """Return before and after versions of the sessions and costs for session IDs changed in either table."""
        changed_ids_df = sessions.after.select("session_id").union(
            costs.after.select("session_id")
        )
        return [sessions.around(changed_ids_df), costs.around(changed_ids_df)]

    def compute(self, sessions: DataFrame, costs: DataFrame) -> DataFrame:
        """Aggregate session counts and spend by channel and day."""
        return (
            sessions.withColumnRenamed("event_date", "date")
            .join(cost_entries(costs), "session_id", "left")
            .groupBy(*self.spec.key)
            .agg(
                F.count("*").alias("sessions"),
                F.count("cost").alias("billed_sessions"),
                F.sum("cost").alias("cost"),
            )
        )


class OpenJourneys(DerivedTable):
    """Summary of each user's sessions since their last order, used for retargeting."""

    spec = TableSpec(
        "open_journeys",
        {
            "user_id": "string",
            "open_sessions": "bigint",
            **dict.fromkeys(
                ("first_channel", "first_seen", "last_channel", "last_seen"), "string"
            ),
        },
        key=("user_id",),
        shard_by="user_id",
    )
    inputs = (SESSIONS, CONVERSIONS)

    def compute(self, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
        """Compute open journeys for all users."""
        return self._since_last_order(
            sessions, orders_with_valid_time(conversions), "left"
        )

    def follow(self, table: Table, sessions: Change, conversions: Change) -> Change:
        """Recompute open journeys for users in the old or new version of a changed session or order."""
        affected_users_df = materialize(
            sessions.touched.select("user_id")
            .union(conversions.touched.select("user_id"))
            .distinct()
        )
        sessions_df, orders_df = (
            change.applied_to(change.table.near(affected_users_df, "user_id"))
            for change in (sessions, conversions)
        )
        user_orders_df = (
            find_skewed_users(orders_df)
            .join(orders_with_valid_time(orders_df), affected_users_df)
            .unionByName(affected_users_df, allowMissingColumns=True)
        )
        return table.change(
            self._since_last_order(sessions_df, user_orders_df, "inner"),
            keys=affected_users_df,
        )

    @staticmethod
    def _since_last_order(
        sessions: DataFrame, orders: DataFrame, how: str
    ) -> DataFrame:
        last_orders_df = orders.groupBy("user_id").agg(
            F.max("ordered_at").alias("last_order")
        )
        slices = Slices.find("user_id", JOURNEY_ORDER, sessions, prepare=timed_sessions)
        session_struct = F.struct(*JOURNEY_ORDER, "channel_name")
        return (
            slices.join(timed_sessions(sessions), last_orders_df, how)
            .where("last_order IS NULL OR instant > last_order")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("open_sessions"),
                F.min(session_struct).alias("first"),
                F.max(session_struct).alias("last"),
            )
            .select(
                "user_id",
                "open_sessions",
                F.expr("first.channel_name AS first_channel"),
                format_instant("first.instant").alias("first_seen"),
                F.expr("last.channel_name AS last_channel"),
                format_instant("last.instant").alias("last_seen"),
            )
        )


def start_traffic_refresh(
    warehouse: Warehouse, streams: Deliveries, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start a query that updates hourly traffic, channel spend and open journeys from the three feeds."""
    return start_feed_merge(
        warehouse, streams, [HourlyTraffic(), ChannelSpend(), OpenJourneys()], trigger
    )


def _replay_and_read_view(
    spark: SparkSession, data_dir: str, view: DerivedTable
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    streams = replay_feeds(
        spark, data_dir, *(feed for feed in FEEDS if feed.target in view.inputs)
    )
    await_all(start_feed_merge(warehouse, streams, [view], AVAILABLE_NOW))
    return warehouse[view.spec].read()


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session feed, and return the final counts per channel and hour."""
    return _replay_and_read_view(spark, data_dir, HourlyTraffic())


def stream_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session and cost feeds, and return the final spend per channel and day."""
    return _replay_and_read_view(spark, data_dir, ChannelSpend())


def stream_open_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session and conversion feeds, and return the journeys that are open at the end."""
    return _replay_and_read_view(spark, data_dir, OpenJourneys())
