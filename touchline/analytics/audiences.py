"""Funnel, cohort and lift analyses of each channel's visitors, including those who do not convert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import week_start
from touchline.functions.metrics import sum_or_zero
from touchline.operators.journeys import orders_with_valid_time, timed_sessions
from touchline.operators.scoring import IS_CLOSER, IS_HOLDER
from touchline.operators.slices import min_of
from touchline.operators.timeline import Timeline, first_session
from touchline.sources.inputs import Sources, read_inputs, read_sources
from touchline.sources.schemas import CONVERSIONS, SESSIONS


def engagement_funnel(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count users per first-touch channel who reach interest, purchase intent, then an order; timestamps may tie."""
    timeline = Timeline.of_users(sessions, conversions)
    users = (
        timeline.overall(interested_at=min_of("instant", where=IS_HOLDER))
        .rows.groupBy("user_id")
        .agg(
            F.expr(first_session("channel_name").sql).alias("entry"),
            F.min("interested_at").alias("interested_at"),
            F.expr(
                f"min(if({IS_CLOSER} AND instant >= interested_at, instant, NULL)) AS closing_at"
            ),
            F.expr("max(if(is_order, instant, NULL)) AS last_order"),
        )
    )
    return (
        users.where("entry IS NOT NULL")
        .groupBy("entry.channel_name")
        .agg(
            F.count("*").alias("users"),
            F.count("interested_at").alias("interested"),
            F.count("closing_at").alias("closing"),
            F.expr("count_if(last_order >= closing_at) AS converted"),
        )
    )


def channel_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user funnel from first visit to order, by first-touch channel."""
    return engagement_funnel(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def cohort_payback(sources: Sources) -> DataFrame:
    """Compute weekly and cumulative cost and revenue per cohort (the channel and week of a user's first session)."""
    timeline = Timeline.of_users(sources.sessions, sources.conversions).with_costs(
        sources.costs
    )
    weekly_totals = (
        timeline.overall(entry=first_session("channel_name", "event_date"))
        .rows.where("instant >= entry.instant")
        .groupBy(
            "entry.channel_name",
            week_start("entry.event_date").alias("cohort_week"),
            week_start("coalesce(event_date, conv_date)").alias("week"),
        )
        .agg(
            F.expr("count_if(NOT is_order AND event_id = entry.event_id) AS entrants"),
            F.count_if("is_order").alias("orders"),
            F.sum("cost").alias("cost"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("channel_name", "cohort_week")
    return weekly_totals.select(
        "channel_name",
        "cohort_week",
        F.expr("int(datediff(week, cohort_week) div 7) AS age_weeks"),
        F.sum("entrants").over(cohort_window).alias("cohort_users"),
        "orders",
        "cost",
        "revenue",
        F.sum("cost").over(cohort_window.orderBy("week")).alias("cumulative_cost"),
        F.sum("revenue")
        .over(cohort_window.orderBy("week"))
        .alias("cumulative_revenue"),
    )


def acquisition_cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly spend and revenue for user cohorts defined by acquisition channel and week."""
    return cohort_payback(read_sources(spark, data_dir))


def build_exposure_groups(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count ``users`` and ``buyers`` for each distinct sorted set of ``channels`` seen up to a user's first order.

    Events are pre-aggregated to one row per user and channel, so the collected lists do not grow with session count.
    """
    orders = orders_with_valid_time(conversions).selectExpr(
        "user_id", "NULL AS channel_name", "ordered_at AS instant"
    )
    events = timed_sessions(sessions).select(*orders.columns).union(orders)
    users = (
        events.groupBy("user_id", "channel_name")
        .agg(F.min("instant").alias("since"))
        .groupBy("user_id")
        .agg(
            F.expr(
                "collect_list(struct(channel_name, since)) FILTER (WHERE channel_name IS NOT NULL) AS seen"
            ),
            F.expr("min(since) FILTER (WHERE channel_name IS NULL) AS first_order"),
        )
    )
    channels = F.expr(
        "sort_array(filter(seen, c -> first_order IS NULL OR c.since <= first_order).channel_name)"
    )
    exposure_groups = users.groupBy(channels.alias("channels")).agg(
        F.count("*").alias("users"), F.count("first_order").alias("buyers")
    )
    return exposure_groups.where("array_size(channels) > 0")


def compute_pair_lift(exposure_groups: DataFrame) -> DataFrame:
    """Compute conversion rate and lift over the overall rate for channel pairs in ``build_exposure_groups`` output."""
    overall_rate = exposure_groups.agg(
        F.try_divide(F.sum("buyers"), F.sum("users"))
    ).scalar()
    return (
        exposure_groups.select(
            "*", F.posexplode("channels").alias("index", "channel_a")
        )
        .withColumn(
            "channel_b",
            F.expr("explode(slice(channels, index + 2, array_size(channels)))"),
        )
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("users").alias("users"), F.sum("buyers").alias("buyers"))
        .withColumn("conversion_rate", F.col("buyers") / F.col("users"))
        .withColumn("lift", F.try_divide("conversion_rate", overall_rate))
    )


def channel_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion lift of each channel pair's shared audience relative to all visitors."""
    return compute_pair_lift(
        build_exposure_groups(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )
