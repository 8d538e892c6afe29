"""Breakdowns of the built-in model's credit by dimensions beyond channel and session date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import SECONDS_PER_DAY
from touchline.functions.metrics import ratio_or_zero, sum_or_zero
from touchline.operators.credit import (
    ORDERS_AND_REVENUE,
    build_credit_ledger,
    with_channel_credit,
    holder_measures,
    holder_share,
    rule_measures,
)
from touchline.operators.reporting import AMOUNT_COLUMNS, CHANNEL_DAY_KEY, rule_ledger
from touchline.operators.slices import count_of, sum_of
from touchline.operators.timeline import ORDER_COUNT, PER_CHANNEL, Timeline
from touchline.sources.inputs import Sources, read_inputs, read_sources
from touchline.sources.schemas import CONVERSIONS, SESSIONS


def credit_by_session(sources: Sources) -> DataFrame:
    """Sum cost and credit per session; cost is null without a cost row, and credit is null without a journey."""
    keys = ["session_id", *CHANNEL_DAY_KEY]
    return (
        rule_ledger(sources, keys)
        .groupBy(*keys)
        .agg(*(F.sum(column).alias(column) for column in AMOUNT_COLUMNS))
    )


def session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost and credit for each billed or credited session, for value-based bidding on ad platforms."""
    return credit_by_session(read_sources(spark, data_dir))


def spend_by_outcome(session_credit: DataFrame) -> DataFrame:
    """Split each channel's cost in ``credit_by_session`` output into credited, uncredited and unconverted spend."""
    return (
        session_credit.where("cost IS NOT NULL")
        .groupBy("channel_name")
        .agg(
            F.sum("cost").alias("cost"),
            F.expr("sum(if(ihc > 0, cost, 0)) AS credited_cost"),
            F.expr("sum(if(ihc = 0, cost, 0)) AS uncredited_cost"),
            F.expr("sum(if(ihc IS NULL, cost, 0)) AS unconverted_cost"),
        )
        .withColumn("unconverted_share", ratio_or_zero("unconverted_cost", "cost"))
    )


def unconverted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's spend on sessions with no subsequent order."""
    return spend_by_outcome(credit_by_session(read_sources(spark, data_dir)))


def credit_by_order_date(sources: Sources) -> DataFrame:
    """Sum credit, revenue and cost per channel and order date, splitting session cost evenly across its journeys."""
    order_channels = (
        Timeline.of_journeys(sources.sessions, sources.conversions)
        .by_channel()
        .with_costs(sources.costs)
        .backward(PER_CHANNEL, journeys=ORDER_COUNT)
        .forward(PER_CHANNEL, journey_cost=sum_of("cost / journeys"), **rule_measures())
        .orders()
    )
    return (
        with_channel_credit(order_channels, "event_id")
        .groupBy("channel_name", "conv_date")
        .agg(
            F.sum("ihc").alias("ihc"),
            F.expr("sum(ihc * revenue) AS ihc_revenue"),
            F.sum("journey_cost").alias("journey_cost"),
        )
    )


def conversion_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit and the associated spend by order date, for comparison with booked sales."""
    return credit_by_order_date(read_sources(spark, data_dir))


def credit_by_interaction(sources: Sources) -> DataFrame:
    """Aggregate sessions, cost, credit and view-only journey credit by channel and interaction type (click or view)."""
    keys = ["channel_name", "interaction"]
    metrics = {**ORDERS_AND_REVENUE, "view_only_ihc": "int(clicks = 0)"}
    sessions = sources.sessions.withColumn(
        "interaction", F.expr("if(impression_interaction = 1, 'view', 'click')")
    )
    timeline = Timeline.of_journeys(sessions, sources.conversions)
    credit = build_credit_ledger(
        timeline, keys, metrics, clicks=count_of("interaction = 'click'")
    )
    spend = sessions.join(sources.costs, "session_id", "left").select(
        *keys, "session_id", "cost"
    )
    return (
        spend.unionByName(credit, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("session_id").alias("sessions"),
            *(sum_or_zero(name).alias(name) for name in ("cost", *metrics)),
        )
    )


def view_through_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's cost and credit, split into click-through and view-through."""
    return credit_by_interaction(read_sources(spark, data_dir))


def credit_by_customer_type(sources: Sources) -> DataFrame:
    """Compute each channel's cost, credit from first and repeat orders, and cost per new customer."""
    metrics = {
        "new_orders": "int(order_number = 1)",
        "repeat_orders": "int(order_number > 1)",
        "new_revenue": "if(order_number = 1, revenue, 0)",
        "repeat_revenue": "if(order_number > 1, revenue, 0)",
    }
    timeline = Timeline.of_journeys(sources.sessions, sources.conversions)
    credit = build_credit_ledger(
        timeline, ["channel_name"], metrics, order_number=ORDER_COUNT
    )
    spend = sources.sessions.join(sources.costs, "session_id", "left").select(
        "channel_name", "cost"
    )
    return (
        spend.unionByName(credit, allowMissingColumns=True)
        .groupBy("channel_name")
        .agg(*(sum_or_zero(name).alias(name) for name in ("cost", *metrics)))
        .withColumn("cost_per_new_customer", ratio_or_zero("cost", "new_orders"))
    )


def new_customer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's customer acquisition cost and its credit from first and repeat orders."""
    return credit_by_customer_type(read_sources(spark, data_dir))


def credit_by_lag(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute each channel's credit and cumulative share by conversion lag, in calendar days from session to order.

    Cross-day holder credit is computed by joining daily aggregates, so the number of days bounds the work per user.
    """
    holder_aggs = holder_measures(ORDERS_AND_REVENUE)
    timeline = (
        Timeline.of_journeys(sessions, conversions)
        .forward(**rule_measures("channel_name"))
        .where("sessions > 0")
        .with_columns(day=f"floor(instant / {SECONDS_PER_DAY})")
        .materialized(
            "day", "channel_name", "holder_engagement", "revenue", *rule_measures()
        )
    )
    unpivot_expr = "stack(2, opening.channel_name, opening.instant, closing.channel_name, closing.instant)"
    endpoints = (
        timeline.orders()
        .selectExpr("day", "revenue", f"{unpivot_expr} AS (channel_name, seen_at)")
        .selectExpr(
            "channel_name",
            f"day - floor(seen_at / {SECONDS_PER_DAY}) AS lag_days",
            "1D AS ihc",
            "revenue AS ihc_revenue",
        )
    )
    same_day = (
        timeline.backward(["day"], **holder_aggs)
        .sessions()
        .selectExpr("*", "0L AS lag_days", "1L AS count")
    )
    daily_sessions = (
        timeline.sessions()
        .groupBy("user_id", "day", "channel_name", "holder_engagement")
        .count()
    )
    daily_orders = (
        timeline.orders()
        .groupBy("user_id", F.col("day").alias("order_day"))
        .agg(
            *(F.expr(measure.sql).alias(name) for name, measure in holder_aggs.items())
        )
    )
    cross_day = (
        timeline.slices.join(
            daily_sessions.withColumn("event_id", F.struct("day", "channel_name")),
            daily_orders,
        )
        .where("order_day > day")
        .selectExpr("*", "order_day - day AS lag_days")
    )

    exprs = [
        "channel_name",
        "lag_days",
        *(f"count * {holder_share(name)} AS {name}" for name in ORDERS_AND_REVENUE),
    ]
    phase_credit = (
        endpoints.union(same_day.selectExpr(*exprs))
        .union(cross_day.selectExpr(*exprs))
        .where("ihc > 0")
    )
    channel_window = Window.partitionBy("channel_name")
    return (
        phase_credit.groupBy(
            "channel_name", F.col("lag_days").cast("int").alias("lag_days")
        )
        .agg(*((F.sum(name) / 3).alias(name) for name in ORDERS_AND_REVENUE))
        .withColumn(
            "matured_share", F.sum("ihc").over(channel_window.orderBy("lag_days"))
        )
        .withColumn(
            "matured_share",
            F.col("matured_share") / F.max("matured_share").over(channel_window),
        )
    )


def credit_maturity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit by conversion lag in days, which indicates how incomplete a channel's recent results are."""
    return credit_by_lag(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
