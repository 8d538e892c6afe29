"""Data quality checks for missing, duplicate and late-arriving records in the input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import SECONDS_PER_DAY, format_instant, with_instant
from touchline.functions.metrics import sum_or_zero
from touchline.operators.checks import count_violations
from touchline.operators.percentiles import exact_percentiles
from touchline.operators.slices import max_of
from touchline.operators.timeline import Timeline
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COSTS,
    FEEDS,
    INPUT_TABLES,
    SESSION_FEED,
    SESSIONS,
    FeedSpec,
)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type and non-null count, plus the table's row count, in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count(df[index]).alias("non_null"),
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    table_stats = df.agg(
        F.array(*column_stats).alias("cells"), F.count("*").alias("row_count")
    )
    return table_stats.select(
        F.lit(table_name).alias("table_name"), F.inline("cells"), "row_count"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all seven input tables."""
    return reduce(
        DataFrame.union,
        (
            profile(read_input(spark, data_dir, spec), spec.name)
            for spec in INPUT_TABLES
        ),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key and not-null violations that would result from appending each feed to its target table."""
    appended_tables = {}
    for feed in FEEDS:
        target, deliveries = read_inputs(spark, data_dir, feed.target, feed)
        appended_tables[feed.target] = target.union(
            deliveries.select(*feed.target.columns)
        )
    return count_violations(appended_tables)


def classify_costs(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Count rows and sum spend by channel and cost status; costs without a session are orphans with a null channel."""
    status = (
        F.when(F.isnull("known"), "orphan")
        .when(F.isnull("billed"), "no_cost_row")
        .when(F.isnull("cost"), "null_cost")
        .when(F.col("cost") == 0, "zero")
        .when(F.col("cost") < 0, "negative")
        .otherwise("positive")
    )
    session_rows = sessions.selectExpr("*", "true AS known")
    cost_rows = costs.selectExpr("*", "true AS billed")
    joined = session_rows.join(cost_rows, "session_id", "full")
    return joined.groupBy("channel_name", status.alias("status")).agg(
        F.count("*").alias("row_count"), sum_or_zero("cost").alias("cost")
    )


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing, null and negative ad costs, and the spend excluded from the report."""
    return classify_costs(*read_inputs(spark, data_dir, SESSIONS, COSTS))


def find_duplicate_orders(
    conversions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after another order with the same user and revenue.

    Each duplicate is linked to the original order that started its chain.
    """
    orders = (
        Timeline.of_orders(conversions)
        .with_columns(
            amount="revenue + 0D"
        )  # Normalize -0.0 to 0.0 so they group together.
        .earlier(per=["amount"], previous=max_of("instant"))
        .with_columns(
            is_duplicate=f"coalesce(instant - previous <= {within_seconds}, false)"
        )
        .forward(
            per=["amount"],
            original=max_of("struct(instant, event_id)", where="NOT is_duplicate"),
        )
    )
    return orders.rows.where("is_duplicate").selectExpr(
        "event_id AS conv_id",
        "user_id",
        "revenue",
        "original.event_id AS original_conv_id",
        "instant - original.instant AS seconds_after",
    )


def duplicate_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders resubmitted under a new ID within a minute, which inflate attributed orders and revenue."""
    return find_duplicate_orders(read_input(spark, data_dir, CONVERSIONS))


def measure_lateness(deliveries: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """Summarize the lag in seconds from event time to arrival by feed and received date, deduplicating deliveries."""

    def compute_lags(feed: FeedSpec) -> DataFrame:
        return with_instant(deliveries[feed], *feed.clock).select(
            F.lit(feed.name).alias("feed"),
            F.substring(format_instant("unix_seconds(received_at)"), 1, 10).alias(
                "received_date"
            ),
            "delivery_id",
            F.expr("unix_seconds(received_at) - instant AS lag"),
        )

    keys = ["feed", "received_date"]
    lags = reduce(DataFrame.union, map(compute_lags, deliveries)).distinct()
    totals = lags.groupBy(*keys).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("lag") > SECONDS_PER_DAY).alias("over_one_day"),
        F.max("lag").alias("max_seconds"),
    )
    return totals.join(exact_percentiles(lags, keys, "lag", [50, 95]), keys).selectExpr(
        *keys,
        "deliveries",
        "over_one_day",
        "p50 AS p50_seconds",
        "p95 AS p95_seconds",
        "max_seconds",
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag for sessions and conversions, which determines the lookback window a refresh needs."""
    return measure_lateness(
        {
            feed: read_input(spark, data_dir, feed)
            for feed in (SESSION_FEED, CONVERSION_FEED)
        }
    )
