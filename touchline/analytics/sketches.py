"""Approximate aggregations using bounded-size sketches, which shuffle a few kilobytes per group instead of its rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import is_valid_date, week_start
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import COSTS, SESSIONS, TableSpec
from touchline.sources.tables import Warehouse

# Sketches of 2 ** 14 entries have a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 10_000
# Each scan task produces a sketch. Pre-merge them in groups of this size so no single task has to merge them all.
_MERGE_GROUP = "spark_partition_id() div 1000"

DAILY_REACH = TableSpec(
    "daily_reach",
    {
        "channel_name": "string",
        "date": "string",
        "sessions": "bigint",
        "users": "binary",
    },
    key=("date",),
)


def _with_user_hash(sessions: DataFrame) -> DataFrame:
    """Add a hash of the user id to use as sketch input, because sketches ignore empty strings."""
    return sessions.withColumn("visitor", F.xxhash64("user_id"))


def summarise_daily_reach(sessions: DataFrame) -> DataFrame:
    """Build ``DAILY_REACH`` rows: a session count and a HyperLogLog sketch of users per channel and valid date."""
    return (
        _with_user_hash(sessions.where(is_valid_date("event_date")))
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg("visitor", _LOG_SKETCH_SIZE).alias("users"),
        )
    )


def combine_reach(daily_reach: DataFrame) -> DataFrame:
    """Roll up daily reach into each channel's sessions and estimated distinct users per day, per week and overall."""
    periods = F.create_map(
        F.lit("day"),
        "date",
        F.lit("week"),
        week_start("date"),
        F.lit("all"),
        F.lit("all"),
    )
    approx_users = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("users")), F.sum("sessions")
    )
    return (
        daily_reach.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("channel_name", "grain", "period")
        .agg(F.sum("sessions").alias("sessions"), approx_users.alias("users"))
    )


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per channel and day, then use them to estimate each channel's distinct visitors."""
    table = Warehouse.scratch(spark)[DAILY_REACH]
    table.replace(summarise_daily_reach(read_input(spark, data_dir, SESSIONS)))
    return combine_reach(table.read())


def _channel_pairs(channels: DataFrame) -> DataFrame:
    """Build all pairs (``channel_a`` < ``channel_b``) from distinct channel names, repartitioned across all cores."""
    numbered = channels.withColumn(
        "number", F.row_number().over(Window.orderBy("channel_name"))
    )
    left = numbered.selectExpr("number", "channel_name AS channel_a")
    right = numbered.where("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number", "channel_name AS channel_b"
    )
    return left.join(right, "number").repartition(
        channels.sparkSession.sparkContext.defaultParallelism
    )


def estimate_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection of each channel pair, using one theta sketch per channel."""
    sketch = F.theta_sketch_agg("visitor", _LOG_SKETCH_SIZE).alias("audience")
    visits = _with_user_hash(sessions).selectExpr(
        "channel_name", "visitor", f"{_MERGE_GROUP} AS part"
    )
    merged = F.theta_union_agg("audience", _LOG_SKETCH_SIZE).alias("audience")
    audiences = materialize(
        visits.groupBy("channel_name", "part")
        .agg(sketch)
        .groupBy("channel_name")
        .agg(merged)
    )
    return (
        _channel_pairs(audiences.select("channel_name"))
        .join(audiences.toDF("channel_a", "a"), "channel_a")
        .join(audiences.toDF("channel_b", "b"), "channel_b")
        .withColumn(
            "union_users",
            F.theta_sketch_estimate(F.theta_union("a", "b", _LOG_SKETCH_SIZE)),
        )
        .withColumn(
            "shared_users",
            F.least(
                F.theta_sketch_estimate(F.theta_intersection("a", "b")), "union_users"
            ),
        )
        .selectExpr(
            "channel_a",
            "channel_b",
            "union_users",
            "shared_users",
            "shared_users / union_users AS jaccard",
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared visitor counts for each pair of channels."""
    return estimate_overlap(read_input(spark, data_dir, SESSIONS))


def estimate_price_percentiles(
    sessions: DataFrame, costs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive costs per channel; each is an observed price with at most 0.01% rank error."""
    prices = F.percentile_approx(
        "cost", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sessions.join(costs.where("cost > 0"), "session_id")
        .groupBy("channel_name")
        .agg(F.count("*").alias("paid_sessions"), prices.alias("prices"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices")).alias(
                "percentile", "cost"
            ),
        )
        .select("channel_name", "percentile", "paid_sessions", "cost")
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cost per paid session for each channel."""
    return estimate_price_percentiles(*read_inputs(spark, data_dir, SESSIONS, COSTS))


def find_frequent_users(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every user with at least ``min_share`` of all sessions, without shuffling the sessions.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The sketch is sized for an
    error of ``min_share / 4`` and the threshold is ``0.75 * min_share``, so no user below ``min_share / 2`` is returned.
    """
    counters = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        sessions.selectExpr("user_id", f"{_MERGE_GROUP} AS part")
        .groupBy("part")
        .agg(
            F.count("*").alias("sessions"),
            F.expr(f"approx_top_k_accumulate(user_id, {counters}) AS sketch"),
        )
        .groupBy(
            F.lit("all")
        )  # Emits no row for empty input, where a global aggregate would fail to combine sketches.
        .agg(
            F.sum("sessions").alias("total_sessions"),
            F.expr(f"approx_top_k_combine(sketch, {counters}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (user_id, sessions)",
            "total_sessions",
        )
        .withColumn("share", F.col("sessions") / F.col("total_sessions"))
        .where(F.col("share") >= 0.75 * min_share)
    )


def approx_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by session share, such as crawlers and shared ids, in a single cheap pass."""
    return find_frequent_users(read_input(spark, data_dir, SESSIONS))
