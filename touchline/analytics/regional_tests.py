"""Analysis of geo holdout experiments, in which a channel is paused in some regional markets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import is_valid_date
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import MARKET_TABLES


def _weight_market_days(
    markets: DataFrame, sales: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate sales by market and day, adding a ``weight`` so a market's weighted sum is its change per household."""
    market_window = Window.partitionBy("market_id")
    in_test_period = F.col("date") >= start_date.isoformat()
    return (
        sales.where(is_valid_date("date"))
        .groupBy("market_id", "date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(markets.where("households > 0"), "market_id")
        .withColumns(
            {
                "during": F.count_if(in_test_period).over(market_window),
                "before": F.count_if(~in_test_period).over(market_window),
            }
        )
        .where("during > 0 AND before > 0")
        .withColumn(
            "weight",
            1
            / F.when(in_test_period, F.col("during")).otherwise(-F.col("before"))
            / F.col("households"),
        )
        .select("market_id", "date", "paused_channel", "revenue", "weight")
    )


def estimate_pause_effects(
    markets: DataFrame, spend: DataFrame, sales: DataFrame, start_date: date
) -> DataFrame:
    """Estimate the revenue and spend change per paused channel from ``start_date`` on, relative to control markets.

    Uses difference-in-differences on mean daily amounts per household, so no attribution model is needed. Days without
    a sales record are treated as missing and excluded, as are markets without data in both the pre-test and test
    periods. Days without a spend record count as zero spend. Records are aggregated by day before any join, so a large
    market does not become a hot key. Metrics are null when there are too few markets to compute them.
    """
    market_days = materialize(_weight_market_days(markets, sales, start_date))
    changes = market_days.groupBy("paused_channel", "market_id").agg(
        F.expr("sum(weight * revenue) AS change")
    )
    moments = (
        "count(*) AS markets",
        "avg(change) AS mean",
        "var_samp(change) / count(*) AS squared_error",
    )
    group_stats = materialize(
        changes.groupBy(F.col("paused_channel").alias("channel_name")).agg(
            *map(F.expr, moments)
        )
    )
    control = (
        group_stats.where("channel_name IS NULL")
        .select(F.struct("markets", "mean", "squared_error"))
        .scalar()
    )
    costs = (
        spend.groupBy("market_id", "date", "channel_name")
        .agg(F.sum("cost").alias("cost"))
        .join(market_days, ["market_id", "date"])
        .groupBy("channel_name")
        .agg(
            F.expr(
                "sum(weight * cost) FILTER (WHERE paused_channel = channel_name) AS in_test"
            ),
            F.expr(
                "sum(weight * cost) FILTER (WHERE paused_channel IS NULL) AS in_control"
            ),
        )
    )
    return (
        group_stats.where("channel_name IS NOT NULL")
        .join(costs, "channel_name", "left")
        .withColumn("control", control)
        .selectExpr(
            "channel_name",
            "markets AS test_markets",
            "coalesce(control.markets, 0) AS control_markets",
            "mean - control.mean AS revenue_change",
            "coalesce(in_test, 0) / markets - coalesce(in_control, 0) / control.markets AS cost_change",
            "sqrt(squared_error + control.squared_error) AS std_error",
        )
        .withColumn("incremental_roas", F.try_divide("revenue_change", "cost_change"))
    )


def regional_pause_test(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 4, 7)
) -> DataFrame:
    """Estimate the revenue lost and spend saved by pausing each channel, to validate attributed returns."""
    return estimate_pause_effects(
        *read_inputs(spark, data_dir, *MARKET_TABLES), start_date
    )
