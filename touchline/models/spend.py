"""Imputation of missing ad costs and forecasting of future ad spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import days_since_epoch
from touchline.functions.metrics import finite_or_null, ratio_or_zero, round_half_even
from touchline.operators.journeys import timed_sessions
from touchline.operators.reporting import daily_spend
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import COSTS, SESSIONS

# Estimates are rounded so that results do not depend on the order in which Spark sums doubles.
_DECIMAL_PLACES = 6
# One-off price spikes are capped at this multiple of the baseline.
_SPIKE_LIMIT = 2


def impute_costs(sessions: DataFrame, costs: DataFrame, cutoff: date) -> DataFrame:
    """Impute ``estimated_cost`` for billed sessions with a null cost and, as a holdout, for all from ``cutoff`` on.

    The estimate is the baseline price of the channel's clicks or views before the cutoff, times an hour-of-day factor.
    The baseline uses the geometric mean, which is robust to outliers; the hourly factors scale it back to the actual
    totals. A channel without prices falls back to the baseline across all channels.
    """
    group_keys = ["channel_name", "is_view", "hour"]
    billed = (
        timed_sessions(sessions)
        .join(costs, "session_id")
        .withColumns(
            {
                "is_view": F.col("impression_interaction") == 1,
                "hour": F.substring("event_time", 1, 2),
                "is_example": F.isnotnull("cost")
                & (F.col("event_date") < cutoff.isoformat()),
            }
        )
    )
    price = F.when(F.col("is_example"), finite_or_null(F.greatest("cost", F.lit(0.0))))
    stats = billed.groupBy(*group_keys).agg(
        F.count(price).alias("examples"),
        F.count_if(price > 0).alias("paid"),
        F.sum(F.log(price)).alias("log_total"),
        F.sum(price).alias("total"),
    )

    def baseline_price(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys)
        num_examples, num_paid, log_total = (
            F.sum(name).over(window) for name in ("examples", "paid", "log_total")
        )
        return F.try_divide(num_paid, num_examples) * F.exp(
            ratio_or_zero(log_total, num_paid)
        )

    baseline = F.coalesce(
        baseline_price("channel_name", "is_view"), baseline_price("is_view"), F.lit(0.0)
    )
    hour_window = Window.partitionBy("hour")
    expected = F.col("typical") * F.col("examples")
    factor = F.try_divide(
        F.sum(F.least("total", _SPIKE_LIMIT * expected)).over(hour_window),
        F.sum(expected).over(hour_window),
    )
    estimate = round_half_even(
        F.col("typical") * F.coalesce(factor, F.lit(1.0)), _DECIMAL_PLACES
    )
    estimates = materialize(
        stats.withColumn("typical", baseline).select(
            *group_keys, estimate.alias("estimated_cost")
        )
    )
    to_impute = billed.where("NOT is_example")
    return to_impute.join(estimates, group_keys).select(
        "session_id", "channel_name", "cost", "estimated_cost"
    )


def missing_cost_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 14)
) -> DataFrame:
    """Impute the null costs that the report treats as 0, and estimate recent known costs for validation."""
    return impute_costs(*read_inputs(spark, data_dir, SESSIONS, COSTS), cutoff)


def forecast_spend(
    spend: DataFrame, start: date, days: int = 14, history_weeks: int = 4
) -> DataFrame:
    """Compute each paid channel's ``forecast_cost`` for ``days`` days from ``start``, using earlier ``daily_spend``.

    The forecast is the channel's recent daily mean with spikes capped, times a weekday factor shared by all channels.
    """
    first_day = days_since_epoch(start)
    history_days = 7 * history_weeks
    channel_window = Window.partitionBy("channel_name")
    recent_cost = F.when(
        F.col("day") >= first_day - history_days, finite_or_null(F.col("cost"))
    )
    history = (
        spend.where(F.col("date") < start.isoformat())
        .withColumn("recent", F.greatest(recent_cost, F.lit(0.0)))
        .withColumns(
            {
                "trimmed": F.least(
                    "recent",
                    _SPIKE_LIMIT * F.sum("recent").over(channel_window) / history_days,
                ),
                "is_paid": F.sum("cost").over(channel_window) > 0,
            }
        )
        .where("is_paid")
    )
    means = (
        history.withColumn(
            "target",
            F.explode(F.sequence(F.lit(first_day), F.lit(first_day + days - 1))),
        )
        .groupBy("channel_name", "target")
        .agg(
            F.expr(f"sum(trimmed) / {history_days} AS any_day"),
            F.expr(
                f"sum(if(pmod(target - day, 7) = 0, trimmed, 0)) / {history_weeks} AS same_weekday"
            ),
        )
    )
    day_window = Window.partitionBy("target")
    weekday_factor = ratio_or_zero(
        F.sum("same_weekday").over(day_window), F.sum("any_day").over(day_window)
    )
    return means.select(
        "channel_name",
        F.expr("string(date_from_unix_date(target)) AS date"),
        round_half_even(F.col("any_day") * weekday_factor, _DECIMAL_PLACES).alias(
            "forecast_cost"
        ),
    )


def channel_spend_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 4, 14)
) -> DataFrame:
    """Forecast each channel's daily ad spend for the two weeks from ``start``, for budget pacing."""
    return forecast_spend(
        daily_spend(*read_inputs(spark, data_dir, SESSIONS, COSTS)), start
    )
