"""Confidence intervals for each channel's return on ad spend (ROAS), and budget reallocation across channels."""

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.metrics import finite_or_null, sum_or_zero
from touchline.models.fitting import array_literal
from touchline.operators.reporting import archived_ledger
from touchline.sources.folders import materialize_with_aggregates
from touchline.sources.inputs import read_input, read_sources
from touchline.sources.schemas import RESPONSES

# Each pass narrows the search interval by a factor of 256, so seven passes exhaust double precision.
_SEARCH_PASSES, _LEVELS = 7, 257


def compute_roas_intervals(ledger: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each paid channel's ROAS, standard error and confidence interval, assuming users are independent.

    The standard error is the delta-method estimate for a ratio of sums. Bootstrapping over users converges to the same
    value, but this takes a single pass and no random sampling.
    """
    user_totals = ledger.groupBy("channel_name", "user_id").agg(
        sum_or_zero("cost").alias("c"), sum_or_zero("ihc_revenue").alias("r")
    )
    moments = (
        "sum(c) AS c",
        "sum(r) AS r",
        "sum(c * c) AS cc",
        "sum(c * r) AS cr",
        "sum(r * r) AS rr",
    )
    margin = F.col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        user_totals.groupBy("channel_name")
        .agg(*map(F.expr, moments))
        .where("c > 0")
        .withColumn("roas", F.expr("r / c"))
        .selectExpr(
            "channel_name",
            "roas",
            "sqrt(greatest(rr - 2 * roas * cr + roas * roas * cc, 0)) / c AS std_error",
        )
        .withColumns({"low": F.col("roas") - margin, "high": F.col("roas") + margin})
    )


def roas_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each channel's ROAS, based on the archived scores."""
    return compute_roas_intervals(
        archived_ledger(
            read_sources(spark, data_dir), read_input(spark, data_dir, RESPONSES)
        )
    )


def reallocate_budget(
    ledger: DataFrame, min_factor: float = 0.5, max_factor: float = 1.5
) -> DataFrame:
    """Reallocate a fixed total spend to maximise revenue, assuming revenue grows with the square root of spend.

    Only channels with positive cost and revenue are included. Each stays between ``min_factor`` and ``max_factor``
    times its current cost. At the optimum, all channels inside those bounds have the same marginal return, so their
    spend factors are proportional to their squared ROAS.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError(
            f"The bounds must be above 0 and include 1, got {min_factor} and {max_factor}."
        )
    totals = ledger.groupBy("channel_name").agg(
        F.sum("cost").alias("cost"), F.sum("ihc_revenue").alias("ihc_revenue")
    )
    is_eligible = (finite_or_null(F.col("cost")) > 0) & (
        finite_or_null(F.col("ihc_revenue")) > 0
    )
    eligible = totals.where(is_eligible).withColumn(
        "appeal", F.expr("2 * (log(ihc_revenue) - log(cost))")
    )
    channels, (low, high) = materialize_with_aggregates(
        eligible, "coalesce(min(appeal), 0)", "coalesce(max(appeal), 0)"
    )
    factor = F.expr(
        f"least(greatest(exp(appeal - level), {min_factor}D), {max_factor}D)"
    )
    for _ in range(_SEARCH_PASSES):
        levels = np.linspace(low, high, _LEVELS)
        trials = channels.selectExpr(
            "*", f"posexplode({array_literal(levels[1:-1])}) AS (trial, level)"
        )
        excess_spend = trials.groupBy("trial").agg(
            F.sum(F.col("cost") * (factor - 1)).alias("excess")
        )
        num_over_budget = excess_spend.where("excess > 0").count()
        low, high = levels[num_over_budget : num_over_budget + 2]
    plan = {
        "proposed_cost": F.col("cost") * factor,
        "expected_revenue": F.col("ihc_revenue") * F.sqrt(factor),
    }
    return (
        channels.withColumn("level", F.lit(float(high)))
        .withColumns(plan)
        .drop("appeal", "level")
    )


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the total spend across paid channels to maximise revenue, changing each by at most 50%."""
    return reallocate_budget(
        archived_ledger(
            read_sources(spark, data_dir), read_input(spark, data_dir, RESPONSES)
        )
    )
