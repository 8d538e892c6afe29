"""Data-driven attribution: how exposure to each channel changes the odds of an order."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.analytics.audiences import build_exposure_groups
from touchline.models.fitting import minimise
from touchline.sources.folders import materialize, materialize_with_aggregates
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import CONVERSIONS, SESSIONS

_TOLERANCE = 3e-11


def fit_channel_effects(
    exposure_groups: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of conversion on one binary feature per channel, from ``build_exposure_groups`` output.

    Minimises the mean log loss plus ``l2_penalty`` times the squared channel coefficients. Users with identical
    exposure form one weighted example. The odds are null if all users or no users converted.
    """
    exposure_groups, (user_count, buyer_count) = materialize_with_aggregates(
        exposure_groups, "sum(users)", "sum(buyers)"
    )
    # Prefix the channel parameter names to reserve the empty name for the intercept.
    names_sql = "explode(array_prepend(transform(channels, channel -> '+' || channel), '')) AS name"
    features = materialize(
        exposure_groups.selectExpr(
            "unhex(md5(to_json(channels))) AS example", "users", "buyers", names_sql
        )
    )
    totals = materialize(
        features.groupBy("name").agg(
            F.sum("users").alias("users"), F.sum("buyers").alias("buyers")
        )
    )

    def compute_derivatives(coefficients: DataFrame) -> DataFrame:
        log_odds = F.sum("value").over(Window.partitionBy("example"))
        return (
            features.join(coefficients, "name")
            .withColumn("z", log_odds)
            .selectExpr(
                "name",
                "if(name = '', users * (greatest(z, 0) + log1p(exp(-abs(z)))) - buyers * z, 0) AS loss",
                "users / (1 + exp(-z)) - buyers AS slope",
                "users / (2 + exp(z) + exp(-z)) AS bend",
            )
        )

    fitted = totals.selectExpr("name", "double(NULL) AS value")
    if buyer_count and buyer_count < user_count:
        base_log_odds = math.log(buyer_count / (user_count - buyer_count))
        initial_exprs = (
            f"if(name = '', {base_log_odds}D, 0) AS value",
            f"if(name = '', 0, {l2_penalty * user_count}D) AS penalty",
        )
        fitted = minimise(
            totals.selectExpr("name", *initial_exprs),
            compute_derivatives,
            _TOLERANCE * math.sqrt(user_count),
        )
    base_odds = (
        fitted.where("name = ''").select(F.exp("value")).scalar().alias("base_odds")
    )
    output_columns = (
        F.expr("substr(name, 2) AS channel_name"),
        "users",
        "buyers",
        F.exp("value").alias("odds_ratio"),
        base_odds,
    )
    return totals.where("name != ''").join(fitted, "name").select(*output_columns)


def logistic_channel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's conversion odds ratio from buyers and non-buyers."""
    return fit_channel_effects(
        build_exposure_groups(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )
