"""Predict short-term conversion propensity for known visitors."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import SECONDS_PER_DAY, days_since_epoch
from touchline.operators.scoring import IS_CLOSER, IS_HOLDER
from touchline.operators.timeline import all_events
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import CONVERSIONS, SESSIONS

_TRAINING_PERIODS = 2
_PENALTY = 0.02
_WEIGHT_DECIMAL_PLACES = 5

# Aggregates over a user's events, where ``age`` is the number of days from the event to the prediction time.
_VISIT = "age > 0 AND NOT is_order"
_ORDER = "age > 0 AND is_order"
_FEATURES = {
    "visits": f"log1p(count_if({_VISIT}))",
    "recent_visits": f"log1p(count_if({_VISIT} AND age <= 14))",
    "interest": f"log1p(count_if({_VISIT} AND {IS_HOLDER}))",
    "recent_interest": f"log1p(count_if({_VISIT} AND {IS_HOLDER} AND age <= 14))",
    "intent": f"log1p(count_if({_VISIT} AND {IS_CLOSER}))",
    "recent_intent": f"log1p(count_if({_VISIT} AND {IS_CLOSER} AND age <= 14))",
    "orders": f"log1p(count_if({_ORDER}))",
    "absence": f"log1p(min(age) FILTER (WHERE {_VISIT}))",
    "freshness": f"exp(-min(age) FILTER (WHERE {_VISIT}) / 7)",
    "tenure": f"log1p(max(age) FILTER (WHERE {_VISIT}))",
}


def _build_feature_snapshots(
    events: DataFrame, snapshot_times: Sequence[int], horizon_days: int
) -> DataFrame:
    """Build point-in-time features for users with a prior visit, labelled by whether they order within the horizon."""
    events_with_age = events.withColumn(
        "moment", F.explode(F.lit(list(snapshot_times)))
    ).selectExpr("*", f"(moment - instant) / {SECONDS_PER_DAY} AS age")
    snapshots = events_with_age.groupBy("user_id", "moment").agg(
        F.expr(f"count_if({_VISIT}) AS sessions"),
        F.expr(
            f"double(bool_or(is_order AND age <= 0 AND age > -{horizon_days})) AS label"
        ),
        *(
            F.expr(f"{feature_sql} AS {name}")
            for name, feature_sql in _FEATURES.items()
        ),
    )
    return snapshots.where("sessions > 0")


def _fit_propensity(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability column. Uses the base rate unless both classes are present."""
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return F.lit(base_rate)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_PENALTY, tol=1e-3
    ).fit(vectors)
    # Round the weights to remove floating-point noise from parallel sums, so that reruns give identical results.
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _WEIGHT_DECIMAL_PLACES
    )
    terms = (
        f"{weight}D * {name}" for weight, name in zip(weights, _FEATURES, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({intercept}D + {' + '.join(terms)})))")


def predict_order_propensity(
    sessions: DataFrame, conversions: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` orders within the following ``horizon_days``.

    The model is trained on snapshots taken one and two horizons earlier. Rows on or after the cutoff are ignored.
    """
    cutoff_time = days_since_epoch(cutoff) * SECONDS_PER_DAY
    snapshot_times = [
        cutoff_time - period * horizon_days * SECONDS_PER_DAY
        for period in range(_TRAINING_PERIODS + 1)
    ]
    visits = sessions.where(F.col("event_date") < cutoff.isoformat())
    orders = conversions.where(F.col("conv_date") < cutoff.isoformat())
    snapshots = materialize(
        _build_feature_snapshots(
            all_events(visits, orders), snapshot_times, horizon_days
        )
    )
    probability = _fit_propensity(snapshots.where(F.col("moment") < cutoff_time))
    return snapshots.where(F.col("moment") == cutoff_time).select(
        "user_id", "sessions", probability.alias("probability")
    )


def conversion_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 14)
) -> DataFrame:
    """Predict the probability that each known visitor orders in the two weeks starting at ``cutoff``."""
    return predict_order_propensity(
        *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS), cutoff
    )
