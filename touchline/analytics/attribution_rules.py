"""Alternative rule-based attribution models to compare with the built-in model."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import SECONDS_PER_DAY
from touchline.operators.credit import with_channel_credit, rule_measures
from touchline.operators.journeys import Journeys, orders_without_valid_time
from touchline.operators.scoring import with_scores
from touchline.operators.slices import max_of, min_of, sum_of
from touchline.operators.timeline import (
    ORDER_COUNT,
    PER_CHANNEL,
    SESSION_COUNT,
    Timeline,
    last_session,
)
from touchline.sources.inputs import Sources, read_inputs, read_sources
from touchline.sources.schemas import CONVERSIONS, SESSIONS

_METRIC_EXPRS = {"orders": "1D", "revenue": "revenue"}

# Limits the doublings per era so that weights can be summed and normalized without overflowing a double.
_HALF_LIVES_PER_ERA = 400


class PositionRule(NamedTuple):
    """A position-based attribution rule, defined as SQL expressions over the journey length ``n``."""

    first: str
    each_later: str
    extra_for_last: str


_ENDPOINT_SHARE = "if(n > 2, 0.4D, 0.5D)"
_MIDDLE_SHARE = "if(n > 2, 0.2D / (n - 2), 0)"
COMMON_RULES = {
    "first_touch": PositionRule("1", "0", "0"),
    "last_touch": PositionRule("0", "0", "1"),
    "linear": PositionRule("1 / n", "1 / n", "0"),
    "position_based": PositionRule(
        _ENDPOINT_SHARE, _MIDDLE_SHARE, f"{_ENDPOINT_SHARE} - {_MIDDLE_SHARE}"
    ),
}


def compare_rules(
    sessions: DataFrame,
    conversions: DataFrame,
    rules: Mapping[str, PositionRule] = COMMON_RULES,
) -> DataFrame:
    """Compute attributed orders and revenue per channel for each rule, in a single pass over the timelines.

    Each session row accumulates its ``first`` or ``each_later`` share of all subsequent orders. Each order row
    attributes its ``extra_for_last`` share to the channel of its last session.
    """
    credit_measures, stack_args = {}, []
    for model, rule in rules.items():
        stack_args.append(f"'{model}'")
        for metric, expr in _METRIC_EXPRS.items():
            first_col = f"{model}_{metric}_first"
            later_col = f"{model}_{metric}_later"
            credit_measures[first_col] = sum_of(
                f"{expr} * ({rule.first})", where="is_order"
            )
            credit_measures[later_col] = sum_of(
                f"{expr} * ({rule.each_later})", where="is_order"
            )
            stack_args.append(
                f"sum(if(is_order, {expr} * ({rule.extra_for_last}), if(n = 1, {first_col}, {later_col})))"
            )
    timeline = (
        Timeline.of_journeys(sessions, conversions)
        .forward(n=SESSION_COUNT, latest=last_session("channel_name"))
        .where("n > 0")
        .backward(**credit_measures)
    )
    by_model = F.expr(
        f"stack({len(rules)}, {', '.join(stack_args)}) AS (model, orders, revenue)"
    )
    return (
        timeline.rows.groupBy("latest.channel_name")
        .agg(by_model)
        .select("model", "channel_name", *_METRIC_EXPRS)
    )


def rule_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders and revenue per channel across the four common attribution rules."""
    return compare_rules(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def attribute_by_recency(
    sessions: DataFrame, conversions: DataFrame, half_life_days: float = 7.0
) -> DataFrame:
    """Attribute orders and revenue per channel and day using exponential time decay.

    Only weight ratios matter, so each session gets one weight, doubling every half-life, for all its journeys. To
    avoid overflow, time is bucketed into separately scaled eras. An order is normalized in the era of its last session,
    over the sessions of that era and the previous one. Older sessions have a share below 2 ** -400 and are ignored.
    """
    half_life = f"{half_life_days * SECONDS_PER_DAY}D"

    def era_expr(time_col: str) -> str:
        return f"floor({time_col} / {half_life} / {_HALF_LIVES_PER_ERA})"

    timeline = Timeline.of_journeys(sessions, conversions).forward(
        own_era=max_of(era_expr("instant"), "NOT is_order")
    )
    eras = f"if(NOT is_order AND {era_expr('last_order')} > own_era, array(own_era, own_era + 1), array(own_era))"
    per_weight = {
        f"{name}_per_weight": sum_of(f"{expr} / total", "is_order")
        for name, expr in _METRIC_EXPRS.items()
    }
    weighted = (
        timeline.with_columns(era=f"explode({eras})")
        .where("era IS NOT NULL")
        .with_columns(
            weight=f"power(2, instant / {half_life} - era * {_HALF_LIVES_PER_ERA})"
        )
        .forward(["era"], total=sum_of("weight", where="NOT is_order"))
        .backward(["era"], **per_weight)
    )
    totals = (
        F.expr(f"sum(weight * {name}_per_weight) AS {name}") for name in _METRIC_EXPRS
    )
    return (
        weighted.sessions()
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(*totals)
    )


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay attribution with a seven-day half-life."""
    return attribute_by_recency(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def attribute_last_paid_touch(sources: Sources) -> DataFrame:
    """Attribute each order to the last paid session in its journey, falling back to its last session."""
    touch = last_session("channel_name", preferring="cost > 0")
    timeline = Timeline.of_journeys(sources.sessions, sources.conversions).with_costs(
        sources.costs.where("cost > 0")
    )
    orders = (
        timeline.forward(choice=touch)
        .orders()
        .selectExpr("event_id AS conv_id", "revenue", "instant", "choice")
    )
    return orders.unionByName(
        orders_without_valid_time(sources.conversions), allowMissingColumns=True
    ).selectExpr(
        "conv_id",
        "revenue",
        "CASE choice.preferred WHEN true THEN 'paid' WHEN false THEN 'unpaid' ELSE 'none' END AS basis",
        "choice.event_id AS session_id",
        "choice.channel_name",
        "instant - choice.instant AS seconds_before",
    )


def last_paid_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last paid session before each order, falling back to the last session of any kind."""
    return attribute_last_paid_touch(read_sources(spark, data_dir))


def credit_by_window(
    sessions: DataFrame, conversions: DataFrame, windows: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute the built-in model's credit per channel for each lookback window, given in days.

    For each channel in a journey, one marker row is added to the timeline at the order and one just before each window
    starts. The counts within a window are then the difference between the running counts at two markers.
    """

    def explode_markers(events: DataFrame) -> DataFrame:
        lookback_days = F.when(F.col("is_order"), F.lit([None, *sorted(set(windows))]))
        marker_time = F.expr(
            f"instant - coalesce(window_days * {SECONDS_PER_DAY}L + 1, 0)"
        )
        return events.withColumn(
            "window_days", F.explode_outer(lookback_days)
        ).withColumn("instant", marker_time)

    timeline = Timeline.of_journeys(sessions, conversions, slice_as=explode_markers)
    measures = rule_measures()
    opening = measures.pop("opening")
    markers = (
        timeline.with_orders(explode_markers(timeline.order_channels()))
        .forward(PER_CHANNEL, latest=last_session(), **measures)
        .backward(PER_CHANNEL, opening=opening)
        .orders()
    )

    at_order = F.expr(
        "max(if(window_days IS NULL, struct(sessions, holders, closing, latest), NULL))"
    )
    order_channels = (
        markers.repartition("event_id")
        .withColumn(
            "at_order", at_order.over(Window.partitionBy("event_id", "channel_name"))
        )
        .where("at_order.sessions > sessions")
        .selectExpr(
            "event_id",
            "window_days",
            "channel_name",
            "revenue",
            "opening",
            "at_order.sessions - sessions AS sessions",
            "at_order.holders - holders AS holders",
            "if(at_order.closing.instant > instant, at_order.closing, at_order.latest) AS closing",
        )
    )
    return (
        with_channel_credit(order_channels, "event_id", "window_days")
        .groupBy("window_days", "channel_name")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("ihc").alias("ihc"),
            F.expr("sum(ihc * revenue) AS ihc_revenue"),
        )
    )


def attribution_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare credit per channel across lookback windows of 1, 7, 30 and 90 days."""
    return credit_by_window(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def build_journeys_since_last_order(
    sessions: DataFrame, conversions: DataFrame
) -> Journeys:
    """Build journeys that assign each session only to its user's next order, adding that order's ``order_number``."""
    timeline = (
        Timeline.of_journeys(sessions, conversions)
        .forward(earlier_orders=ORDER_COUNT)
        .backward(
            next_order=min_of("struct(instant, event_id, revenue)", where="is_order")
        )
    )
    journey_sessions = timeline.with_columns(
        session_id="event_id",
        conv_id="next_order.event_id",
        ordered_at="next_order.instant",
        revenue="next_order.revenue",
        order_number="earlier_orders + 1",
    ).sessions()
    return Journeys(journey_sessions, timeline.slices)


def journeys_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the built-in model to journeys that reset after each order, so no session is credited twice."""
    journeys = build_journeys_since_last_order(
        *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS)
    )
    return with_scores(journeys).rows.select(
        "session_id", "conv_id", "order_number", "ihc"
    )


def shapley_values(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute each channel's Shapley value, valuing a coalition by the journeys that use only its channels.

    The closed form avoids enumerating coalitions: a journey with k channels contributes 1/k to each of them.
    """
    order_channels = Timeline.of_journeys(sessions, conversions).order_channels()
    return (
        order_channels.withColumn(
            "share", 1 / F.count("*").over(Window.partitionBy("event_id"))
        )
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("share").alias("orders"),
            F.expr("sum(share * revenue) AS revenue"),
        )
    )


def shapley_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders and revenue to channels by Shapley value, ignoring touch sequence and frequency."""
    return shapley_values(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def count_assists(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the journeys each channel closed (last touch) or assisted (earlier touch), and sum their full revenue."""
    touches = (
        Timeline.of_journeys(sessions, conversions)
        .by_channel()
        .forward(PER_CHANNEL, touches=SESSION_COUNT, latest=last_session())
        .orders()
    )
    return (
        touches.withColumn(
            "closes",
            F.col("latest") == F.max("latest").over(Window.partitionBy("event_id")),
        )
        .withColumn("assists", F.expr("touches > int(closes)"))
        .groupBy("channel_name")
        .agg(
            F.count_if("closes").alias("closed"),
            F.count_if("assists").alias("assisted"),
            F.expr("sum(if(closes, revenue, 0)) AS closed_revenue"),
            F.expr("sum(if(assists, revenue, 0)) AS assisted_revenue"),
        )
        .withColumn("assist_ratio", F.try_divide("assisted", "closed"))
    )


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last-touch and assisted conversions per channel."""
    return count_assists(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
