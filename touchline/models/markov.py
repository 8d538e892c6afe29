"""Attribution by removal effects in a first-order Markov chain over converting and non-converting paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.sparse_inverse import STATES_PER_TASK, compute_selected_inverse
from touchline.operators.slices import max_of
from touchline.operators.timeline import Timeline
from touchline.sources.folders import materialize_with_aggregates
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import CONVERSIONS, SESSIONS


def count_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the transitions (``steps``) from each ``source`` channel to each ``target`` channel.

    A null source is the start state and a null target is the conversion state. An order ends a path as converted, and
    the next path starts after it. Visits with no outgoing transition end the non-converting paths.
    """
    timeline = Timeline.of_users(sessions, conversions)
    events = timeline.earlier(
        previous=max_of("struct(instant, is_order, event_id, channel_name)")
    ).rows
    return (
        events.selectExpr("previous.channel_name AS source", "channel_name AS target")
        .where("source IS NOT NULL OR target IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.count("*").alias("steps"))
    )


def compute_removal_effects(
    transitions: DataFrame, states_per_task: int = STATES_PER_TASK
) -> DataFrame:
    """Compute the relative drop in conversion probability without each channel, and attribute orders proportionally.

    Removing a channel loses exactly the converting paths that pass through it. The matrix is the diagonal of visit
    counts minus the transition counts. In its inverse, a channel's diagonal entry is the reciprocal of the expected
    number of paths that reach it, and its entry for the conversion state is the probability of converting from there.
    """
    # Prefix the channel state names to reserve the empty name for the conversion state.
    edges = transitions.selectExpr(
        "'+' || source AS source",
        "coalesce('+' || target, '') AS target",
        "double(steps)",
    )
    edges, (conversion_count,) = materialize_with_aggregates(
        edges, "coalesce(sum(if(target = '', steps, 0)), 0)"
    )
    entries_sql = "stack(3, target, target, steps, source, target, -steps, target, '', 0D) AS (row, column, value)"
    matrix = (
        edges.selectExpr(entries_sql)
        .where("row != ''")
        .union(edges.limit(1).selectExpr("''", "''", "1D"))
    )
    conversion_prob_sql = "greatest(sum(if(column = '', value, 0)), 0)"
    expected_paths_sql = "1 / sum(if(column = row, value, 0))"
    effects, (total_effect,) = materialize_with_aggregates(
        compute_selected_inverse(matrix, states_per_task)
        .where("row != ''")
        .groupBy(F.expr("substr(row, 2) AS channel_name"))
        .agg(
            F.expr(
                f"coalesce(try_divide({conversion_prob_sql} * {expected_paths_sql}, {conversion_count}D), 0) AS removal_effect"
            )
        ),
        "sum(removal_effect)",
    )
    return effects.withColumn(
        "orders", F.col("removal_effect") * (conversion_count / (total_effect or 1))
    )


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to channels in proportion to their Markov removal effects."""
    return compute_removal_effects(
        count_transitions(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )
