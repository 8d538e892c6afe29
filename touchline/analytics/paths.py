"""Channel path analysis: transitions, top conversion paths and sequential patterns."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.slices import Slices, count_of, max_of, xor_of
from touchline.operators.timeline import (
    ORDER_COUNT,
    PER_CHANNEL,
    Timeline,
    last_session,
)
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import CONVERSIONS, SESSIONS


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count channel-to-channel transitions between consecutive sessions, with their share and mean time gap."""
    timeline = Timeline.of_sessions(sessions)
    with_previous = timeline.earlier(previous=last_session("channel_name")).rows
    return (
        with_previous.where("previous IS NOT NULL")
        .withColumn("gap", F.expr("instant - previous.instant"))
        .groupBy(
            F.expr("previous.channel_name AS from_channel"),
            F.expr("channel_name AS to_channel"),
        )
        .agg(F.count("*").alias("transitions"), F.avg("gap").alias("mean_gap_seconds"))
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_channel")),
        )
        .select(
            "from_channel", "to_channel", "transitions", "share", "mean_gap_seconds"
        )
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel-to-channel transitions for all visitors, whether or not they convert."""
    return count_transitions(read_input(spark, data_dir, SESSIONS))


def find_top_paths(
    sessions: DataFrame, conversions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most common paths, where a path is a journey's channel sequence with consecutive repeats collapsed.

    Paths are grouped by a running 128-bit fingerprint of their steps, and only the top ``top_n`` are expanded into
    channel arrays. Ties are broken by shortest path, then by lowest conversion id.
    """
    fingerprint = {
        f"hash_{seed}": xor_of(f"xxhash64({seed}, step, channel_name)", "is_step")
        for seed in (1, 2)
    }
    timeline = (
        Timeline.of_journeys(sessions, conversions)
        .earlier(previous=last_session("channel_name"))
        .with_columns(
            is_step="NOT is_order AND NOT channel_name <=> previous.channel_name"
        )
        .where("is_step OR is_order")
        .forward(step=count_of("is_step"))
        .forward(**fingerprint)
        .materialized("step", "channel_name", "revenue", *fingerprint)
    )
    sort_keys = [F.desc("journeys"), "steps", "example"]
    top_paths = (
        timeline.orders()
        .where("step > 0")
        .groupBy(F.col("step").alias("steps"), *fingerprint)
        .agg(
            F.count("*").alias("journeys"),
            F.sum("revenue").alias("revenue"),
            F.min(F.struct("event_id", "user_id")).alias("example"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_keys)))
        .select("rank", "example.user_id", "steps", "journeys", "revenue")
    )
    steps = (
        timeline.sessions()
        .select("user_id", "step", "channel_name")
        .join(F.broadcast(top_paths), "user_id")
    )
    path = F.sort_array(F.collect_list(F.struct("step", "channel_name")))[
        "channel_name"
    ]
    expanded_paths = (
        steps.where("step <= steps")
        .groupBy("rank", "journeys", "revenue")
        .agg(path.alias("path"))
    )
    return expanded_paths.select("rank", "path", "journeys", "revenue")


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common channel sequences that lead to an order."""
    return find_top_paths(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def mine_sequential_patterns(
    sessions: DataFrame,
    conversions: DataFrame,
    max_length: int = 4,
    min_support: Fraction = Fraction(1, 100),
    min_journeys: int = 5,
) -> DataFrame:
    """Find sequential patterns of two or more channels, gaps allowed, that meet the minimum support.

    Patterns grow one channel at a time, as in PrefixSpan, but per user rather than per journey. A pattern's earliest
    match in a user's timeline ends at one session, and a journey contains the pattern if and only if its order comes
    after that session.
    """
    touchpoints = (
        Timeline.of_journeys(sessions, conversions)
        .backward(journeys=ORDER_COUNT)
        .where("NOT is_order")
        .forward(position=count_of())
        .earlier(PER_CHANNEL, previous=max_of("position"))
        .with_columns(previous="coalesce(previous, 0)")
        .materialized("channel_name", "position", "previous", "journeys")
    )
    total_journeys = (
        touchpoints.rows.where("position = 1").agg(F.sum("journeys")).first()[0] or 0
    )
    min_count = max(min_journeys, math.ceil(min_support * total_journeys))

    def find_frequent(matches: DataFrame, column: str) -> DataFrame:
        """Return the values of ``column`` that meet the minimum support.

        The result is materialized so Spark knows it is small and does not shuffle the sessions by channel to join it.
        """
        support_counts = matches.groupBy(column).agg(
            F.sum("journeys").alias("journeys")
        )
        return materialize(support_counts.where(F.col("journeys") >= min_count))

    channels = find_frequent(touchpoints.rows.where("previous = 0"), "channel_name")
    match_ends = _find_match_ends(
        touchpoints.with_rows(
            touchpoints.rows.join(channels, "channel_name", "left_semi")
        ),
        max_length,
    )
    prefixes = match_ends.where("previous = 0").selectExpr(
        "user_id", "array(channel_name) AS pattern", "position AS matched"
    )
    pattern_dfs = []
    for length in range(2, max_length + 1):
        candidates = (
            Slices.find("user_id", ["matched"], prefixes)
            .join(prefixes, match_ends)
            .where("previous <= matched AND matched < position")
            .selectExpr(
                "user_id",
                "array_append(pattern, channel_name) AS pattern",
                "position AS matched",
                "journeys",
            )
        )
        pattern_dfs.append(find_frequent(candidates, "pattern"))
        if length < max_length:
            prefixes = materialize(
                candidates.drop("journeys").join(
                    pattern_dfs[-1], "pattern", "left_semi"
                )
            )
    return reduce(DataFrame.union, pattern_dfs).withColumn(
        "support", F.try_divide("journeys", F.lit(total_journeys))
    )


def _find_match_ends(touchpoints: Timeline, max_length: int) -> DataFrame:
    """Return the sessions that end the earliest match of any pattern of up to ``max_length`` channels.

    Such a session is the first of its channel, either in the timeline or after the end of a shorter match. The upper
    bound on their count per user depends on the number of channels, not on the length of the timeline.
    """
    flagged = touchpoints.with_columns(ends_match="previous = 0")
    for _ in range(max_length - 1):
        flagged = flagged.earlier(last_end=max_of("position", where="ends_match"))
        flagged = flagged.with_columns(ends_match="previous <= coalesce(last_end, 0)")
    match_ends = flagged.rows.where("ends_match")
    return materialize(
        match_ends.select("user_id", "channel_name", "position", "previous", "journeys")
    )


def frequent_channel_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns of two to four channels that occur in at least 1% of journeys."""
    return mine_sequential_patterns(
        *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS)
    )
