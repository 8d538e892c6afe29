"""Models that represent a journey only by its channel mix. Journeys with the same mix are fitted as one weighted row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.models.fitting import ConvergenceError
from touchline.operators.journeys import timed_sessions
from touchline.operators.timeline import PER_CHANNEL, SESSION_COUNT, Timeline
from touchline.sources.folders import materialize, materialize_with_aggregates
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import CONVERSIONS, SESSIONS

# Round distances so that Spark's floating-point summation order cannot change a journey's segment.
_DECIMAL_PLACES = 11


class JourneyMixes(NamedTuple):
    """Journeys represented as channel mixes.

    Attributes:
        channels: One row per ``channel_name``, with its number of valid ``sessions``.
        journeys: One row per ``conv_id``, with its number of ``sessions`` and a hash that identifies its ``mix``.
        parts: One row per ``mix`` and ``channel_name``, with its ``share`` and the mix's ``orders`` and ``revenue``.
    """

    channels: DataFrame
    journeys: DataFrame
    parts: DataFrame


def compute_journey_mixes(sessions: DataFrame, conversions: DataFrame) -> JourneyMixes:
    """Compute each channel's share of the sessions in each journey."""
    timeline = Timeline.of_journeys(sessions, conversions).by_channel()
    journey_window = Window.partitionBy("conv_id")
    channel_shares = materialize(
        timeline.forward(PER_CHANNEL, touches=SESSION_COUNT)
        .orders()
        .selectExpr("event_id AS conv_id", "revenue", "channel_name", "touches")
        .withColumn("sessions", F.sum("touches").over(journey_window))
        .withColumn("share", F.expr("touches / sessions"))
        .withColumn(
            "mix", F.bit_xor(F.xxhash64("channel_name", "share")).over(journey_window)
        )
    )
    aggregates = F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    return JourneyMixes(
        timed_sessions(sessions)
        .groupBy("channel_name")
        .agg(F.count("*").alias("sessions")),
        channel_shares.select("conv_id", "sessions", "mix").distinct(),
        channel_shares.groupBy("mix", "channel_name", "share").agg(*aggregates),
    )


def fit_channel_rates(mixes: JourneyMixes, iterations: int = 20) -> DataFrame:
    """Estimate each channel's orders per session by expectation maximisation, starting from equal rates.

    Each iteration allocates every order across its sessions in proportion to their channels' rates, then updates each
    rate to the channel's attributed orders divided by its total sessions.
    """
    channels = materialize(mixes.channels)
    mix_shares = materialize(mixes.parts.join(channels, "channel_name"))
    estimates = channels.selectExpr(
        "channel_name", "1D AS rate", "0D AS orders", "0D AS revenue"
    )
    metric_exprs = {
        "rate": "orders / sessions",
        "orders": "orders",
        "revenue": "revenue",
    }
    for _ in range(iterations):
        estimates = materialize(
            mix_shares.join(estimates.select("channel_name", "rate"), "channel_name")
            .withColumn(
                "credit",
                F.expr("share * rate / sum(share * rate) OVER (PARTITION BY mix)"),
            )
            .groupBy("channel_name")
            .agg(
                *(
                    F.expr(f"sum(credit * {expr}) AS {name}")
                    for name, expr in metric_exprs.items()
                )
            )
        )
    zero_fill_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in estimates.columns[1:]
    )
    return channels.join(estimates, "channel_name", "left").selectExpr(
        *channels.columns, *zero_fill_exprs
    )


def channel_rate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's orders per session, with the orders and revenue attributed by those rates."""
    return fit_channel_rates(
        compute_journey_mixes(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )


def segment_journeys(
    mixes: JourneyMixes, segments: int = 8, max_iterations: int = 300
) -> DataFrame:
    """Assign each journey a ``segment`` by deterministic k-means on the channel mixes, leaving no segment empty.

    Stops when no mix is reassigned or when reassignment would empty a segment. Raises ``ConvergenceError`` if neither
    happens within ``max_iterations``.
    """
    mix_shares = materialize(mixes.parts.drop("revenue"))
    assignments, segment_count = _initialize_segments(mix_shares, segments)
    segment_ids = range(segment_count)
    size_and_norm_exprs = [
        f"sum(pow(centre[{n}], {power}))" for power in (1, 2) for n in segment_ids
    ]
    for _ in range(max_iterations):
        weighted_sums = assignments.groupBy("channel_name").agg(
            _sum_per_segment("if(segment = {}, orders * share, 0)", segment_ids)
        )
        centroid_sums, totals = materialize_with_aggregates(
            weighted_sums, *size_and_norm_exprs
        )
        new_assignments, (reassigned_count, *segment_row_counts) = (
            materialize_with_aggregates(
                _assign_nearest_segment(
                    assignments.withColumn("former", F.col("segment")),
                    centroid_sums,
                    totals[:segment_count],
                    totals[segment_count:],
                ),
                "count_if(segment != former)",
                *(f"count_if(segment = {n})" for n in segment_ids),
            )
        )
        if not reassigned_count or not all(segment_row_counts):
            return mixes.journeys.join(
                assignments.select("mix", "segment").distinct(), "mix"
            ).drop("mix")
        assignments = new_assignments
    raise ConvergenceError(
        f"The segments did not settle in {max_iterations} iterations."
    )


def _sum_per_segment(expr_template: str, keys: Sequence[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({expr_template.format(key)})' for key in keys)}) AS centre"
    )


def _initialize_segments(mix_shares: DataFrame, segments: int) -> tuple[DataFrame, int]:
    """Return the initial assignments and the number of segments.

    Each seed is the mix with the largest order-weighted squared distance to its nearest existing seed.
    """
    assignments = mix_shares.selectExpr("*", "1D AS distance", "0 AS segment")
    seeds = []
    squared_norms = []
    for _ in range(segments):
        candidates = assignments.where("distance > 0").groupBy(
            "mix", F.expr("orders * distance AS loss")
        )
        if not (
            seed := candidates.agg(F.expr("sum(share * share) AS square"))
            .orderBy(F.desc("loss"), "mix")
            .first()
        ):
            break
        seeds = [*seeds, seed.mix]
        squared_norms = [*squared_norms, seed.square]
        seeds_by_channel = mix_shares.where(F.col("mix").isin(seeds)).groupBy(
            "channel_name"
        )
        centroids = materialize(
            seeds_by_channel.agg(_sum_per_segment("if(mix = {}, share, 0)", seeds))
        )
        assignments = _assign_nearest_segment(
            mix_shares, centroids, [1] * len(seeds), squared_norms
        )
    return materialize(assignments), max(len(seeds), 1)


def _assign_nearest_segment(
    mix_shares: DataFrame,
    centroid_sums: DataFrame,
    sizes: Sequence[float],
    squared_norms: Sequence[float],
) -> DataFrame:
    """Set each mix's nearest ``segment`` and its squared ``distance`` to that segment's centroid.

    Centroids are passed as unnormalised sums of mixes, along with the segment sizes and the squared norms of the sums.
    """
    candidate_exprs = []
    for n, (size, squared_norm) in enumerate(zip(sizes, squared_norms, strict=True)):
        mix_term_sql = f"sum(share * (share - 2 * coalesce(centre[{n}], 0) / {size or 1}D)) OVER (PARTITION BY mix)"
        distance_sql = f"round({mix_term_sql} + {(squared_norm or 0) / (size or 1) ** 2}D, {_DECIMAL_PLACES})"
        candidate_exprs.append(f"struct({distance_sql} AS distance, {n} AS segment)")
    return (
        mix_shares.drop("distance", "segment")
        .join(centroid_sums, "channel_name", "left")
        .withColumn(
            "nearest", F.expr(f"array_min(array({', '.join(candidate_exprs)}))")
        )
        .select("*", "nearest.*")
        .drop("nearest", "centre")
    )


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster journeys into up to eight segments by channel mix."""
    return segment_journeys(
        compute_journey_mixes(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )
