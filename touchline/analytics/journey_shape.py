"""Journey counts, length distributions and the users with the longest journeys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.batching import DEFAULT_LIMITS, cut_into_pieces
from touchline.operators.journeys import (
    Journeys,
    find_skewed_users,
    to_journey_records,
    join_by_user,
    orders_with_valid_time,
    timed_sessions,
    orders_without_valid_time,
)
from touchline.operators.percentiles import exact_percentiles
from touchline.operators.scoring import IS_CLOSER, IS_HOLDER
from touchline.operators.slices import count_of, sum_of
from touchline.operators.timeline import (
    PER_CHANNEL,
    SESSION_COUNT,
    Timeline,
    first_session,
)
from touchline.sources.folders import materialize
from touchline.sources.inputs import Sources, read_inputs, read_sources
from touchline.sources.schemas import CONVERSIONS, SESSIONS


def journey_lengths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the ``conv_id``, ``user_id`` and session count (``length``) of every journey."""
    orders = (
        Timeline.of_journeys(sessions, conversions)
        .forward(length=SESSION_COUNT)
        .orders()
    )
    return orders.where("length > 0").selectExpr(
        "event_id AS conv_id", "user_id", "length"
    )


def journey_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of journey records, ordered by conversion and session id.

    An order has a journey if its user's first session is at or before the order time. Only the first ``num_rows`` such
    journeys are built.
    """
    sessions, conversions = read_inputs(spark, data_dir, SESSIONS, CONVERSIONS)
    users = (
        timed_sessions(sessions).groupBy("user_id").agg(F.min("instant").alias("since"))
    )
    eligible_orders = (
        find_skewed_users(conversions)
        .join(orders_with_valid_time(conversions), users)
        .where("since <= ordered_at")
    )
    preview_orders = eligible_orders.orderBy("conv_id").limit(num_rows)
    pairs = (
        timed_sessions(sessions)
        .join(F.broadcast(preview_orders), "user_id")
        .where("instant <= ordered_at")
    )
    return (
        to_journey_records(pairs).orderBy("conversion_id", "session_id").limit(num_rows)
    )


def match_componentwise(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Join sessions to orders by user where the session's date and time strings are each <= the order's."""
    pairs = join_by_user(sessions, conversions).where(
        "event_date <= conv_date AND event_time <= conv_time"
    )
    return pairs.selectExpr(
        "conv_id AS conversion_id",
        "session_id",
        "channel_name AS channel_label",
        "holder_engagement",
        "closer_engagement",
        *CONVERSIONS.clock,
        *SESSIONS.clock,
    )


def componentwise_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst's variant of the journey join, which misses sessions on an earlier day at a later time of day."""
    return match_componentwise(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def list_sessions(
    journeys: Journeys, chunk_size: int = DEFAULT_LIMITS.sessions
) -> DataFrame:
    """Collect each journey's ordered session ids into chunks of bounded size, with the total journey length."""
    chunked = cut_into_pieces(journeys, chunk_size).with_totals(length=count_of()).rows
    return chunked.groupBy(F.col("conv_id").alias("conversion_id"), "piece").agg(
        F.sort_array(F.collect_list(F.struct("position", "session_id")))[
            "session_id"
        ].alias("session_ids"),
        F.max("length").alias("num_unique_sessions"),
    )


def journey_session_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the sessions in each conversion's journey."""
    return list_sessions(
        Journeys.build(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )


def journey_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of sessions in each conversion's journey."""
    lengths = journey_lengths(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    return lengths.selectExpr(
        "conv_id AS conversion_id", "length AS num_unique_sessions"
    )


def compute_length_histogram(lengths: DataFrame, bins: int = 10) -> DataFrame:
    """Count journeys in equal-width bins from min to max ``length``; the last bin includes its upper edge.

    If all lengths are equal, the range is padded by 0.5 on each side. Values are doubled so the bounds stay integers.
    """
    counts = materialize(lengths.groupBy("length").count())
    padding = "int(min(length) = max(length))"
    bounds = counts.selectExpr(
        f"struct(2 * min(length) - {padding} AS start, 2 * (max(length) - min(length) + {padding}) AS width)"
    )
    binned = counts.withColumn("span", bounds.scalar()).selectExpr(
        "*",
        f"least((2 * length - span.start) * {bins} div span.width, {bins - 1}) AS own_bin",
        f"explode(sequence(0, {bins - 1})) AS bin",
    )
    lo, hi = (
        F.expr(f"(span.start * {bins} + span.width * {edge}) / {2 * bins}")
        for edge in ("bin", "(bin + 1)")
    )
    frequency = F.expr("sum(if(bin = own_bin, count, 0)) AS frequency")
    return binned.groupBy("bin", lo.alias("lo"), hi.alias("hi")).agg(frequency)


def journey_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sessions per journey in ten equal-width bins."""
    return compute_length_histogram(
        journey_lengths(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    )


def compute_user_journey_stats(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute per-user ``sessions`` and ``conversions`` (valid or not), ``journey_rows`` and ``longest_journey``."""
    combined = (
        sessions.selectExpr(
            "user_id", "1 AS sessions", "0 AS conversions", "0L AS length"
        )
        .union(conversions.selectExpr("user_id", "0", "1", "0L"))
        .union(
            journey_lengths(sessions, conversions).selectExpr(
                "user_id", "0", "0", "length"
            )
        )
    )
    return combined.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("length").alias("journey_rows"),
        F.max("length").alias("longest_journey"),
    )


def count_rows_by_stage(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count sessions, conversions, per-user session-conversion pairs and journey rows without running the join."""
    stages = {
        "sessions": "sessions",
        "conversions": "conversions",
        "pairs": "sessions * conversions",
        "journey_rows": "journey_rows",
    }
    stack_args = ", ".join(
        f"'{stage}', coalesce(sum({count_expr}), 0)"
        for stage, count_expr in stages.items()
    )
    return compute_user_journey_stats(sessions, conversions).selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage, row_count)"
    )


def journey_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage from sessions and conversions to journeys."""
    return count_rows_by_stage(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def rank_users(
    sessions: DataFrame, conversions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the top users by journey rows, breaking ties by session count (descending), then user id (ascending)."""
    sort_keys = [F.desc("journey_rows"), F.desc("sessions"), "user_id"]
    top_users = (
        compute_user_journey_stats(sessions, conversions)
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("rank")
    return top_users.select(
        "user_id", rank, "sessions", "conversions", "journey_rows", "longest_journey"
    )


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users who contribute most to the scoring load, such as shared ids."""
    return rank_users(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def assess_readiness(
    sessions: DataFrame, conversions: DataFrame, min_journeys: int = 10_000
) -> DataFrame:
    """Count journeys and journey rows per channel, plus a grand total row with a null channel."""
    journey_channels = (
        Timeline.of_journeys(sessions, conversions)
        .by_channel()
        .forward(
            PER_CHANNEL,
            journey_rows=SESSION_COUNT,
            holder_rows=count_of(IS_HOLDER),
            closer_rows=count_of(IS_CLOSER),
        )
        .forward([*PER_CHANNEL, "instant"], flagged_rows=SESSION_COUNT)
        .orders()
    )
    journey_window = Window.partitionBy("event_id")
    journey_channels = journey_channels.withColumns(
        {
            "is_multi": F.sum("journey_rows").over(journey_window) > 1,
            "is_first_part": F.col("channel_name")
            == F.min("channel_name").over(journey_window),
        }
    )
    # Emit each row for its channel and for the grand total, where only one row per journey counts as a journey.
    stacked = journey_channels.selectExpr(
        "*", "stack(2, channel_name, true, NULL, is_first_part) AS (scope, is_journey)"
    )
    empty_total = sessions.sparkSession.range(1).selectExpr("string(NULL) AS scope")
    agg_exprs = {
        "journey_rows": "sum(journey_rows)",
        "journeys": "count_if(is_journey)",
        "multi_session_journeys": "count_if(is_journey AND is_multi)",
        "holder_rows": "sum(holder_rows)",
        "closer_rows": "sum(closer_rows)",
        "flagged_rows": "sum(flagged_rows)",
    }
    return (
        stacked.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(F.col("scope").alias("channel_name"))
        .agg(
            *(
                F.expr(f"coalesce({agg_expr}, 0) AS {name}")
                for name, agg_expr in agg_exprs.items()
            )
        )
        .withColumn("enough", F.col("journeys") >= min_journeys)
    )


def training_set_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are enough journeys to train an attribution model, overall and per channel."""
    return assess_readiness(*read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))


def orders_by_length(sources: Sources) -> DataFrame:
    """Aggregate orders, revenue and mean journey cost by journey length; orders without a journey have length 0.

    The cumulative share uses an unpartitioned window, but n journey rows have at most about sqrt(2n) distinct lengths.
    """
    timeline = Timeline.of_journeys(sources.sessions, sources.conversions).with_costs(
        sources.costs
    )
    valid_time_orders = timeline.forward(
        sessions=SESSION_COUNT, journey_cost=sum_of("cost")
    ).orders()
    invalid_time_orders = orders_without_valid_time(sources.conversions).selectExpr(
        "0L AS sessions", "revenue", "0D AS journey_cost"
    )
    share = F.sum("conversions").over(Window.orderBy("sessions")) / F.sum(
        "conversions"
    ).over(Window.partitionBy())
    return (
        invalid_time_orders.union(
            valid_time_orders.select(*invalid_time_orders.columns)
        )
        .groupBy("sessions")
        .agg(
            F.count("*").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            F.avg("journey_cost").alias("mean_journey_cost"),
        )
        .withColumn("cumulative_share", share)
    )


def journey_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue and ad spend by the exact number of sessions in the journey."""
    return orders_by_length(read_sources(spark, data_dir))


def durations_by_first_touch_channel(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute exact percentiles of seconds and sessions to conversion, by first-touch channel."""
    orders = (
        Timeline.of_journeys(sessions, conversions)
        .forward(
            sessions=SESSION_COUNT,
            opening=first_session("channel_name"),
        )
        .orders()
        .where("sessions > 0")
    )
    journeys = materialize(
        orders.selectExpr(
            "opening.channel_name", "instant - opening.instant AS seconds", "sessions"
        )
    )
    unpivoted = journeys.unpivot(
        "channel_name", ["seconds", "sessions"], "unit", "value"
    )
    percentiles = (
        exact_percentiles(unpivoted, ["channel_name", "unit"], "value", [50, 90])
        .groupBy("channel_name")
        .pivot("unit", ["seconds", "sessions"])
        .agg(F.max("p50").alias("p50"), F.max("p90").alias("p90"))
    )
    totals = journeys.groupBy("channel_name").agg(
        F.count("*").alias("journeys"), F.avg("seconds").alias("mean_seconds")
    )
    return totals.join(percentiles, "channel_name").selectExpr(
        "channel_name",
        "journeys",
        "seconds_p50 AS p50_seconds",
        "seconds_p90 AS p90_seconds",
        "mean_seconds",
        "sessions_p50 AS p50_sessions",
        "sessions_p90 AS p90_sessions",
    )


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time and number of sessions to conversion, by first-touch channel."""
    return durations_by_first_touch_channel(
        *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS)
    )
