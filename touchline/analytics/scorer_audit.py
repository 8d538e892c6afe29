"""Audits of external scorer responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import parse_instant
from touchline.functions.metrics import ratio_or_zero, sum_or_zero
from touchline.operators.journeys import Journeys, find_skewed_users
from touchline.operators.responses import (
    TOTAL_TOLERANCE,
    accepted_scores,
    parse_responses,
    with_archived_scores,
)
from touchline.operators.scoring import with_scores
from touchline.operators.slices import Slices
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import CONVERSIONS, PHASES, RESPONSES, SESSIONS


def summarise_statuses(responses: DataFrame) -> DataFrame:
    """Count requests, requests with partial failures and returned scores by outcome and status code."""
    return (
        parse_responses(responses, ["ihc"], integer_status=True)
        .groupBy("outcome", "status_code")
        .agg(
            F.count("*").alias("batches"),
            F.expr("count_if(status_code IS NOT NULL AND errors > 0) AS with_errors"),
            F.expr(
                "coalesce(sum(array_size(scores)) FILTER (WHERE status_code IS NOT NULL), 0) AS score_rows"
            ),
        )
    )


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outcomes of archived scorer requests."""
    return summarise_statuses(read_input(spark, data_dir, RESPONSES))


def audit_credit(journeys: Journeys, scores: DataFrame) -> DataFrame:
    """Reconcile journeys with scores for each conversion in either input; ``verdict`` names the first failed check."""
    expected = journeys.rows.selectExpr("conv_id", "session_id", "true AS in_journey")
    actual = scores.selectExpr(
        "conversion_id AS conv_id",
        "session_id",
        "false AS in_journey",
        "batch_id",
        "ihc",
    )
    combined = expected.unionByName(
        actual.where("conv_id IS NOT NULL"), allowMissingColumns=True
    )
    # Aggregate each conversion by session and by batch in a single pass.
    grouping_sets = [("conv_id", "session_id"), ("conv_id", "batch_id")]
    subtotals = combined.groupingSets(
        grouping_sets, "conv_id", "session_id", "batch_id"
    ).agg(
        (F.grouping("batch_id") == 1).alias("is_session"),
        F.bool_or("in_journey").alias("in_journey"),
        F.expr("count_if(NOT in_journey) AS scores"),
        F.sum("ihc").alias("ihc"),
    )
    totals = subtotals.groupBy("conv_id").agg(
        F.expr("count_if(is_session AND in_journey) AS journey_sessions"),
        F.expr("sum(if(is_session, scores, 0)) AS score_rows"),
        F.count("batch_id").alias("batches"),
        F.expr("count_if(is_session AND scores = 0) AS missing"),
        F.expr("sum(if(is_session AND NOT in_journey, scores, 0)) AS extra"),
        sum_or_zero(F.expr("if(is_session, ihc, NULL)")).alias("total_ihc"),
        F.expr("bool_or(session_id IS NOT NULL AND scores > 1) AS has_repeats"),
    )
    verdict = (
        F.when(F.col("journey_sessions") == 0, "no_journey")
        .when(F.col("score_rows") == 0, "unscored")
        .when(F.col("has_repeats"), "repeated")
        .when(F.col("missing") + F.col("extra") > 0, "mismatched")
        .when(F.col("batches") > 1, "split")
        .when(F.abs(F.col("total_ihc") - 1) > TOTAL_TOLERANCE, "bad_total")
        .otherwise("ok")
    )
    return totals.withColumn("verdict", verdict).drop("has_repeats")


def archived_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every conversion for missing, duplicate, split or incorrectly totalled external scores."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    return audit_credit(
        Journeys.build(sessions, conversions), accepted_scores(responses)
    )


def compare_scorers(journeys: Journeys, scores: DataFrame) -> DataFrame:
    """Compare built-in credit with the latest archived score per channel, for journey rows with an archived score."""
    abs_diff = F.abs(F.col("archived") - F.col("ihc"))
    return (
        with_archived_scores(with_scores(journeys), scores)
        .rows.where("archived IS NOT NULL")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("archived").alias("archived_ihc"),
            F.sum("ihc").alias("builtin_ihc"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the built-in and external scorers differ, as a check before switching between them."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    return compare_scorers(
        Journeys.build(sessions, conversions), accepted_scores(responses)
    )


def reconcile_revenue(
    sessions: DataFrame, conversions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Aggregate booked and credited revenue by order date and attribution status."""
    first_visit = F.min(parse_instant(*SESSIONS.clock))
    users = sessions.groupBy("user_id").agg(
        F.lit(True).alias("known"), first_visit.alias("since")
    )
    scores = materialize(scores.select("conversion_id", "session_id", "ihc"))
    credit = (
        Slices.find("session_id", ["conversion_id"], scores)
        .join(scores, sessions.select("session_id"), "left_semi")
        .groupBy(F.col("conversion_id").alias("conv_id"))
        .agg(sum_or_zero("ihc").alias("credit"))
    )
    status = (
        F.when(F.isnull("ordered_at"), "bad_time")
        .when(F.isnull("known"), "unknown_user")
        .when(F.expr("since IS NULL OR since > ordered_at"), "no_earlier_session")
        .when(F.isnull("credit"), "unscored")
        .otherwise("scored")
    )
    orders = conversions.withColumn("ordered_at", parse_instant(*CONVERSIONS.clock))
    return (
        find_skewed_users(conversions)
        .join(orders, users, "left")
        .join(credit, "conv_id", "left")
        .groupBy("conv_date", status.alias("status"))
        .agg(
            F.count("*").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            sum_or_zero(F.col("revenue") * F.col("credit")).alias("credited_revenue"),
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily booked revenue with the revenue attributed in the report by archived scores."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    return reconcile_revenue(sessions, conversions, accepted_scores(responses))


def aggregate_phase_scores(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum scores by channel and phase, with each sum's share of the phase total and of the channel total."""
    sums = [sum_or_zero(phase).alias(phase) for phase in PHASES]
    totals = (
        scores.groupBy("session_id")
        .agg(*sums)
        .join(sessions, "session_id")
        .groupBy("channel_name")
        .agg(*sums)
    )
    return totals.unpivot("channel_name", list(PHASES), "phase", "score").withColumns(
        {
            "share_of_phase": ratio_or_zero(
                "score", F.sum("score").over(Window.partitionBy("phase"))
            ),
            "share_of_channel": ratio_or_zero(
                "score", F.sum("score").over(Window.partitionBy("channel_name"))
            ),
        }
    )


def channel_phase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's contribution per journey phase, using the phase scores the attribution table omits."""
    sessions, responses = read_inputs(spark, data_dir, SESSIONS, RESPONSES)
    return aggregate_phase_scores(
        sessions, accepted_scores(responses, ("session_id", *PHASES))
    )
