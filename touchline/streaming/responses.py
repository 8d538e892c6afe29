"""Streaming ingestion and monitoring of external scorer responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import format_instant
from touchline.operators.responses import (
    CREDIT_FIELDS,
    PARTIAL_STATUS,
    accepted_scores,
    latest_scores,
    parse_responses,
)
from touchline.sources.schemas import ATTRIBUTION, RESPONSES, TableSpec
from touchline.sources.tables import Warehouse
from touchline.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    replay,
    state_on_disk,
    upsert_updates,
    checkpointed_writer,
)

RECEIVED_CREDIT = TableSpec(
    "received_attribution",
    {**ATTRIBUTION.columns, "batch_id": "bigint", "times_scored": "bigint"},
    key=("conv_id", "session_id"),
    shard_by="conv_id",
)
SCORER_HEALTH = TableSpec(
    "scorer_health",
    {
        "window_start": "string",
        "requests": "bigint",
        "partial": "bigint",
        "failed": "bigint",
        "failure_rate": "double",
    },
    key=("window_start",),
)
QUARANTINED_RESPONSES = "unusable_answers"


def unusable_answers(responses: DataFrame) -> DataFrame:
    """Return the ``batch_id``, ``reason`` and ``content`` of each failed response and each incomplete score."""
    incomplete_expr = f"filter(scores, score -> {' OR '.join(f'score.{name} IS NULL' for name in CREDIT_FIELDS)})"
    scores_expr = f"transform({incomplete_expr}, score -> struct('incomplete_score' AS reason, to_json(score) AS content))"
    response_expr = "array(struct(outcome AS reason, response AS content))"
    parsed_df = parse_responses(responses, CREDIT_FIELDS)
    return parsed_df.selectExpr(
        "batch_id", f"inline(if(outcome = 'accepted', {scores_expr}, {response_expr}))"
    )


def ingest_responses(
    warehouse: Warehouse, responses: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert the latest score per conversion and session, and quarantine failed responses and incomplete scores."""
    quarantine_writer = checkpointed_writer(
        unusable_answers(responses), warehouse, QUARANTINED_RESPONSES, trigger
    ).format("parquet")
    with state_on_disk(responses.sparkSession):
        credit_query = upsert_updates(
            latest_scores(accepted_scores(responses)),
            warehouse,
            RECEIVED_CREDIT,
            trigger,
        )
    return [
        credit_query,
        quarantine_writer.start(f"{warehouse.path}/{QUARANTINED_RESPONSES}"),
    ]


def stream_response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived responses into an attribution table with one row per conversion and session."""
    warehouse = Warehouse.scratch(spark)
    await_all(ingest_responses(warehouse, replay(spark, data_dir, RESPONSES)))
    return warehouse[RECEIVED_CREDIT].read()


def failure_rates(
    responses: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute request, partial success and failure counts and the failure rate per sliding ``received_at`` window."""
    return (
        parse_responses(responses)
        .groupBy(F.window("received_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status_code") == PARTIAL_STATUS).alias("partial"),
            F.count_if(F.col("outcome") != "accepted").alias("failed"),
        )
        .withColumn("window_start", format_instant("unix_seconds(window.start)"))
        .selectExpr(
            "window_start",
            "requests",
            "partial",
            "failed",
            "failed / requests AS failure_rate",
        )
    )


def monitor_scorer_health(
    warehouse: Warehouse, responses: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start a query that upserts the scorer's failure rate over one-hour sliding windows."""
    return [upsert_updates(failure_rates(responses), warehouse, SCORER_HEALTH, trigger)]


def stream_scorer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived responses, and return final failure rates for one-hour windows sliding every 15 minutes."""
    warehouse = Warehouse.scratch(spark)
    await_all(monitor_scorer_health(warehouse, replay(spark, data_dir, RESPONSES)))
    return warehouse[SCORER_HEALTH].read()
