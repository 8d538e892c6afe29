"""Export journeys as JSON records for external scoring and model training."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.journey_shape import count_rows_by_stage
from touchline.functions.clock import parse_instant
from touchline.operators.journeys import (
    Journeys,
    to_journey_records,
    join_by_user,
    recent_sessions,
)
from touchline.plans.setup import replace_tables
from touchline.session import run_concurrently
from touchline.sources.inputs import read_inputs, read_json_arrays
from touchline.sources.schemas import (
    CONVERSIONS,
    FLAG_COLUMNS,
    JOURNEY_RECORDS,
    SESSIONS,
    TableSpec,
)
from touchline.sources.tables import Warehouse

log = logging.getLogger(__name__)

PAIRS = TableSpec(
    "session_conversion_pairs",
    {
        "session_id": "string",
        "user_id": "string",
        "channel_name": "string",
        **dict.fromkeys(FLAG_COLUMNS, "int"),
        "conv_id": "string",
        "revenue": "double",
        "event_datetime": "bigint",
        "conv_datetime": "bigint",
    },
    file_format="json",
    gzipped=True,
)
QUARANTINED_PAIRS = replace(PAIRS, name="quarantined_pairs")
TRAINING_SET = replace(JOURNEY_RECORDS, name="training_set", gzipped=False)


def extract_pairs(
    warehouse: Warehouse, sessions: DataFrame, conversions: DataFrame
) -> None:
    """Join sessions to conversions by user and write the pairs. Times are epoch milliseconds, or null if invalid."""
    sessions = sessions.withColumn(
        "event_datetime", parse_instant(*SESSIONS.clock) * 1000
    )
    conversions = conversions.withColumn(
        "conv_datetime", parse_instant(*CONVERSIONS.clock) * 1000
    )
    warehouse[PAIRS].replace(join_by_user(sessions, conversions))


def transform_pairs(warehouse: Warehouse, json_path: str | None = None) -> None:
    """Build journey records from the saved pairs or JSON array files, and quarantine pairs with a null timestamp."""
    pairs = (
        read_json_arrays(warehouse.spark, json_path, PAIRS)
        if json_path
        else warehouse[PAIRS].read()
    )
    invalid_df = pairs.where("event_datetime IS NULL OR conv_datetime IS NULL")
    journey_df = pairs.where("event_datetime <= conv_datetime").selectExpr(
        "*",
        "event_datetime div 1000 AS instant",
        "conv_datetime div 1000 AS ordered_at",
    )
    replace_tables(
        warehouse,
        {
            QUARANTINED_PAIRS: invalid_df,
            JOURNEY_RECORDS: to_journey_records(journey_df),
        },
    )


def export_training_set(
    warehouse: Warehouse, sessions: DataFrame, conversions: DataFrame
) -> dict[str, int]:
    """Save all journeys as the training set; return the counts of sessions, conversions, pairs and journey rows."""
    _, counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse[TRAINING_SET].replace(
            Journeys.build(sessions, conversions).records()
        ),
        lambda: dict(count_rows_by_stage(sessions, conversions).collect()),
    )
    log.info("Exported the training set: %s", counts)
    return counts


def session_conversion_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage, and read the saved pairs back."""
    warehouse = Warehouse.scratch(spark)
    extract_pairs(warehouse, *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    return warehouse[PAIRS].read()


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and transform stages, and read the saved journeys back."""
    warehouse = Warehouse.scratch(spark)
    extract_pairs(warehouse, *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    transform_pairs(warehouse)
    return warehouse[JOURNEY_RECORDS].read()


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set, and read it back."""
    warehouse = Warehouse.scratch(spark)
    export_training_set(warehouse, *read_inputs(spark, data_dir, SESSIONS, CONVERSIONS))
    return warehouse[TRAINING_SET].read()


def lookback_journeys(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    as_of: datetime = datetime(2025, 4, 28),
) -> DataFrame:
    """Return journey records for the sessions since ``days`` before ``as_of``; ``days=0`` disables the filter."""
    sessions, conversions = read_inputs(spark, data_dir, SESSIONS, CONVERSIONS)
    return Journeys.build(recent_sessions(sessions, days, as_of), conversions).records()
