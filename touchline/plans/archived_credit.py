"""Build the attribution table from an external scorer's archived responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.journeys import Journeys, to_journey_records
from touchline.operators.responses import (
    ALL_FIELDS,
    ARCHIVE_COVERAGE,
    accepted_scores,
    failed_responses,
    rescale_scores,
    with_archived_scores,
)
from touchline.operators.scoring import as_attribution, with_scores
from touchline.plans.setup import replace_tables
from touchline.sources.folders import materialize
from touchline.sources.inputs import read_input, read_inputs
from touchline.sources.schemas import (
    ATTRIBUTION,
    CONVERSIONS,
    JOURNEY_RECORDS,
    RESPONSES,
    SESSIONS,
    TableSpec,
)
from touchline.sources.tables import Warehouse

REJECTED_RESPONSES = TableSpec(
    "unaccepted_responses",
    {"batch_id": "bigint", "reason": "string", "status_code": "int"},
    optional=("status_code",),
)
RESEND_QUEUE = replace(JOURNEY_RECORDS, name="resend_queue")


def load_attribution(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the attribution table with the unmodified accepted scores, and record the failed responses."""
    attribution_df = as_attribution(accepted_scores(responses))
    replace_tables(
        warehouse,
        {ATTRIBUTION: attribution_df, REJECTED_RESPONSES: failed_responses(responses)},
    )


def recover_attribution(
    warehouse: Warehouse, journeys: Journeys, responses: DataFrame
) -> DataFrame:
    """Overwrite the attribution table with credit that sums to 1 per journey, regardless of scoring failures.

    If all of a journey's sessions have archived scores and their sum is positive, those scores are normalized.
    Otherwise the journey falls back to the built-in rule and is written to ``RESEND_QUEUE``. Returns the attribution
    rows with their ``origin``: archive or fallback.
    """
    scored_journeys = with_scores(
        with_archived_scores(journeys, accepted_scores(responses)), **ARCHIVE_COVERAGE
    )
    use_archive = "unscored = 0 AND archived_total > 0"
    resolved_df = scored_journeys.rows.selectExpr(
        "*",
        f"if({use_archive}, archived / archived_total, ihc) AS credit",
        f"if({use_archive}, 'archive', 'fallback') AS origin",
    )
    records_df = materialize(to_journey_records(resolved_df, "credit", "origin"))
    attribution_df = records_df.selectExpr(
        "conversion_id AS conv_id", "session_id", "credit AS ihc", "origin"
    )
    replace_tables(
        warehouse,
        {
            ATTRIBUTION: attribution_df,
            RESEND_QUEUE: records_df.where("origin = 'fallback'"),
        },
    )
    return attribution_df


def attribution_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived scores into the attribution table, and read it back."""
    warehouse = Warehouse.scratch(spark)
    load_attribution(warehouse, read_input(spark, data_dir, RESPONSES))
    return warehouse[ATTRIBUTION].read()


def failed_scoring_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every journey exactly once, using archived scores if complete and the built-in rule otherwise."""
    sessions, conversions, responses = read_inputs(
        spark, data_dir, SESSIONS, CONVERSIONS, RESPONSES
    )
    return recover_attribution(
        Warehouse.scratch(spark), Journeys.build(sessions, conversions), responses
    )


def rescaled_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived scores, normalized so that each phase and ``ihc`` sum to 1 per conversion."""
    return rescale_scores(
        accepted_scores(read_input(spark, data_dir, RESPONSES), ALL_FIELDS)
    )
