"""The end-to-end daily attribution job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.checks import (
    require_constraints,
    rows_without_valid_time,
    find_candidate_violations,
)
from touchline.operators.journeys import Journeys
from touchline.operators.scoring import Scorer, score_journeys
from touchline.plans.refresh import report_tables
from touchline.plans.reports import build_report, export_kpis, read_kpis
from touchline.plans.setup import create_missing_tables
from touchline.session import run_concurrently
from touchline.sources.derived import rebuild
from touchline.sources.inputs import Sources, read_sources
from touchline.sources.schemas import CONVERSIONS, SESSIONS, SOURCE_TABLES, TableSpec
from touchline.sources.tables import Warehouse

INVALID_TIME_ROWS = TableSpec(
    "untimed_rows", dict.fromkeys(("table_name", "row_key", "date", "time"), "string")
)


def list_untimed_rows(warehouse: Warehouse, sources: Sources) -> None:
    """Overwrite ``INVALID_TIME_ROWS`` with the sessions and orders that have an invalid date or time.

    These rows are excluded from journeys, but their costs are still counted.
    """
    invalid_sessions = rows_without_valid_time(sources.sessions, SESSIONS)
    warehouse[INVALID_TIME_ROWS].replace(
        invalid_sessions.union(
            rows_without_valid_time(sources.conversions, CONVERSIONS)
        )
    )


def prepare_warehouse(warehouse: Warehouse, sources: Sources) -> None:
    """Create missing tables, validate source keys and required fields, and record rows with invalid timestamps."""
    constraint_sources, timestamp_sources = (
        sources._replace(sessions=df)
        for df in find_candidate_violations(sources.sessions, SESSIONS)
    )
    run_concurrently(
        warehouse.spark,
        partial(create_missing_tables, warehouse),
        partial(
            require_constraints,
            dict(zip(SOURCE_TABLES, constraint_sources, strict=True)),
        ),
        partial(list_untimed_rows, warehouse, timestamp_sources),
    )


def run_daily(
    warehouse: Warehouse,
    sources: Sources | None = None,
    scorer: Scorer = score_journeys,
    csv_path: str | None = None,
) -> str:
    """Validate sources, score all journeys, overwrite attribution and report together, and return the CSV export path.

    Defaults to the warehouse's own source tables, in which case later merges continue incrementally from this run. A
    failed stage raises and leaves the previous outputs of that stage and all downstream stages intact.
    """
    prepare_warehouse(warehouse, sources or warehouse.sources())
    if sources:
        build_report(
            warehouse,
            sources,
            scorer(Journeys.build(sources.sessions, sources.conversions)),
        )
    else:
        rebuild(warehouse, report_tables(scorer))
    return export_kpis(warehouse, csv_path)


def daily_attribution_run(
    spark: SparkSession, data_dir: str, scorer: Scorer = score_journeys
) -> DataFrame:
    """Run the daily job, and return cost, revenue and the two KPI ratios per channel and day."""
    warehouse = Warehouse.scratch(spark)
    run_daily(warehouse, read_sources(spark, data_dir), scorer)
    return read_kpis(warehouse)
