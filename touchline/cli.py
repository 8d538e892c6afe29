"""The command line, for a scheduler to call."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from touchline.definitions import discover_queries
from touchline.operators.batching import DEFAULT_LIMITS, RequestLimits
from touchline.operators.scoring import (
    PhaseWeights,
    Scorer,
    score_journeys,
    with_lookback,
)
from touchline.operators.transport import (
    ScorerClient,
    http_transport,
    offline_transport,
)
from touchline.plans.daily import run_daily
from touchline.plans.outside_run import run_with_outside_scorer
from touchline.plans.refresh import report_tables
from touchline.plans.reports import Days, backfill_report, export_kpis
from touchline.plans.scoring_run import outside_scorer
from touchline.plans.setup import set_up
from touchline.plans.upserts import merge_feeds
from touchline.session import start_session
from touchline.sources.inputs import read_input, read_sources
from touchline.sources.schemas import FEEDS
from touchline.sources.tables import Warehouse
from touchline.streaming.attribution import start_report_refresh
from touchline.streaming.runtime import AVAILABLE_NOW, await_all, read_stream

HEADERS_ENV_VAR = "TOUCHLINE_SCORER_HEADERS"
OFFLINE = "offline"


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _build_client(options: argparse.Namespace) -> ScorerClient:
    headers = json.loads(os.environ.get(HEADERS_ENV_VAR, "{}"))
    transport = (
        offline_transport
        if options.scorer_url == OFFLINE
        else http_transport(options.scorer_url, headers)
    )
    return ScorerClient(
        transport, options.conversion_type, concurrency=options.concurrency
    )


def _build_request_limits(options: argparse.Namespace) -> RequestLimits:
    return RequestLimits(options.max_conversions, options.max_sessions)


def _build_scorer(warehouse: Warehouse, options: argparse.Namespace) -> Scorer:
    if not options.scorer_url:
        return partial(score_journeys, weights=PhaseWeights(*options.weights))
    return outside_scorer(
        warehouse, _build_client(options), _build_request_limits(options)
    )


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the tables and load the sources, unless that is done."""
    set_up(_warehouse(spark, options), options.data)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score all journeys, replace credit and report, and export the CSV."""
    warehouse = _warehouse(spark, options)
    sources = read_sources(spark, options.data) if options.data else None
    scorer = with_lookback(
        _build_scorer(warehouse, options),
        options.lookback_days,
        options.as_of or datetime.now(UTC),
    )
    print(run_daily(warehouse, sources, scorer, options.csv))


def _stages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the chain with an outside scorer stage by stage, keeping each stage's files or starting from given ones."""
    if not options.scorer_url:
        raise SystemExit("touchline stages needs --scorer-url.")
    warehouse = _warehouse(spark, options)
    exported = run_with_outside_scorer(
        warehouse,
        read_sources(spark, options.data) if options.data else warehouse.sources(),
        _build_client(options),
        limits=_build_request_limits(options),
        pair_files=options.pairs,
        journey_files=options.journeys,
        days=options.days and Days(*options.days),
        csv_path=options.csv,
    )
    print(exported)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a range of days in the report, from the stored credit unless a scorer is named, and export the CSV."""
    warehouse = _warehouse(spark, options)
    scorer = (
        _build_scorer(warehouse, options)
        if options.scorer_url or options.weights
        else None
    )
    backfill_report(warehouse, warehouse.sources(), options.start, options.end, scorer)
    print(export_kpis(warehouse, options.csv))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a data folder's feeds, update the credit and report that they affect, and export the CSV."""
    warehouse = _warehouse(spark, options)
    deliveries = {feed: read_input(spark, options.data, feed) for feed in FEEDS}
    merge_feeds(warehouse, deliveries, report_tables(_build_scorer(warehouse, options)))
    print(export_kpis(warehouse, options.csv))


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep sources, credit and report current from the files arriving in one subfolder per feed."""
    warehouse = _warehouse(spark, options)
    streams = {
        feed: read_stream(spark, f"{options.arrivals}/{feed.name}", feed)
        for feed in FEEDS
    }
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW
    await_all(
        start_report_refresh(
            warehouse, streams, _build_scorer(warehouse, options), trigger
        )
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query on a data folder, and show its first rows or save all of them."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "touchline", description="Multi-touch marketing attribution on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument(
        "--weights",
        nargs=3,
        type=float,
        default=(),
        help="of opening, holding and closing",
    )
    service = f"ask this service instead, with the JSON headers in ${HEADERS_ENV_VAR}; '{OFFLINE}' is a stand-in"
    scoring.add_argument("--scorer-url", help=service)
    scoring.add_argument("--conversion-type", default=ScorerClient.conversion_type)
    scoring.add_argument("--concurrency", type=int, help="the most requests in flight")
    scoring.add_argument(
        "--max-conversions",
        type=int,
        default=DEFAULT_LIMITS.conversions,
        help="per request",
    )
    scoring.add_argument(
        "--max-sessions", type=int, default=DEFAULT_LIMITS.sessions, help="per request"
    )

    def command(
        run: Callable, *folders: str, scores: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            parents=[scoring] if scores else [],
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "warehouse" in folders:
            added.add_argument(
                "--database",
                help="name the tables in this database of the session's catalog",
            )
        return added

    command(_setup, "warehouse", "data")
    daily = command(_daily, "warehouse", scores=True)
    daily.add_argument(
        "--lookback-days", type=int, default=0, help="credit only sessions this recent"
    )
    daily.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="where the lookback ends; by default now",
    )
    stages = command(_stages, "warehouse", scores=True)
    stages.add_argument(
        "--pairs",
        metavar="FILES",
        help="start from these JSON arrays of extracted pairs",
    )
    stages.add_argument(
        "--journeys",
        metavar="FILES",
        help="start from these JSON arrays of journey records",
    )
    stages.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        help="replace only this range of the report",
    )
    backfill = command(_backfill, "warehouse", scores=True)
    backfill.add_argument("start", type=date.fromisoformat)
    backfill.add_argument("end", type=date.fromisoformat)
    refresh = command(_refresh, "warehouse", "data", scores=True)
    for full_run in (daily, stages):
        full_run.add_argument(
            "--data",
            metavar="FOLDER",
            help="read the sources here instead of from the warehouse",
        )
    for exporting in (daily, stages, backfill, refresh):
        exporting.add_argument(
            "--csv", metavar="FILE", help="export here instead of into the warehouse"
        )
    follow = command(_follow, "warehouse", "arrivals", scores=True)
    follow.add_argument(
        "--every",
        help="an interval such as '5 minutes'; by default stop once caught up",
    )
    query = command(_query, "data")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Any failure raises, so the process ends with an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or start_session(), options)
