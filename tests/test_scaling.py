"""Test the query plan properties required to scale to very large or heavily skewed inputs."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.analytics import attribution_rules, credit_breakdowns, journey_shape
from touchline.operators.reporting import archived_ledger, rule_ledger
from touchline.operators.responses import accepted_scores
from touchline.operators.timeline import Timeline
from touchline.plans.journey_files import lookback_journeys
from touchline.sources.inputs import Sources, read_input, read_sources
from touchline.sources.schemas import RESPONSES

NUM_EVENTS = 60_000


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookback_filter_is_pushed_down(spark, awkward_dir, capsys):
    assert "GreaterThanOrEqual(event_date,2025-03-29)" in capture_plan(
        lookback_journeys(spark, awkward_dir), capsys
    )


def test_responses_are_parsed_once(spark, awkward_dir, capsys):
    assert (
        capture_plan(
            accepted_scores(read_input(spark, awkward_dir, RESPONSES)), capsys
        ).count("from_json")
        == 1
    )


def test_credit_is_aggregated_before_session_join(spark, awkward_dir, capsys):
    ledger = archived_ledger(
        read_sources(spark, awkward_dir), read_input(spark, awkward_dir, RESPONSES)
    )
    plan = capture_plan(ledger, capsys)
    assert plan.index("Keys [1]: [session_id") < plan.rindex(
        "Left keys [1]: [session_id"
    )


def test_sliced_timelines_read_the_sources_only_once(slicing_spark, awkward_dir):
    timeline = Timeline.of_journeys(*read_sources(slicing_spark, awkward_dir)[:2])
    assert timeline.slices.cuts and not any(
        awkward_dir in path for path in timeline.rows.inputFiles()
    )


@pytest.fixture(scope="module")
def shared_id(spark) -> Sources:
    """Return sources for one user who converts at every session, which would expand to 1.8 billion journey rows."""
    events = spark.range(NUM_EVENTS).selectExpr(
        "string(id) AS id",
        "'guest' AS user_id",
        "string(TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MINUTE) AS moment",
    )
    sessions = events.selectExpr(
        "id AS session_id",
        "user_id",
        "left(moment, 10) AS event_date",
        "right(moment, 8) AS event_time",
        "string(hash(id) > 0) AS channel_name",
        "int(hash(id, 1) > 0) AS holder_engagement",
        "int(hash(id, 2) > 0) AS closer_engagement",
    )
    conversions = events.selectExpr(
        "id AS conv_id",
        "user_id",
        "left(moment, 10) AS conv_date",
        "right(moment, 8) AS conv_time",
        "2D AS revenue",
    )
    return Sources(
        sessions, conversions, events.selectExpr("id AS session_id", "1D AS cost")
    )


def test_counts_journey_rows_without_materializing_them(shared_id):
    counts = dict(journey_shape.count_rows_by_stage(*shared_id[:2]).collect())
    assert (counts["pairs"], counts["journey_rows"]) == (
        NUM_EVENTS**2,
        NUM_EVENTS * (NUM_EVENTS + 1) // 2,
    )


@pytest.mark.parametrize(
    "credit",
    [
        pytest.param(rule_ledger, id="by session date"),
        pytest.param(credit_breakdowns.credit_by_order_date, id="by order date"),
        pytest.param(
            lambda sources: credit_breakdowns.credit_by_lag(*sources[:2]), id="by lag"
        ),
        pytest.param(
            lambda sources: attribution_rules.credit_by_window(*sources[:2], [7]),
            id="by window",
        ),
        pytest.param(
            lambda sources: attribution_rules.attribute_by_recency(
                *sources[:2]
            ).selectExpr("orders AS ihc"),
            id="by recency",
        ),
    ],
)
def test_attributes_credit_without_materializing_journeys(shared_id, credit):
    assert math.isclose(credit(shared_id).agg(F.sum("ihc")).first()[0], NUM_EVENTS)
