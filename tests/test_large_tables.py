"""Tests for shuffle volume, output size and data skew when tables are too large to broadcast."""

import json
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.shop import received_at_minute
from tests.support import assert_same_rows, connect_duckdb, write_input_tables
from touchline.definitions import discover_queries, load_sql_definitions
from touchline.models import phase_model
from touchline.models.scorer_imitation import surrogate_scorer
from touchline.operators.journeys import Journeys, join_by_user
from touchline.operators.responses import rescale_scores
from touchline.operators.slices import MIN_BYTES_TO_SLICE_CONF, ROWS_PER_SLICE_CONF
from touchline.operators.timeline import Timeline
from touchline.plans.journey_files import (
    PAIRS,
    TRAINING_SET,
    export_training_set,
    extract_pairs,
    transform_pairs,
)
from touchline.session import estimated_bytes
from touchline.sources.folders import CHECKPOINT_DIR_CONF, materialize
from touchline.sources.inputs import read_inputs
from touchline.sources.schemas import (
    CONVERSIONS,
    COSTS,
    JOURNEY_RECORDS,
    PHASES,
    SESSION_FEED,
    SESSIONS,
)
from touchline.sources.tables import Warehouse

NUM_VISITS = 30_000
NUM_GUEST_VISITS = NUM_VISITS // 10


def visit(number: int, channel: str | None = None) -> tuple:
    user_id = "guest" if number % 10 == 0 else f"u{number}"
    time = f"{number // 3600:02}:{number // 60 % 60:02}:{number % 60:02}"
    return (
        f"{number * 3**41 % 2**64:016x}",
        user_id,
        "2025-04-01",
        time,
        channel or f"ch{number % 7}",
        number % 2,
        0,
        0,
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a skewed synthetic dataset in which few users convert and one guest ID has 10% of the sessions."""
    buyer_ids = ["guest", *(f"u{number}" for number in range(1, NUM_VISITS, 150))]
    feed_visit_numbers = [*range(0, 1_000, 50), *range(1, 1_000, 50), NUM_VISITS]
    tables = {
        SESSIONS: map(visit, range(NUM_VISITS)),
        CONVERSIONS: [
            (f"c-{user_id}", user_id, "2025-04-20", "12:00:00", 10.0)
            for user_id in buyer_ids
        ],
        COSTS: [(visit(number)[0], 0.5) for number in range(0, NUM_VISITS, 101)],
        SESSION_FEED: [
            (number, received_at_minute(1), *visit(number, "corrected"))
            for number in feed_visit_numbers
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def large(spark, tmp_path) -> SparkSession:
    """Return a SparkSession that treats every table as large and has its own checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_BYTES_TO_SLICE_CONF, "0")
    session.conf.set(ROWS_PER_SLICE_CONF, "100")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    return session


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_reference_sql(data_dir: str, query_name: str):
    return (
        connect_duckdb(data_dir)
        .sql(load_sql_definitions()[query_name])
        .to_arrow_table()
    )


def test_sharding_is_deferred_until_an_upsert_can_skip_a_shard(spark):
    table = Warehouse.scratch(spark)[COSTS]
    costs_df = spark.range(15_000).selectExpr(
        "sha2(string(id), 256) AS session_id", "1D AS cost"
    )
    table.replace(costs_df)
    table.upsert(costs_df.limit(500))
    assert table.shard_count == 1
    table.upsert(costs_df.limit(1))
    assert table.shard_count > 1
    assert_same_rows(table.read(), costs_df)


def test_rescaling_does_not_shuffle_scores_of_unsplit_journeys(large):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    id_exprs = (
        "id div 1000 AS batch_id",
        "string(greatest(id div 10, 1)) AS conversion_id",
        "string(id) AS session_id",
    )
    rescaled_df = rescale_scores(
        large.range(NUM_VISITS).selectExpr(
            *id_exprs, *(f"0.1D AS {name}" for name in (*PHASES, "ihc"))
        )
    )
    assert count_shuffled_rows(rescaled_df) == 0
    assert_same_rows(
        rescaled_df.groupBy("ihc").count(), [(0.05, 20), (0.1, NUM_VISITS - 20)]
    )


def test_timeline_splits_skewed_user_id_with_prefiltered_sessions(large, busy_dir):
    sessions_df, conversions_df = read_inputs(large, busy_dir, SESSIONS, CONVERSIONS)
    large.conf.set(MIN_BYTES_TO_SLICE_CONF, estimated_bytes(sessions_df) // 2)
    buyer_sessions_df = materialize(
        sessions_df.join(conversions_df, "user_id", "left_semi")
    )
    events_df = Timeline.of_journeys(
        sessions_df, conversions_df, sifted=buyer_sessions_df
    ).sessions()
    rows_per_file = dict(
        events_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert sum(rows_per_file.values()) == NUM_GUEST_VISITS + 200
    assert max(rows_per_file.values()) < NUM_GUEST_VISITS / 2


@pytest.mark.parametrize(
    "name",
    [
        "assisted_conversions",
        "journey_length_histogram",
        "journey_session_count",
        "channel_rate_attribution",
        "heavy_users",
        "journey_funnel_counts",
        "training_set_export",
        "shapley_channel_credit",
        "last_paid_touch",
        "training_set_readiness",
        "journey_length_report",
    ],
)
def test_query_splits_skewed_user_id_across_tasks(large, busy_dir, tmp_path, name):
    result_df = discover_queries()[name](large, busy_dir)
    assert (
        0
        < max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < NUM_GUEST_VISITS / 2
    )
    if name in load_sql_definitions():
        assert_same_rows(result_df, run_reference_sql(busy_dir, name))


def test_user_id_skewed_only_among_buyers_is_exported_by_multiple_tasks(
    large, busy_dir
):
    warehouse = Warehouse.scratch(large)
    input_dfs = read_inputs(large, busy_dir, SESSIONS, CONVERSIONS)
    export_training_set(warehouse, *input_dfs)
    extract_pairs(warehouse, *input_dfs)
    for table in (warehouse[TRAINING_SET], warehouse[PAIRS]):
        rows_per_file = dict(
            table.read()
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
            .collect()
        )
        assert sum(rows_per_file.values()) == NUM_GUEST_VISITS + 200
        assert max(rows_per_file.values()) < NUM_GUEST_VISITS / 2


def test_surrogate_scorer_does_not_rejoin_source_tables(large, busy_dir):
    scores_df = surrogate_scorer(large, busy_dir)
    assert not any(busy_dir in path for path in scores_df.inputFiles())
    assert_same_rows(
        scores_df.selectExpr("count(*)", "sum(ihc)"), [(NUM_GUEST_VISITS + 200, 201.0)]
    )


def test_training_iteration_does_not_shuffle_journeys(
    spark, warehouse, busy_dir, monkeypatch
):
    shuffled_row_counts = []

    def run_single_iteration(start, derivatives, tolerance):
        shuffled_row_counts.append(
            count_shuffled_rows(derivatives(start.select("name", "value")))
        )
        return start

    monkeypatch.setattr(phase_model, "minimise", run_single_iteration)
    journeys = Journeys.build(*read_inputs(spark, busy_dir, SESSIONS, CONVERSIONS))
    label_exprs = "1D AS archived", *(f"1D AS archived_{phase}" for phase in PHASES)
    phase_model.train_phase_model(
        warehouse, journeys.with_rows(journeys.rows.selectExpr("*", *label_exprs))
    )
    assert shuffled_row_counts == [0]


def test_stage_files_are_compressed_and_join_prefilters_to_buyers(large, busy_dir):
    warehouse = Warehouse.scratch(large)
    input_dfs = read_inputs(large, busy_dir, SESSIONS, CONVERSIONS)
    extract_pairs(warehouse, *input_dfs)
    transform_pairs(warehouse)
    for table in (warehouse[PAIRS], warehouse[JOURNEY_RECORDS]):
        assert (
            sum(file.stat().st_size for file in Path(table.path).iterdir())
            < 50 * table.read().count()
        )
    assert count_shuffled_rows(join_by_user(*input_dfs)) < 2 * NUM_GUEST_VISITS
