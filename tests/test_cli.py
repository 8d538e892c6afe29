"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.shop import TABLES
from tests.support import to_sorted_tuples, write_input_tables
from touchline.cli import main

pytestmark = pytest.mark.alone


@pytest.fixture(autouse=True)
def active_session(spark, monkeypatch):
    """Pin the active SparkSession used by CLI commands, since other tests' sessions would otherwise replace it."""
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: spark)


def test_daily_run_with_data_dir_and_lookback(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="set the warehouse up"):
        main(["daily", "--warehouse", warehouse.path])
    data_dir = write_input_tables(tmp_path / "data", TABLES)
    lookback_args = ["--lookback-days", "2", "--as-of", "2023-09-05"]
    main(
        [
            "daily",
            "--warehouse",
            warehouse.path,
            "--data",
            data_dir,
            "--database",
            "shop",
            *lookback_args,
        ]
    )
    assert to_sorted_tuples(
        spark.sql("SELECT * FROM shop.attribution_customer_journey")
    ) == [("c2", "s4", 1.0)]
    assert to_sorted_tuples(
        spark.sql("SELECT sum(cost) FROM shop.channel_reporting")
    ) == [(15.5,)]

    stages_args = ["--scorer-url", "offline", "--csv", str(tmp_path / "kpis.csv")]
    main(
        [
            "stages",
            "--warehouse",
            warehouse.path,
            "--data",
            data_dir,
            "--database",
            "shop",
            *stages_args,
        ]
    )
    assert (
        spark.table("shop.attribution_customer_journey").count() == 8
        and (tmp_path / "kpis.csv").is_file()
    )


def test_query_command_writes_output(spark, tmp_path):
    output = tmp_path / "counts"
    main(
        [
            "query",
            "journey_funnel_counts",
            "--data",
            write_input_tables(tmp_path / "data", TABLES),
            "--output",
            str(output),
        ]
    )
    assert to_sorted_tuples(pq.read_table(output)) == [
        ("conversions", 4),
        ("journey_rows", 8),
        ("pairs", 12),
        ("sessions", 7),
    ]
