"""Tests for timestamp handling, rounding, percentiles and KPI ratios."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES, INVALID_TIMES
from tests.support import make_dataframe, to_sorted_tuples
from touchline.functions.clock import format_instant, parse_instant, week_start
from touchline.functions.metrics import round_half_even, rounded_sum
from touchline.operators.percentiles import exact_percentiles
from touchline.operators.reporting import with_kpis
from touchline.sources.schemas import REPORT


def make_instant_df(spark, date_time_pairs):
    dates, times = zip(*date_time_pairs, strict=True)
    return spark.createDataFrame(pa.table({"d": dates, "t": times})).withColumn(
        "instant", parse_instant("d", "t")
    )


def test_valid_timestamps_parse_as_utc_and_round_trip(spark):
    date_time_pairs = [
        ("2025-03-09", "02:30:00"),
        ("2024-02-29", "23:59:59"),
        ("0001-01-01", "00:00:00"),
        ("9999-12-31", "12:00:01"),
    ]
    for date, time, instant, formatted in (
        make_instant_df(spark, date_time_pairs)
        .select("*", format_instant("instant"))
        .collect()
    ):
        assert (
            instant
            == datetime.fromisoformat(f"{date} {time}").replace(tzinfo=UTC).timestamp()
        )
        assert formatted == f"{date} {time}"


def test_invalid_timestamps_parse_as_null(spark):
    dates = [
        *INVALID_DATES,
        None,
        "2023-02-29",
        "+2025-03-01",
        "12025-03-01",
        "２０２５-03-01",
    ]
    date_time_pairs = [(date, "10:00:00") for date in dates] + [
        ("2025-03-01", time) for time in [*INVALID_TIMES, None, "10:60:00"]
    ]
    assert {
        row.instant for row in make_instant_df(spark, date_time_pairs).collect()
    } == {None}


def test_weeks_start_on_monday(spark):
    dates_df = spark.createDataFrame(
        pa.table({"d": ["2024-12-29", "2024-12-30", "2025-01-05"]})
    )
    assert to_sorted_tuples(dates_df.select(week_start("d"))) == [
        ("2024-12-23",),
        ("2024-12-30",),
        ("2024-12-30",),
    ]


def test_round_half_even_matches_numpy_including_ties(spark):
    values = np.arange(-5000, 5000) / 1000
    result = (
        spark.createDataFrame(pa.table({"x": values}))
        .select("x", round_half_even(F.col("x"), 2).alias("y"))
        .toArrow()
    )
    assert np.array_equal(result["y"], np.round(result["x"].to_numpy(), 2))


def test_rounded_sum_is_order_independent_at_ties(spark):
    rng = random.Random(1)
    terms = [0.1, 0.2, 0.3, 0.7, 1.1, 0.005]
    permutations = [rng.sample(terms, len(terms)) for _ in range(50)]
    df = spark.createDataFrame(
        pa.table(
            {"group": np.repeat(range(50), len(terms)), "x": np.ravel(permutations)}
        )
    )
    assert {
        row[1] for row in df.groupBy("group").agg(rounded_sum("x", 2)).collect()
    } == {2.4}


def test_exact_percentiles_match_numpy_per_group(spark):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.integers(-50_000, 50_000, 3001),
        "tied": rng.integers(1023, 1026, 200),
        "single": [7],
    }
    names = [name for name, values in groups.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    )
    percentiles = [1, 50, 95, 100]
    expected = [
        (name, *np.percentile(groups[name], percentiles, method="inverted_cdf"))
        for name in groups
    ]
    assert to_sorted_tuples(
        exact_percentiles(df, ["name"], "value", percentiles)
    ) == sorted(expected)


def test_kpi_ratios(spark):
    expected = {
        (413.2, 13.29, 630.19): (413.2, 13.29, 630.19, 31.091, 1.525),
        (525.36, 0.0, 0.0): (525.36, 0.0, 0.0, 0.0, 0.0),
        (0.0, 49.468, 2657.352): (0.0, 49.468, 2657.352, 0.0, 0.0),
        (None, 1.0, 5.0): (None, 1.0, 5.0, 0.0, 0.0),
        (1687.89, 4.0, 290.53): (1687.89, 4.0, 290.53, 421.972, 0.172),
        (math.inf, 2.0, 8.0): (None, 2.0, 8.0, 0.0, 0.0),
        (4.0, 2.0, -math.inf): (4.0, 2.0, None, 2.0, 0.0),
    }
    report_df = make_dataframe(
        spark, REPORT, [("channel", "day", *amounts) for amounts in expected]
    )
    assert {row[2:] for row in to_sorted_tuples(with_kpis(report_df))} == set(
        expected.values()
    )
