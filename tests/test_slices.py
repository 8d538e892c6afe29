"""Test that slicing splits hot keys across partitions without changing results."""

from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from touchline.operators.slices import (
    SLICE_COLUMN,
    Slices,
    count_of,
    max_of,
    min_of,
    sum_of,
    xor_of,
)

ORDER = ("instant", "id")
MEASURES = {
    "n": count_of(),
    "total": sum_of("value", where="value > 3"),
    "low": min_of("value", where="value > 95"),
    "high": max_of("value"),
    "mixed": xor_of("value"),
}


def compute_expected_measures(values: list[int]) -> tuple:
    if not values:
        return (None,) * len(MEASURES)
    filtered_min = min((value for value in values if value > 95), default=None)
    return (
        len(values),
        sum(value for value in values if value > 3),
        filtered_min,
        max(values),
        reduce(xor, values),
    )


@pytest.fixture(scope="module")
def rows(slicing_spark):
    """Return skewed data where two hot keys each hold a third of the rows; all 'burst' rows share one timestamp."""
    return slicing_spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'burst' WHEN 1 THEN 'steady' ELSE concat('key', id % 40) END AS key",
        "if(id % 3 = 0, 5, pmod(hash(id), 50)) AS instant",
        "string(id) AS id",
        "pmod(hash(id, 1), 100) AS value",
    )


@pytest.fixture(scope="module")
def slices(rows):
    return Slices.find("key", ORDER, rows)


def groups(rows) -> list[list]:
    sorted_rows = sorted(rows.collect())
    return [
        [row for row in sorted_rows if row.key == key]
        for key in {row.key for row in sorted_rows}
    ]


def test_slices_only_hot_keys_even_with_tied_timestamps(rows, slices):
    assert {key for key, *_ in slices.cuts} == {"burst", "steady"}
    assert (
        slices.label(rows)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )


def test_plan_scales_to_thousands_of_slices(slicing_spark):
    df = slicing_spark.range(40_000).selectExpr("'hot' AS key", "id")
    slices = Slices(
        "key", ("id",), tuple(("hot", start) for start in range(2, 40_000, 2))
    )
    forward_df = slices.running(slices.label(df), {"so_far": count_of()})
    actual = slices.running(
        forward_df.where("so_far > 0"), {"to_come": count_of()}, reverse=True
    )
    assert (
        actual.where(
            f"{SLICE_COLUMN} = id div 2 AND so_far = id + 1 AND to_come = 40000 - id"
        ).count()
        == 40_000
    )


def test_small_inputs_are_not_sliced(spark):
    assert not Slices.find(
        "key", ["id"], spark.range(1000).selectExpr("'same' AS key", "id")
    ).cuts


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_measures(rows, slices, reverse, inclusive):
    expected = []
    for group in groups(rows):
        group = group[::-1] if reverse else group
        expected += [
            (
                *row,
                *compute_expected_measures(
                    [other.value for other in group[: i + inclusive]]
                ),
            )
            for i, row in enumerate(group)
        ]
    actual = slices.running(
        slices.label(rows), MEASURES, reverse=reverse, inclusive=inclusive
    )
    assert_same_rows(actual.select(*rows.columns, *MEASURES), expected)


def test_per_timestamp_window_reuses_per_key_sort(rows, slices):
    per_key_df = slices.running(slices.label(rows), {"so_far": count_of()})
    actual = slices.running(per_key_df, {"at_once": count_of()}, per=["key", "instant"])
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Window ["), plan.count("Sort [")) == (2, 1)
    expected = [
        (*row, i + 1, sum(other.instant == row.instant for other in group[: i + 1]))
        for group in groups(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(actual.select(*rows.columns, "so_far", "at_once"), expected)


def test_totals(rows, slices):
    expected = [
        (*row, *compute_expected_measures([other.value for other in group]))
        for group in groups(rows)
        for row in group
    ]
    assert_same_rows(
        slices.totals(slices.label(rows), MEASURES).select(*rows.columns, *MEASURES),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(slicing_spark, rows, slices, how):
    right_df = slicing_spark.sql(
        "VALUES ('burst', 1), ('burst', 2), ('key2', 3), ('absent', 4) AS other(key, tag)"
    )
    assert_same_rows(slices.join(rows, right_df, how), rows.join(right_df, "key", how))


def test_join_with_hot_keys_on_both_sides_matches_plain_join(
    slicing_spark, rows, slices
):
    right_df = slicing_spark.range(300).selectExpr(
        "array('burst', 'key2', string(id))[int(id % 3)] AS key", "id AS tag"
    )
    right_slices = Slices.find("key", ["tag"], right_df)
    assert {key for key, _ in right_slices.cuts} == {"burst", "key2"}
    assert_same_rows(
        slices.join_both_hot(rows, right_df, right_slices), rows.join(right_df, "key")
    )
