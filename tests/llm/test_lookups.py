"""Tests that a prefiltered lookup join matches a regular join and avoids shuffling most unmatched rows."""

import pytest

from tests.llm.samples import get_executed_plan, table
from tests.support import assert_same_rows
from touchline.llm.frames import MAX_BROADCAST_BYTES_KEY
from touchline.llm.lookups import join_lookup, sift


def session_with_broadcast_limit(spark, max_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, max_bytes)
    return session


@pytest.mark.parametrize("limit", [0, 2_000, 1_000_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_at_any_broadcast_limit(spark, how, limit):
    session = session_with_broadcast_limit(spark, limit)
    join_keys = ["key", "version"]
    rows = [(key, key % 2, f"text {key}") for key in range(-300, 300)] + [
        (None, 0, "no key"),
        (6, 0, None),
    ] * 2
    df = table(session, "key long, version int, text string", rows)
    lookup_rows = [(key, 0, -key) for key in range(-90, 900, 3)] + [
        (None, 0, 1),
        (6, 0, None),
    ]
    lookup = table(session, "key int, version int, label long", lookup_rows)
    joined = join_lookup(df, lookup, join_keys, how)
    expected = df.join(lookup, join_keys, how)
    assert joined.columns == expected.columns
    assert_same_rows(joined, expected.collect())


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    session = session_with_broadcast_limit(spark, 10_000)
    candidates, unmatched = sift(
        session.range(100_000), session.range(0, 100_000, 50), "id", 2_000
    )
    candidate_ids = {row.id for row in candidates.collect()}
    assert candidate_ids >= set(range(0, 100_000, 50)) and len(candidate_ids) < 2_300
    assert unmatched.count() == 100_000 - len(candidate_ids)
    assert "hashpartitioning" not in get_executed_plan(candidates.union(unmatched))


def test_prefilter_with_empty_lookup_returns_no_candidates(spark):
    candidates, unmatched = sift(spark.range(10), spark.range(0), "id", 0)
    assert (candidates.count(), unmatched.count()) == (0, 10)
