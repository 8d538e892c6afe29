"""Test sketch estimates against exact results, with enough users to exceed sketch capacity."""

from itertools import combinations

import numpy as np
import pytest

from tests.support import select, write_input_tables
from touchline.analytics import sketches
from touchline.sources.schemas import COSTS, SESSIONS


@pytest.fixture(scope="module", params=["crowd", "awkward"])
def data_dir(request, awkward_dir, tmp_path_factory) -> str:
    if request.param == "awkward":
        return awkward_dir
    rng, size = np.random.default_rng(11), 200_000
    users = np.where(
        rng.random(size) < 0.4, rng.zipf(1.5, size), rng.integers(0, 150_000, size)
    )
    days = rng.integers(10, 20, size)
    channels = rng.choice(["a", "b", "c", ""], size, p=[0.6, 0.35, 0.049, 0.001])
    sessions = [
        (str(n), str(users[n]), f"2025-03-{days[n]}", "10:00:00", channels[n], 0, 0, 0)
        for n in range(size)
    ]
    costs = [
        (str(n), cost) for n, cost in enumerate(rng.lognormal(size=size).round(3) - 0.1)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("crowd"), {SESSIONS: sessions, COSTS: costs}
    )


def test_approx_channel_reach(spark, data_dir):
    periods_query = """
        SELECT *, unnest(['day', 'week', 'all']) AS grain,
            unnest([event_date, strftime(date_trunc('week', day), '%Y-%m-%d'), 'all']) AS period
        FROM dated_sessions WHERE day IS NOT NULL"""
    counts_query = f"SELECT (channel_name, grain, period), (count(*), count(DISTINCT user_id)) FROM ({periods_query}) GROUP BY 1"
    exact = dict(select(data_dir, counts_query).fetchall())
    estimates = sketches.approx_channel_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        sessions, users = exact[row[:3]]
        assert 1 <= row.users <= row.sessions == sessions
        assert abs(row.users - users) <= max(0.05 * users, 3)


def test_approx_audience_overlap(spark, data_dir):
    channel_users = select(
        data_dir, "SELECT channel_name, list(user_id) FROM session_sources GROUP BY ALL"
    ).fetchall()
    audiences = {channel: set(users) for channel, users in channel_users}
    estimates = sketches.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for channel_a, channel_b, union, intersection, jaccard in estimates:
        exact_union = len(audiences[channel_a] | audiences[channel_b])
        assert abs(union - exact_union) <= 0.05 * exact_union
        assert (
            abs(intersection - len(audiences[channel_a] & audiences[channel_b]))
            <= 0.02 * exact_union
        )
        assert jaccard == intersection / union


def test_approx_cost_quantiles(spark, data_dir):
    channel_costs = select(
        data_dir,
        "SELECT channel_name, list_sort(list(cost)) FROM billed WHERE cost > 0 GROUP BY ALL",
    )
    costs = dict(channel_costs.fetchall())
    estimates = sketches.approx_cost_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (channel, p) for channel in sorted(costs) for p in (50, 90, 99)
    ]
    for channel, percentile, count, cost in estimates:
        ranks = np.flatnonzero(np.array(costs[channel]) == cost) + 1
        assert count == len(costs[channel])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.002 * count + 1


def test_approx_frequent_users(spark, data_dir):
    exact = dict(
        select(
            data_dir, "SELECT user_id, count(*) FROM session_sources GROUP BY ALL"
        ).fetchall()
    )
    total = sum(exact.values())
    estimates = sketches.approx_frequent_users(spark, data_dir).collect()
    assert {row.user_id for row in estimates} >= {
        user for user, count in exact.items() if count >= 0.001 * total
    }
    for user, sessions, total_sessions, share in estimates:
        assert exact[user] >= 0.0005 * total >= abs(sessions - exact[user])
        assert (total_sessions, share) == (total, sessions / total)
