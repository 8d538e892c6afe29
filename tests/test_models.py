"""Test models against brute-force implementations on edge-case data and against held-out example data."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import START, generate_edge_case_tables
from tests.shop import shop
from tests.support import (
    assert_same_rows,
    get_example_data_dir,
    make_dataframe,
    select,
    to_sorted_tuples,
    write_input_tables,
)
from touchline.analytics.audiences import build_exposure_groups
from touchline.functions.clock import days_since_epoch
from touchline.models import (
    channel_effects,
    channel_mixes,
    markov,
    media_mix,
    phase_model,
    propensity,
    returns,
    scorer_imitation,
    spend,
)
from touchline.models.fitting import (
    ConvergenceError,
    minimise,
    nonnegative_least_squares,
)
from touchline.operators.journeys import Journeys
from touchline.operators.reporting import daily_spend
from touchline.operators.responses import accepted_scores
from touchline.sources.inputs import read_sources
from touchline.sources.schemas import (
    CONVERSIONS,
    JOURNEY_RECORDS,
    PHASES,
    RESPONSES,
    SCORES,
)

CUTOFF = date(2025, 4, 14)


@pytest.fixture(scope="module")
def example_dir() -> str:
    return get_example_data_dir("sf0.01")


@pytest.fixture(scope="module")
def timelines(awkward_dir) -> list[list[str | None]]:
    """Return each user's channels in chronological order, with None marking a conversion."""
    query = """
        SELECT list(channel_name ORDER BY coalesce(seen_at, ordered_at), session_id NULLS LAST)
        FROM (FROM visits UNION ALL BY NAME FROM purchases) GROUP BY user_id"""
    return [timeline for (timeline,) in select(awkward_dir, query).fetchall()]


def test_removal_effects_match_brute_force(slicing_spark, awkward_dir, timelines):
    start = object()
    converted = object()
    dropped = object()
    transitions = defaultdict(Counter)
    for timeline in timelines:
        path = [start]
        for channel in [*timeline, dropped]:
            path.append(converted if channel is None else channel)
            if path[-1] in (converted, dropped):
                for source, target in pairwise(path if len(path) > 2 else []):
                    transitions[source][target] += 1
                path = [start]

    def conversion_prob(removed: str | None) -> float:
        probs = defaultdict(float, {converted: 1.0})
        for _ in range(2000):
            for source, targets in transitions.items():
                if source != removed:
                    probs[source] = (
                        sum(probs[target] * count for target, count in targets.items())
                        / targets.total()
                    )
        return probs[start]

    effects = {
        channel: 1 - conversion_prob(channel) / conversion_prob(None)
        for channel in transitions
        if channel is not start
    }
    num_conversions = sum(targets[converted] for targets in transitions.values())
    expected = [
        (channel, effect, num_conversions * effect / sum(effects.values()))
        for channel, effect in effects.items()
    ]
    assert_same_rows(
        markov.markov_removal_attribution(slicing_spark, awkward_dir), expected
    )
    transition_counts = markov.count_transitions(
        *read_sources(slicing_spark, awkward_dir)[:2]
    )
    assert_same_rows(
        markov.compute_removal_effects(
            transition_counts, states_per_task=len(effects) - 2
        ),
        expected,
    )


def test_channel_rates_match_per_session_reference(slicing_spark, awkward_dir):
    session_counts = dict(
        select(
            awkward_dir, "SELECT channel_name, count(*) FROM visits GROUP BY ALL"
        ).fetchall()
    )
    journeys = select(
        awkward_dir,
        "SELECT list(channel_name), min(revenue) FROM journeys GROUP BY conv_id",
    ).fetchall()
    rates = dict.fromkeys(session_counts, 1.0)
    for _ in range(20):
        orders, revenue = defaultdict(float), defaultdict(float)
        for channels, order_revenue in journeys:
            total = sum(rates[channel] for channel in channels)
            for channel in channels:
                orders[channel] += rates[channel] / total
                revenue[channel] += rates[channel] / total * order_revenue
        rates = {
            channel: orders[channel] / count
            for channel, count in session_counts.items()
        }
    expected = [
        (name, count, rates[name], orders[name], revenue[name])
        for name, count in session_counts.items()
    ]
    assert_same_rows(
        channel_mixes.channel_rate_attribution(slicing_spark, awkward_dir), expected
    )


def test_channel_effects_match_per_user_newton_fit(spark, awkward_dir, timelines):
    exposed = [events for events in timelines if events[0] is not None]
    users = [
        (set(takewhile(lambda event: event is not None, events)), None in events)
        for events in exposed
    ]
    channels = sorted(set().union(*(seen for seen, _ in users)))
    features = np.array(
        [[1, *(channel in seen for channel in channels)] for seen, _ in users]
    )
    labels = np.array([converted for _, converted in users])
    penalty = np.diag([0] + [0.001] * len(channels))
    weights = np.zeros(len(channels) + 1)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probs * (1 - probs) @ features / len(users) + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) / len(users) + penalty @ weights
        )
    actual = (
        channel_effects.logistic_channel_effects(spark, awkward_dir)
        .toArrow()
        .sort_by("channel_name")
    )
    assert actual["channel_name"].to_pylist() == channels
    assert np.array_equal(
        [actual["users"], actual["buyers"]],
        [features.sum(axis=0)[1:], (labels @ features)[1:]],
    )
    odds = [actual["base_odds"][0].as_py(), *actual["odds_ratio"].to_pylist()]
    assert np.allclose(odds, np.exp(weights), rtol=1e-8, atol=0)


def test_attribution_models_handle_empty_conversions(spark):
    sessions = shop(spark).sessions
    empty_conversions = make_dataframe(spark, CONVERSIONS, [])
    assert {
        row[1:]
        for row in to_sorted_tuples(
            markov.compute_removal_effects(
                markov.count_transitions(sessions, empty_conversions)
            )
        )
    } == {(0, 0)}
    effects = channel_effects.fit_channel_effects(
        build_exposure_groups(sessions, empty_conversions)
    )
    assert {row[3:] for row in to_sorted_tuples(effects)} == {(None, None)}
    mixes = channel_mixes.compute_journey_mixes(sessions, empty_conversions)
    assert {
        row[2:]
        for row in to_sorted_tuples(
            channel_mixes.fit_channel_rates(mixes, iterations=2)
        )
    } == {(0, 0, 0)}
    assert channel_mixes.segment_journeys(mixes).isEmpty()


def test_segments_are_compact_complete_and_deterministic(spark, example_dir):
    result = to_sorted_tuples(channel_mixes.journey_segments(spark, example_dir))
    assert result == to_sorted_tuples(
        channel_mixes.journey_segments(spark, example_dir)
    )
    journeys = select(example_dir, "SELECT conv_id, channel_name FROM journeys").df()
    mixes = pd.crosstab(journeys.conv_id, journeys.channel_name, normalize="index")
    assert {
        conv_id: num_sessions for conv_id, num_sessions, _ in result
    } == journeys.conv_id.value_counts().to_dict()
    segments = pd.Series({conv_id: segment for conv_id, _, segment in result})
    assert set(segments) == set(range(8))
    assert len(mixes.assign(segment=segments).drop_duplicates()) == len(
        mixes.drop_duplicates()
    )
    inertia = (
        ((mixes - mixes.groupby(segments).transform("mean")) ** 2).to_numpy().sum()
    )
    assert inertia <= 0.65 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()


def test_one_segment_per_mix_when_fewer_mixes_than_segments(spark):
    segments = channel_mixes.segment_journeys(
        channel_mixes.compute_journey_mixes(*shop(spark)[:2])
    )
    assert sorted(row.segment for row in segments.collect()) == [0, 1, 2]


@pytest.mark.parametrize(
    "revenues",
    [(50.0, 210.0, 330.0, 9e9), (1e-6, 2e-6, 3e-6, 4e-6), (100.0, -1.0, 0.0, None)],
)
def test_budget_reallocation_is_optimal(spark, revenues):
    ledger = pa.table(
        {
            "channel_name": list("abcd"),
            "cost": [100.0, 200.0, 300.0, 400.0],
            "ihc_revenue": revenues,
        }
    )
    plan = returns.reallocate_budget(spark.createDataFrame(ledger)).toPandas()
    assert len(plan) == sum((revenue or 0) > 0 for revenue in revenues)
    factors = plan.proposed_cost / plan.cost
    marginal = plan.expected_revenue / plan.proposed_cost
    assert math.isclose(plan.proposed_cost.sum(), plan.cost.sum())
    assert factors.between(0.5, 1.5).all()
    assert np.allclose(plan.expected_revenue, plan.ihc_revenue * factors**0.5, atol=0)
    assert marginal[factors < 1.5 - 1e-9].max() <= marginal[
        factors > 0.5 + 1e-9
    ].min() * (1 + 1e-9)


@pytest.mark.parametrize("truth", [(0.2, 0.3, 0.5), (1.4, -0.4, 0.0), (0.1, 0.1, 0.1)])
def test_phase_weights_are_no_worse_than_grid_search(spark, truth):
    phases = np.random.default_rng(3).random((200, 3))
    shares = phases @ truth
    rows = [("c", "s", *values) for values in np.column_stack([phases, shares])] + [
        ("c", "s", 9.0, None, 9.0, 9.0)
    ]
    fit = scorer_imitation.fit_phase_weights(
        make_dataframe(spark, SCORES, rows)
    ).toPandas()
    grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)])
        / 100
    )
    assert (
        fit.weight.min() >= 0
        and math.isclose(fit.weight.sum(), 1)
        and set(fit.examples) == {200}
    )
    assert fit.rmse[0] == pytest.approx(
        np.sqrt(np.mean((phases @ fit.weight - shares) ** 2)), abs=1e-7
    )
    assert (
        fit.rmse[0]
        <= np.sqrt(np.mean((grid @ phases.T - shares) ** 2, axis=1)).min() + 1e-7
    )


def test_fitted_phase_weights_beat_uniform_weights_on_archived_scores(
    spark, example_dir
):
    fit = scorer_imitation.phase_weight_fit(spark, example_dir).toPandas()
    scores = (
        select(example_dir, f"SELECT {', '.join(PHASES)}, ihc FROM scores")
        .df()
        .dropna()
    )
    errors = (
        scores[fit.phase] @ weights - scores.ihc
        for weights in (list(fit.weight), [1 / 3] * 3)
    )
    fitted_mse, uniform_mse = ((error**2).mean() for error in errors)
    assert (
        set(fit.examples) == {len(scores)}
        and fit.rmse[0] == pytest.approx(fitted_mse**0.5)
        and fitted_mse < uniform_mse
    )


def test_surrogate_beats_equal_shares_on_held_out_journeys(spark, example_dir):
    predicted = scorer_imitation.surrogate_scorer(spark, example_dir).toPandas()
    holdout_query = "FROM journeys LEFT JOIN archived USING (conv_id, session_id) WHERE conv_date >= '2025-04-07'"
    joined = (
        select(example_dir, holdout_query)
        .df()
        .merge(predicted, on=["conv_id", "session_id"], how="outer", validate="1:1")
    )
    assert joined.length.notna().all() and (joined.ihc >= 0).all()
    assert np.allclose(joined.groupby("conv_id").ihc.sum(), 1)
    labelled = joined.groupby("conv_id").filter(
        lambda journey: abs(journey.archived_ihc.sum(skipna=False) - 1) <= 0.001
    )
    assert labelled.conv_id.nunique() >= 100
    baseline_error = (1 / labelled.length - labelled.archived_ihc).abs().sum()
    assert (labelled.ihc - labelled.archived_ihc).abs().sum() <= 0.6 * baseline_error


def test_surrogate_is_unaffected_by_slicing(spark, slicing_spark, awkward_dir):
    results = (
        scorer_imitation.surrogate_scorer(session, awkward_dir, date(2025, 3, 20))
        for session in (spark, slicing_spark)
    )
    assert_same_rows(*results)


def test_surrogate_requires_training_and_defaults_to_equal_shares(spark, warehouse):
    with pytest.raises(ValueError, match="train one first"):
        scorer_imitation.load_surrogate(warehouse)
    journeys = Journeys.build(*shop(spark)[:2])
    scorer_imitation.train_surrogate(
        warehouse, journeys, accepted_scores(make_dataframe(spark, RESPONSES, []))
    )
    assert {
        row.ihc
        for row in scorer_imitation.load_surrogate(warehouse)(journeys).collect()
    } == {1 / 3, 1 / 4, 1}


def test_surrogate_has_no_label_leakage(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    query = "SELECT conv_id, session_id, place FROM journeys WHERE conv_date >= '2025-03-20'"
    holdout = select(awkward_dir, query).fetchall()
    # Add a synthetic latest response that assigns all credit to the first session of each held-out journey.
    scores = [
        {"conversion_id": conv_id, "session_id": session_id, "ihc": int(position == 1)}
        for conv_id, session_id, position in holdout
    ]
    tables[RESPONSES].append(
        (10**6, START, json.dumps({"statusCode": 200, "value": scores}))
    )
    data_dirs = awkward_dir, write_input_tables(tmp_path, tables)
    assert_same_rows(
        *(
            scorer_imitation.surrogate_scorer(spark, data_dir, date(2025, 3, 20))
            for data_dir in data_dirs
        )
    )


def test_phase_model_recovers_true_strengths_and_scores_unseen_channels(
    spark, warehouse, awkward_dir
):
    with pytest.raises(ValueError, match="train one first"):
        phase_model.load_phase_model(warehouse)
    rng = np.random.default_rng(2)
    true_strengths = {"weak": 1, "fair": 2, "strong": 4}
    weights = (0.5, 0.2, 0.3)
    records, scores = [], []
    for conv_id in range(1000):
        channels = rng.choice(list(true_strengths), 4)
        for position, channel in enumerate(channels):
            phases = (
                float(position == 0),
                true_strengths[channel] / sum(map(true_strengths.get, channels)),
                0.25,
            )
            records.append(
                (
                    str(position),
                    channel,
                    0,
                    0,
                    0,
                    str(conv_id),
                    0,
                    f"2025-01-0{position + 1} 10:00:00",
                )
            )
            scores.append(
                (str(conv_id), str(position), *phases, np.dot(phases, weights))
            )
    journeys = Journeys.from_records(make_dataframe(spark, JOURNEY_RECORDS, records))
    archived = make_dataframe(spark, SCORES, scores).withColumn("batch_id", F.lit(1))
    phase_model.train_phase_model(
        warehouse, scorer_imitation.labelled_journeys(journeys, archived)
    )
    model = {
        (row.phase, row.level): row
        for row in warehouse[phase_model.PHASE_MODEL].read().collect()
    }
    for channel, strength in true_strengths.items():
        assert model["holder", channel].strength / model[
            "holder", "weak"
        ].strength == pytest.approx(strength, rel=0.1)
        assert model["closer", channel].strength == pytest.approx(1, rel=0.1)
    assert [model[phase, "weak"].phase_weight for phase in PHASES] == pytest.approx(
        weights, abs=0.01
    )

    scored = phase_model.load_phase_model(warehouse)(
        Journeys.build(*read_sources(spark, awkward_dir)[:2])
    ).toPandas()
    shares = scored.set_index(["conversion_id", "session_id"])
    assert (shares >= 0).all(axis=None) and np.allclose(
        shares.groupby("conversion_id").sum(), 1
    )


def test_trained_phase_model_beats_the_rule_on_held_out_journeys(spark, example_dir):
    model = phase_model.attribution_model_training(spark, example_dir).first()
    assert model.model_error < 0.6 * model.rule_error


def test_propensity_ranks_future_buyers_higher_without_leakage(spark, example_dir):
    predicted = propensity.conversion_propensity(spark, example_dir)
    labels_query = f"""
        SELECT user_id, count(*) AS sessions,
            user_id IN (SELECT user_id FROM purchases WHERE ordered_at::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 13)
                AS bought
        FROM visits WHERE day < '{CUTOFF}' GROUP BY user_id"""
    users = (
        select(example_dir, labels_query)
        .df()
        .merge(predicted.toPandas(), how="outer", validate="1:1")
    )
    assert users.notna().all(axis=None) and users.probability.between(0, 1).all()
    num_buyers = users.bought.sum()
    auc = (
        (
            users.probability.rank()[users.bought].sum()
            - num_buyers * (num_buyers + 1) / 2
        )
        / num_buyers
        / (len(users) - num_buyers)
    )
    assert auc >= 0.8 and num_buyers / 2 <= users.probability.sum() <= num_buyers * 2

    sessions, conversions, _ = read_sources(spark, example_dir)
    history = sessions.where(f"event_date < '{CUTOFF}'").repartition(
        3
    ), conversions.where(f"conv_date < '{CUTOFF}'")
    assert to_sorted_tuples(
        propensity.predict_order_propensity(*history, CUTOFF)
    ) == to_sorted_tuples(predicted)


def test_imputed_costs_beat_channel_means_without_leakage(spark, example_dir):
    estimates = spend.missing_cost_imputation(spark, example_dir)
    billed = select(
        example_dir, "FROM visits JOIN session_costs USING (session_id)"
    ).df()
    is_train = billed.cost.notna() & (billed.event_date < CUTOFF.isoformat())
    estimates_pdf = estimates.toPandas()
    assert (
        sorted(estimates_pdf.session_id) == sorted(billed.session_id[~is_train])
        and (estimates_pdf.estimated_cost >= 0).all()
    )
    holdout = estimates_pdf.dropna()
    channel_means = holdout.channel_name.map(
        billed[is_train].groupby("channel_name").cost.mean()
    ).fillna(0)
    assert (holdout.estimated_cost - holdout.cost).abs().mean() <= 0.9 * (
        channel_means - holdout.cost
    ).abs().mean()
    assert holdout.estimated_cost.sum() == pytest.approx(holdout.cost.sum(), rel=0.15)

    sessions, _, costs = read_sources(spark, example_dir)
    mask_expr = f"if(event_date < '{CUTOFF}', cost, 999) AS cost"
    masked_costs = costs.join(sessions, "session_id").selectExpr(
        "session_id", mask_expr
    )
    assert to_sorted_tuples(
        spend.impute_costs(sessions, masked_costs, CUTOFF).drop("cost")
    ) == to_sorted_tuples(estimates.drop("cost"))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, example_dir):
    forecast = to_sorted_tuples(spend.channel_spend_forecast(spark, example_dir))
    costs = select(
        example_dir,
        "SELECT (channel_name, day), sum(cost) FROM billed WHERE day IS NOT NULL GROUP BY ALL",
    )
    actual = defaultdict(float, costs.fetchall())
    paid_channels = {
        channel for (channel, day), cost in actual.items() if day < CUTOFF and cost > 0
    }
    assert {row[:2] for row in forecast} == {
        (name, str(CUTOFF + timedelta(n))) for name in paid_channels for n in range(14)
    }
    error = naive_error = 0.0
    for channel, date_str, cost in forecast:
        day = date.fromisoformat(date_str)
        error += abs(cost - actual[channel, day])
        naive_error += abs(
            actual[channel, CUTOFF + timedelta((day - CUTOFF).days % 7 - 7)]
            - actual[channel, day]
        )
    assert error <= 0.95 * naive_error

    sessions, _, costs = read_sources(spark, example_dir)
    history = daily_spend(sessions.where(f"event_date < '{CUTOFF}'"), costs)
    assert to_sorted_tuples(spend.forecast_spend(history, CUTOFF)) == forecast


@pytest.mark.parametrize(
    "cutoff", [date(1980, 1, 1), date(2025, 3, 25), date(2030, 1, 1)]
)
@pytest.mark.parametrize(
    "query",
    [
        spend.missing_cost_imputation,
        spend.channel_spend_forecast,
        propensity.conversion_propensity,
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir, query, cutoff):
    assert all(
        0 <= row[-1] < math.inf for row in query(spark, awkward_dir, cutoff).collect()
    )


def test_media_mix_finds_the_channel_that_drives_sales(spark):
    rng = np.random.default_rng(5)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(200)]
    costs = {"effective": rng.gamma(1, 100, 200), "useless": rng.gamma(1, 100, 200)}
    adstock = pd.Series(costs["effective"]).ewm(alpha=0.5, adjust=False).mean()
    incremental_sales = 2000 * adstock / (adstock + costs["effective"].mean())
    sales = incremental_sales + 1000 + rng.normal(0, 20, 200)
    orders = [
        (str(day), "user", str(day), "12:00:00", revenue)
        for day, revenue in zip(days, sales, strict=True)
    ]
    spend_rows = [
        (name, days_since_epoch(day), cost)
        for name in costs
        for day, cost in zip(days, costs[name], strict=True)
    ]
    spend_df = spark.createDataFrame(
        pa.table(list(zip(*spend_rows, strict=True)), ["channel_name", "day", "cost"])
    )
    effective, ineffective = sorted(
        media_mix.fit_media_mix(
            spend_df, make_dataframe(spark, CONVERSIONS, orders)
        ).collect()
    )
    assert effective.incremental_revenue == pytest.approx(
        incremental_sales.sum(), rel=0.2
    )
    assert 0 <= ineffective.incremental_revenue < 0.05 * incremental_sales.sum()
    assert (
        effective.carry_over == 0.5
        and effective.holdout_error < 0.25 * effective.baseline_error
    )


@pytest.mark.parametrize("data", ["awkward_dir", "example_dir"])
def test_media_mix_counts_all_spend_and_stays_within_booked_revenue(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    fit = media_mix.media_mix_model(spark, data_dir).toPandas()
    (booked_revenue,) = select(
        data_dir, "SELECT sum(revenue) FROM purchases"
    ).fetchone()
    costs = select(
        data_dir,
        "SELECT channel_name, sum(cost) FROM billed WHERE day IS NOT NULL GROUP BY ALL",
    ).fetchall()
    assert (
        fit.incremental_revenue.min() >= 0
        and 0 < fit.incremental_revenue.sum() < booked_revenue
    )
    assert_same_rows(zip(fit.channel_name, fit.cost, strict=True), costs)


def test_fit_raises_when_not_converged(spark):
    initial_df = spark.sql(
        "SELECT 'x' AS name, 50D AS value, 1D AS penalty, 0D AS loss, 0D AS slope, 0D AS bend"
    )
    with pytest.raises(ConvergenceError):
        minimise(initial_df, lambda values: initial_df, tolerance=1e-9, max_passes=2)
    with pytest.raises(ConvergenceError):
        channel_mixes.segment_journeys(
            channel_mixes.compute_journey_mixes(*shop(spark)[:2]),
            segments=1,
            max_iterations=0,
        )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 12)) + 0.01 * rng.normal(
        size=(40, 12)
    )
    gram = features.T @ features
    rhs = features.T @ rng.normal(size=40)
    weights = nonnegative_least_squares(gram, rhs)
    neg_gradient = rhs - gram @ weights
    assert (
        weights.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.allclose(neg_gradient[weights > 0], 0)
    )
