"""Tests that the quality classifier minimizes hinge loss and generalizes to unseen texts."""

from functools import partial

import numpy as np
import pytest

from tests.llm.samples import query_example_data, generate_prose, table
from tests.support import get_example_data_dir
from touchline.llm.quality import (
    NUM_FEATURES,
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
)
from touchline.llm.queries import document_quality

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def sample_text(doc_id: int) -> str:
    """Return prose for odd IDs and synthetic low-quality text for even IDs."""
    words = generate_prose(doc_id, 30 + doc_id % 50).split()
    if doc_id % 2:
        return " ".join(words)
    return (
        " ".join(f"{word.upper()}!!" for word in words)
        if doc_id % 4
        else " ".join(words[:1] * 40)
    )


def make_noisy_dataset() -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.random((80, 6)) < 0.5
    labels = np.sign(features @ rng.normal(size=6) + rng.normal(size=80))
    return list(map(np.flatnonzero, features)), labels, rng.normal(size=6)


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1])], np.array([1, 1, -1])
    )
    np.testing.assert_allclose(
        np.exp(ratios[:3]),
        np.array([3, 1, 1]) * (NUM_FEATURES + 1) / (NUM_FEATURES + 3),
    )


def test_fitted_weights_minimize_hinge_loss():
    examples, labels, scales = make_noisy_dataset()

    def compute_loss(weights: np.ndarray) -> float:
        margins = np.array(
            [weights[indices] @ scales[indices] + weights[-1] for indices in examples]
        )
        return weights @ weights / 2 + 0.5 * np.maximum(1 - labels * margins, 0).sum()

    fitted_weights = np.append(
        *fit_linear_svm(
            examples, labels, scales, cost=0.5, tolerance=1e-8, max_epochs=100_000
        )
    )
    perturbations = np.random.default_rng(1).normal(size=(300, 7)) * 1e-3
    assert all(
        compute_loss(fitted_weights) < compute_loss(fitted_weights + delta)
        for delta in perturbations
    )


def test_warns_when_fit_does_not_converge():
    with pytest.warns(RuntimeWarning):
        fit_linear_svm(*make_noisy_dataset(), cost=10, max_epochs=2)


def test_classifies_unseen_and_edge_case_rows(spark):
    rows = [(doc_id, sample_text(doc_id)) for doc_id in range(300)]
    edge_cases = [
        (301, None),
        (303, ""),
        (None, "no id"),
        rows[0],
        (305, generate_prose("long", 300_000)),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 0),
        (3, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = table(spark, DOCS, rows + edge_cases).selectExpr(
        "*", "'old' AS score", "0 AS sign"
    )
    fit = partial(
        fit_quality_model,
        labels=table(spark, LABELS, labels),
        max_examples=150,
        max_indicators=12_000,
    )
    model = fit(docs_df)
    predictions = model.classify(docs_df).drop("text").collect()
    assert len(predictions) == len(rows + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in predictions
        if row.doc_id in range(200, 300)
    )
    assert len({row.score for row in predictions if row.doc_id in (301, 303)}) == 1
    np.testing.assert_array_equal(fit(docs_df.repartition(3)).weights, model.weights)


def test_empty_training_set_accepts_all_documents(spark):
    docs_df = table(spark, DOCS, [(1, "text")])
    model = fit_quality_model(docs_df, table(spark, LABELS, []))
    assert [tuple(row) for row in model.classify(docs_df).collect()] == [
        (1, "text", 0.5, 1)
    ]
    assert model.classify(docs_df.limit(0)).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = dict(
        query_example_data("SELECT doc_id, quality FROM labels", "sf0.01")
    )
    rows = (
        document_quality(spark, get_example_data_dir("sf0.01"))
        .where("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
