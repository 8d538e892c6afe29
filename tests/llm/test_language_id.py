"""Tests that language identification marginalizes over all segmentations and is accurate on unseen texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    SYLLABLES,
    query_example_data,
    get_executed_plan,
    generate_prose,
    table,
)
from tests.support import get_example_data_dir
from touchline.llm.language_id import fit_language_model
from touchline.llm.piece_lattice import (
    LOG_ZERO,
    PieceTrie,
    split_into_words,
    read_pieces,
)
from touchline.llm.queries import LANGUAGE_VOCABULARY, document_languages
from touchline.llm.tokenizing import vocabulary_path

DOCS_SCHEMA = "lang string, text string"
PIECES = (b" ", b" a", b" aba", b"a", b"ab", b"b", b"bab", b"bb")
WORDS = ["a", "abab", "babb", "bbbbb", "ababababab"]


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES, 1)
        if text.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, piece in prefixes
            for tail in enumerate_segmentations(text[len(piece) :])
        ]
        if text
        else [[]]
    )


@pytest.fixture(scope="module")
def logs() -> np.ndarray:
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    return np.vstack([[LOG_ZERO] * 2, np.log(probs)]).astype(np.float32)


@pytest.fixture(scope="module")
def pieces() -> tuple[bytes, ...]:
    return read_pieces(vocabulary_path(LANGUAGE_VOCABULARY))


def test_forward_algorithm_sums_over_all_segmentations(logs):
    actual = PieceTrie(PIECES).log_likelihoods(
        split_into_words(pa.array(WORDS)), np.arange(len(WORDS)), logs
    )
    expected = [
        sum(
            np.exp(logs[path].sum(axis=0))
            for path in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    np.testing.assert_allclose(np.exp(actual), expected, rtol=1e-4)


def test_expected_counts_weight_segmentations_by_posterior(logs):
    expected = Counter()
    weights = np.arange(1, len(WORDS) + 1)
    for word, weight in zip(WORDS, weights, strict=True):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = np.array([np.exp(logs[path, 0].sum()) for path in paths])
        for path, posterior in zip(paths, path_probs / path_probs.sum(), strict=True):
            for piece_id in path:
                expected[piece_id] += weight * posterior
    actual = PieceTrie(PIECES).expected_counts(
        split_into_words(pa.array(WORDS)), weights, logs[:, 0]
    )
    np.testing.assert_allclose(
        actual, [expected[piece_id] for piece_id in range(len(logs))], rtol=1e-4
    )


def test_classifies_unseen_and_edge_case_texts(spark, pieces):
    train_rows = [
        (lang, generate_prose(seed, 40, lang))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    train_rows += [(None, "unlabelled"), ("xx", None), ("yy", "123"), train_rows[0]]
    model = fit_language_model(
        table(spark, DOCS_SCHEMA, train_rows), pieces, examples_per_language=15
    )
    assert model.languages == tuple(SYLLABLES)

    test_rows = [
        (lang, generate_prose(seed, 4, lang).upper())
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    test_rows += [("und", text) for text in (None, "", "12 + 3 → 😀", None)]
    test_rows += [
        ("ka", "karito" * 2000),
        (
            "zh",
            generate_prose(0, 50_000, "ve") + " " + generate_prose(0, 400_000, "zh"),
        ),
    ]
    docs = table(spark, DOCS_SCHEMA, test_rows).selectExpr("*", "'old' AS score")
    predictions = model.identify(docs).drop("text").collect()
    assert len(predictions) == len(test_rows) and all(
        row.lang_pred == row.lang for row in predictions
    )
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_handles_ties_and_empty_training_data(spark, pieces):
    tied_model = fit_language_model(
        table(spark, DOCS_SCHEMA, [("b", "same words"), ("a", "same words")]),
        pieces,
        steps=1,
    )
    assert tied_model.predictions(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]
    empty_model = fit_language_model(table(spark, DOCS_SCHEMA, []), pieces)
    assert empty_model.predictions(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(query_example_data("SELECT doc_id, lang FROM documents", "sf0.01"))
    predictions = document_languages(spark, get_example_data_dir("sf0.01"))
    assert "Exchange" not in get_executed_plan(predictions)
    rows = predictions.collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and 0.2 < len(is_correct) / len(rows) < 0.3
        and np.mean(is_correct) > 0.97
    )
