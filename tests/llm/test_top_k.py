"""Tests that ball-tree top-k search exactly matches brute-force search."""

import numpy as np
import pytest

from tests.llm.samples import query_example_data, table
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm.ball_tree import NO_SCORE, BallTree, TopKMatches
from touchline.llm.queries import nearest_embeddings
from touchline.llm.statements import NEAREST_EMBEDDINGS
from touchline.llm.top_k import quantize, top_k_by_inner_product

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors: dict, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


def search(vectors: np.ndarray, num_queries: int) -> TopKMatches:
    matches = TopKMatches(
        np.arange(num_queries), vectors[:num_queries], 5, np.full(num_queries, NO_SCORE)
    )
    for shard in np.array_split(np.random.default_rng(0).permutation(len(vectors)), 2):
        BallTree(shard, vectors[shard], leaf_size=8).search(matches)
    return matches


@pytest.mark.parametrize(("offset", "spread"), [(0, 2), (0, 300), (2**29, 3)])
def test_tree_is_exact_with_ties_and_large_components(monkeypatch, offset, spread):
    monkeypatch.setattr("touchline.llm.ball_tree._PARTY", 7)
    vectors = offset + np.random.default_rng(spread).integers(-spread, spread, (500, 4))
    matches = search(vectors, 20)
    actual = [
        (query, rank + 1, matches.ids[query, rank], matches.scores[query, rank])
        for query, rank in np.ndindex(20, 5)
    ]
    assert actual == brute_force_top_k(range(20), dict(enumerate(vectors.tolist())), 5)


def test_tree_prunes_most_comparisons_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.integers(-200, 200, (40, 16)), (100, 1)) + rng.integers(
        -3, 3, (4000, 16)
    )
    assert search(vectors, 40).comparisons < 0.3 * 40 * 4000


@pytest.mark.parametrize("session", ["spark", "frugal_spark"])
def test_sharded_search_with_batched_queries_matches_brute_force(request, session):
    valid_vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 3, (300, 3)).tolist(), -100)
    )
    valid_vectors |= {300: [], 400: [5], 500: [1, 1, 1, 9]}
    edge_cases = [
        (None, [9, 9, 9]),
        (600, None),
        (700, [9, None, 9]),
        (800, [2**40, 0, 0]),
        (0, valid_vectors[0]),
        (0, None),
    ]
    df = table(
        request.getfixturevalue(session),
        VECTORS_SCHEMA,
        [*valid_vectors.items(), *edge_cases],
    )
    df = df.selectExpr("*", "1 AS id", "2 AS score")
    matches_df = top_k_by_inner_product(
        df.where("vec_id IN (0, 300, 500, 600, 700)"), df, k=4, shard_rows=50
    )
    assert_same_rows(matches_df, brute_force_top_k([0, 300, 500], valid_vectors, 4))


def test_handles_fewer_than_k_candidates(spark):
    df = table(spark, VECTORS_SCHEMA, [(1, [1]), (2, [-2])])
    assert_same_rows(top_k_by_inner_product(df, df), [(1, 1, 2, -2), (2, 1, 1, -2)])
    assert top_k_by_inner_product(df, df.limit(0)).collect() == []
    assert top_k_by_inner_product(df.limit(0), df).collect() == []


def test_quantize_rounds_down_and_nulls_invalid_components(spark):
    df = table(
        spark,
        "x array<float>",
        [([0.999, -0.001, float("nan"), float("-inf"), None, 1e30],)],
    )
    assert df.select(quantize("x")).first()[0] == [255, -1, None, None, None, None]


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        nearest_embeddings(spark, get_example_data_dir("sf0.001")),
        query_example_data(NEAREST_EMBEDDINGS),
    )
