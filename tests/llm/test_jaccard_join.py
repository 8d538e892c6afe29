"""Tests that the signature-tree join finds the same connected components as brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import mutate_words, query_example_data, generate_prose, table
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm.components import connected_components
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.queries import near_duplicate_components
from touchline.llm.signature_tree import SignatureTree, merge_similar
from touchline.llm.statements import NEAR_DUPLICATE_COMPONENTS
from touchline.llm.words import mix64

DOCS_SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_components(sets: dict, threshold_pct: int) -> dict:
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((roots[left], roots[right]))
            if low != high:
                roots = {
                    key: low if root == high else root for key, root in roots.items()
                }
    return roots


def brute_force_near_duplicates(
    rows: list[tuple], size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_components(sets, threshold_pct).items()
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build variants above and below the threshold, a long chain, a large cluster, shared passages and edge cases."""
    chain_words = generate_prose("strip", 500).split()
    passage = generate_prose("passage", 70)
    texts = [
        mutate_words(generate_prose(seed, 90), 1 + variant % 3, (seed, variant))
        for seed in range(12)
        for variant in range(6)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        mutate_words(generate_prose("popular", 120), variant % 4, variant)
        for variant in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(('tail', length), length)}"
        for length in range(1, 40)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0bWORDS",
        "words two",
        "É",
        "é",
        "a b c d e",
        "a b c d e " * 9,
    ]
    texts += [
        generate_prose("long", 30_000),
        mutate_words(generate_prose("long", 30_000), 300, 0),
        generate_prose("long", 20_000),
    ]
    ids = random.Random(1).sample(range(-500, 2**62, 2**50), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_merge_similar_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    bases = [rng.choice(3000, size, replace=False) for size in rng.integers(1, 200, 25)]
    subsets = [
        base[rng.random(len(base)) < rng.uniform(0.8, 1.1)]
        for base in bases
        for _ in range(8)
    ]
    sets = [
        np.sort(mix64(subset.astype(np.uint64))) for subset in subsets if len(subset)
    ]
    expected = brute_force_components(dict(enumerate(map(set, sets))), percent)
    labels = merge_similar(sets, np.arange(len(sets)), percent).tolist()
    assert [labels.index(label) for label in labels] == list(expected.values())


def test_tree_prunes_node_pairs():
    groups = [
        np.sort(mix64(np.arange(100, dtype=np.uint64) + 1000 * group))
        for group in range(32)
    ]
    tree = SignatureTree([tokens for tokens in groups for _ in range(16)])
    assert len(list(tree.candidates(80, lambda left, right: False))) == 32


def test_components_match_brute_force(spark):
    rows = make_edge_case_corpus()
    assert_same_rows(
        JaccardJoin().components(table(spark, DOCS_SCHEMA, rows)),
        brute_force_near_duplicates(rows),
    )


def test_chunked_blocks_and_shuffle_joins_preserve_components(frugal_spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(30), rng.randint(6, 9)))))
        for doc_id in range(250)
    ]
    join = JaccardJoin(shingle_words=1, percent=55, chunk_shingles=300)
    expected = brute_force_near_duplicates(rows, 1, 55)
    assert 50 < len({root for _, _, root in expected}) < 230
    assert_same_rows(join.components(table(frugal_spark, DOCS_SCHEMA, rows)), expected)


def test_links_large_documents_at_exact_threshold(spark):
    """Use enough shingles that truncated hashes collide within a single document."""
    rows = [
        (doc_id, " ".join(map(str, range(count + 4))))
        for doc_id, count in ((1, 500_000), (2, 400_000))
    ]
    assert_same_rows(
        JaccardJoin().links(table(spark, DOCS_SCHEMA, rows)), [(1, 2, 0.8)]
    )


def test_links_all_similar_distinct_sets_and_each_duplicate_once(spark):
    rows = sorted(make_edge_case_corpus())
    sets = {doc_id: frozenset(shingle_set(text, 5)) for doc_id, text in rows}
    canonical_ids = {}
    duplicates = [
        (canonical_ids.setdefault(sets[doc_id], doc_id), doc_id, 1.0)
        for doc_id in sets
        if sets[doc_id]
    ]
    pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if a & b
    ]
    expected = [
        link for link in duplicates + pairs if link[0] != link[1] and link[2] >= 0.8
    ]
    assert_same_rows(
        JaccardJoin(chunk_shingles=1000).links(table(spark, DOCS_SCHEMA, rows)),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    words = generate_prose("edge", 14).split()
    rows = [
        (1, " ".join(words), "first"),
        (1, " ".join(words), "first"),
        (2, " ".join(words[:12]), "exactly at the threshold"),
        (3, " ".join(words[3:]), "just below it"),
        (4, None, None),
        (5, "", "empty"),
        (None, " ".join(words), "no id"),
    ]
    docs = table(spark, "key long, body string, label string", rows)
    docs = docs.selectExpr("*", "7 AS doc_id", "map(1, 2) AS row")
    deduplicated = JaccardJoin().deduplicate(docs, "key", "body")
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, [(*row, 7, [(1, 2)]) for row in rows[1:] if row[0] != 2]
    )


def test_empty_input_produces_no_components(spark):
    assert JaccardJoin().components(table(spark, DOCS_SCHEMA, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (None, 1),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in (200, *range(101, 130))),
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        near_duplicate_components(spark, get_example_data_dir("sf0.001")),
        query_example_data(NEAR_DUPLICATE_COMPONENTS),
    )
