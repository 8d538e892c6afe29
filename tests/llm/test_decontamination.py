"""Tests that block-max WAND matches exhaustive BM25 and that only documents containing a benchmark item are flagged."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import mutate_words, query_example_data, generate_prose, table
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm.bm25 import Bm25Index
from touchline.llm.decontamination import Decontaminator, split_items
from touchline.llm.queries import benchmark_leaks
from touchline.llm.words import mix64

DOCS = "doc_id long, text string"
ITEMS = "item_id long, question string, answer string"

# Synthetic benchmark items.
QUESTION = generate_prose("question", 40)
ANSWER = generate_prose("answer", 10)
SHORT_ITEM = ("Which river flows through Varnholt?", "The Elsk")


def brute_force_scores(items: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = sum(map(len, items)) / len(items)
    scores = []
    for item in items:
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(item).items()
        }
        scores.append(
            sum(weights[term] for term in query & weights.keys())
            / sum(weights.values())
        )
    return scores


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.3), (4, 0.05), (4, 0.6), (64, 0.3)]
)
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    items = [
        mix64(rng.zipf(1.3, size).astype(np.uint64) % 300)
        for size in rng.integers(1, 30, 200)
    ]
    index = Bm25Index(items, block_size=block_size)
    num_hits = 0
    for _ in range(25):
        query = np.unique(mix64(rng.zipf(1.3, 40).astype(np.uint64) % 400))
        scores = brute_force_scores(
            [item.tolist() for item in items], set(query.tolist())
        )
        hits = dict(index.search(index.look_up(query)[1].tolist(), threshold))
        assert hits == pytest.approx(
            {item: score for item, score in enumerate(scores) if score >= threshold}
        )
        num_hits += len(hits)
    assert num_hits


@pytest.mark.parametrize("session", ["spark", "frugal_spark"])
def test_detects_leaks_and_keeps_clean_documents(request, session):
    spark = request.getfixturevalue(session)
    item_text = f"{QUESTION} {ANSWER}"
    contaminated = [
        (
            offset,
            f"{generate_prose(offset, offset)} {item_text} {generate_prose(-offset, 30)}",
        )
        for offset in range(110)
    ]
    contaminated += [
        (200, item_text.upper().replace(" ", ",\u00a0")),
        (201, f"Q: {QUESTION}\nThe answer is left to the reader."),
        (202, f"{generate_prose('long', 400_000)} {item_text}"),
        (203, "Quiz: which river flows through “Varnholt”? Answer: the Elsk."),
        (
            None,
            f"{' '.join(QUESTION.split()[:20])} changed {' '.join(QUESTION.split()[21:])} {ANSWER}",
        ),
        # These edits leave a 13-gram intact: the last 12 words of the question and the first word of the answer.
        (306, mutate_words(item_text, 20, 0)),
        contaminated[0],
    ]
    clean = [
        (300, None),
        (301, ""),
        (302, generate_prose("other", 500)),
        (303, " ".join(sorted(item_text.split()))),
        (None, "x"),
    ]
    clean += [
        (304, " ".join(QUESTION.split()[:12])),
        (305, SHORT_ITEM[0]),
        (307, mutate_words(item_text, 20, 1)),
    ]
    docs = table(spark, DOCS, contaminated + clean).selectExpr(
        "*", "1 AS item_id", "2 AS score"
    )
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, *SHORT_ITEM),
        (None, *SHORT_ITEM),
        (3, None, None),
        (4, "x", ""),
    ]
    items = table(spark, ITEMS, items)

    expected = [(doc_id, 1, 1.0, 1.0) for doc_id in (0, *range(110), 200, 202)]
    expected += [
        (201, 1, 1.0, 0.0),
        (203, 2, 1.0, 1.0),
        (203, None, 1.0, 1.0),
        (None, 1, 39 / 40, 1.0),
    ]
    expected += [(306, 1, 12 / 40, 0.0)]
    assert_same_rows(Decontaminator().leaks(docs, items).drop("score"), expected)
    assert_same_rows(
        Decontaminator().decontaminate(docs, items), [(*row, 1, 2) for row in clean]
    )


def test_scores_and_passages_are_independent_of_index_count(spark, frugal_spark):
    prefix = generate_prose("opening", 6)
    items = [
        (i, f"{prefix} {generate_prose(i, 5 + 9 * i)}", generate_prose(-i - 1, 6))
        for i in range(12)
    ]
    docs = [(i, " ".join(question.split()[:15])) for i, question, _ in items[1:]]
    docs += [(0, f"{items[0][1]} {generate_prose('between', 185)} {items[0][2]}")]

    def extract_trigrams(*texts: str) -> list[tuple[str, ...]]:
        words = " ".join(texts).split()
        return list(zip(words, words[1:], words[2:], strict=False))

    item_trigrams = [extract_trigrams(*parts) for _, *parts in items]
    expected = [
        (i, i, brute_force_scores(item_trigrams, set(extract_trigrams(text)))[i])
        for i, text in docs
    ]
    for session in (spark, frugal_spark):
        leaks = Decontaminator().leaks(
            table(session, DOCS, docs), table(session, ITEMS, [*items, (20, "x", None)])
        )
        assert_same_rows(leaks.select("doc_id", "item_id", "score"), expected)


def find_leaked_quotes(
    spark, items: list[str], quotes: list[str]
) -> set[tuple[int, int]]:
    """Embed each quote in its own document and return a (quote index, item index) pair for each detected leak."""
    texts = (
        f"{generate_prose(i, i % 90)} {quote} {generate_prose('after', 30)}"
        for i, quote in enumerate(quotes)
    )
    benchmark = split_items(table(spark, "item_id long, text string", enumerate(items)))
    leaks = Decontaminator().leaks(table(spark, DOCS, enumerate(texts)), benchmark)
    return {(row.doc_id, row.item_id) for row in leaks.collect()}


@pytest.mark.parametrize(
    ("length", "quoted", "is_leak"),
    [(59, 34, True), (59, 22, True), (400, 149, True), (400, 13, True), (20, 10, True)]
    + [(59, 12, False), (20, 9, False)],
)
def test_quote_detection_is_independent_of_position_in_item(
    spark, length, quoted, is_leak
):
    item = generate_prose("item", length)
    quotes = [
        " ".join(item.split()[start : start + quoted])
        for start in range(length - quoted + 1)
    ]
    assert find_leaked_quotes(spark, [item], quotes) == {
        (i, 0) for i in range(len(quotes)) if is_leak
    }


@pytest.mark.parametrize("length", [14, 15, 16, 20])
def test_detects_leak_after_any_single_word_substitution(spark, length):
    words = generate_prose("item", length).split()
    variants = [
        " ".join([*words[:position], "changed", *words[position + 1 :]])
        for position in range(length)
    ]
    assert find_leaked_quotes(spark, [" ".join(words)], variants) == {
        (i, 0) for i in range(length)
    }


def test_retrieves_spans_of_common_or_repeated_terms(spark):
    prefix = generate_prose("opening", 13)
    repeated_words = "la " * 13
    items = [f"{prefix} {generate_prose(f'item {i}', 100)}" for i in range(40)] + [
        repeated_words + generate_prose("song", 100)
    ]
    assert find_leaked_quotes(spark, items, [prefix, repeated_words]) == {
        (0, i) for i in range(40)
    } | {(1, 40)}


def test_handles_null_answers_and_empty_tables(spark):
    docs = table(spark, DOCS, [(1, QUESTION)])
    items = table(spark, ITEMS, [(5, QUESTION, None)])
    assert_same_rows(Decontaminator().leaks(docs, items), [(1, 5, 1.0, 1.0, None)])
    assert Decontaminator().leaks(docs.limit(0), items).collect() == []
    assert Decontaminator().decontaminate(docs, items.limit(0)).count() == 1


def test_handles_invalid_utf8(spark):
    # The invalid UTF-8 byte is injected deliberately.
    docs = table(spark, "doc_id long, text binary", [(1, b"\xff " + QUESTION.encode())])
    assert (
        Decontaminator().leaks(docs, table(spark, ITEMS, [(5, QUESTION, None)])).count()
        == 1
    )


def test_splits_item_text_into_question_and_answer(spark):
    items = split_items(
        table(spark, "text string", [("a b\nc d e",), ("one",), (None,)])
    )
    assert_same_rows(items.drop("text"), [("a b c d", "e"), ("one", ""), (None, None)])


def test_query_reports_exactly_the_contaminated_documents(spark):
    normalized_exprs = ", ".join(
        rf"regexp_replace(lower({alias}.text), '[^\pL\pN]+', '', 'g')" for alias in "db"
    )
    expected = query_example_data(
        f"SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains({normalized_exprs})"
    )
    assert expected
    assert_same_rows(
        benchmark_leaks(spark, get_example_data_dir("sf0.001")).select(
            "doc_id", "item_id"
        ),
        expected,
    )
