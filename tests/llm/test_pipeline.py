"""Tests that each corpus pipeline stage drops exactly the expected documents from the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.samples import SYLLABLES, mutate_words, generate_prose, table
from tests.support import assert_same_rows
from touchline.llm.tables import SCHEMAS, read_table
from touchline.sources.folders import materialize

# The benchmark item, low-quality documents and duplicates are synthetic.
BENCHMARK_ITEM = generate_prose("item", 30)
CLEAN_DOCS = {
    doc_id: (generate_prose(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 20)
}
CLEAN_DOCS[60] = (generate_prose("no language stated", 30_000), None)
LOW_QUALITY_DOCS = {
    doc_id: (generate_prose(doc_id, 150).upper().replace(" ", "!! "), "ka")
    for doc_id in range(100, 130)
}
NON_ALPHABETIC_DOCS = {
    200: ("12 34 56 78 90", "ka"),
    201: (None, None),
    202: ("", "ve"),
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: (mutate_words(CLEAN_DOCS[1][0], 1, 0), "ve")}
CONTAMINATED_DOCS = {
    400: (
        f"{generate_prose('before', 70)} {BENCHMARK_ITEM} {generate_prose('after', 70)}",
        "ka",
    )
}
DOCUMENTS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | NON_ALPHABETIC_DOCS
    | DUPLICATE_DOCS
    | CONTAMINATED_DOCS
)


def write_corpus(spark, folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    documents = [(doc_id, *DOCUMENTS[doc_id], None, None) for doc_id in [*DOCUMENTS, 2]]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), None)
        for doc_id in DOCUMENTS
        if doc_id % 2 == 0
    ]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        folder,
        documents=documents,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS label", "3 AS component_id"
    )
    columns = docs_df.columns
    expected_ids = set(DOCUMENTS)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES,
        (LOW_QUALITY_DOCS, NON_ALPHABETIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
        strict=True,
    ):
        assert docs_df.columns == columns
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped.keys(),
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids
    assert docs_df.where("piece = 0").count() == len(CLEAN_DOCS)


def test_language_filter_drops_only_mixed_and_unknown_languages(spark):
    # The mixed-language texts and gibberish are synthetic.
    clean_rows = [
        (lang, generate_prose(seed, 150, lang))
        for lang in ("ka", "ve")
        for seed in range(20)
    ]
    clean_rows += [
        (None, generate_prose(f"new {size}", size, lang))
        for lang in ("ka", "ve")
        for size in (1, 2, 5, 40, 5000)
    ]
    clean_rows += [
        (None, f"{generate_prose('host', 150)} {generate_prose('quote', 20, 've')}")
    ]
    rejected_texts = [
        f"{generate_prose('first', size)} {generate_prose('second', size, 've')}"
        for size in (30, 2000)
    ]
    rejected_texts += [
        generate_prose("unlearned", 80, "zh"),
        "the weather was fine and we walked home " * 9,
        "xqzv wjkf bbqp " * 20,
    ]
    docs_df = table(
        spark,
        "lang string, text string",
        clean_rows + [(None, text) for text in rejected_texts],
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), clean_rows
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
