"""Tests that the block-wise separator scan finds the same documents as a sequential scan of each token file."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import generate_prose, table
from tests.support import assert_same_rows
from touchline.llm.queries import TRAINING_TOKENIZER
from touchline.llm.token_files import count_tokens, write_token_files
from touchline.llm.tokenizing import TextEncoder, vocabulary_path

DOCS_SCHEMA = "doc_id long, text string"
END_TOKEN_ID = 0x0101
END_OF_TEXT = 49407
FILES = {
    "mixed.bin": np.random.default_rng(0)
    .choice([END_TOKEN_ID, 0x0100, 0x0001, 7, 8], 300)
    .tolist()
    + [END_TOKEN_ID],
    "only separators.bin": [END_TOKEN_ID] * 9,
    "one long.bin": [5] * 100 + [END_TOKEN_ID, 6, 6],
    "unterminated.bin": [5] * 14,
    "empty.bin": [],
}


def scan_documents_sequentially(filename: str) -> list[tuple]:
    documents, start, ids = [], 0, FILES[filename]
    for offset, token in enumerate(ids):
        if token == END_TOKEN_ID:
            documents.append((filename, len(documents), start, offset - start, True))
            start = offset + 1
    return documents + [(filename, len(documents), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1000)])
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    for filename, ids in FILES.items():
        (tmp_path / filename).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x01"
        )
    actual = count_tokens(
        spark, str(tmp_path), END_TOKEN_ID, id_bytes, block_tokens=block_tokens
    ).collect()
    expected = [
        row for filename in FILES for row in scan_documents_sequentially(filename)
    ]
    assert_same_rows(
        [(row.path.rpartition("/")[2], *row[1:]) for row in actual], expected
    )


def test_round_trip(spark, tmp_path):
    path = vocabulary_path(TRAINING_TOKENIZER)
    output_dir = str(tmp_path / "token files")
    rows = [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(100)]
    rows += [
        (None, "no id"),
        (200, None),
        rows[7],
        (201, "spells <|endoftext|> out"),
        (202, generate_prose("long", 50_000)),
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS path", "2 AS position"
    )
    index_df = write_token_files(
        docs_df,
        output_dir,
        TextEncoder.from_file(path, plain_specials=True),
        END_OF_TEXT,
    )
    counts_df = count_tokens(spark, output_dir, END_OF_TEXT, block_tokens=5000).join(
        index_df, ["path", "position"], "full"
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_rejects_text_containing_separator_token(spark, tmp_path):
    encoder = TextEncoder.from_file(vocabulary_path(TRAINING_TOKENIZER))
    with pytest.raises(Exception, match="end-of-document"):
        write_token_files(
            table(spark, DOCS_SCHEMA, [(1, "a <|endoftext|> b")]),
            str(tmp_path),
            encoder,
            END_OF_TEXT,
        )
    assert not list(tmp_path.glob("part-*"))


def test_empty_input_produces_no_counts(spark, tmp_path):
    encoder = TextEncoder.from_file(vocabulary_path(TRAINING_TOKENIZER))
    assert (
        write_token_files(
            table(spark, DOCS_SCHEMA, []), str(tmp_path), encoder, END_OF_TEXT
        ).collect()
        == []
    )
    assert count_tokens(spark, str(tmp_path), END_OF_TEXT).collect() == []
