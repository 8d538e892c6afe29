"""Tests that tokenization matches the reference tokenizer and packing matches brute-force bounded best fit."""

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import query_example_data, generate_prose, table
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm import tokenizing
from touchline.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from touchline.llm.queries import TRAINING_TOKENIZER, packed_documents
from touchline.llm.tokenizing import TextEncoder, vocabulary_path

FRAGMENTS = [
    *"aZs'.!<|=7 \n\x0b\x1f\x00\xa0\u0301\u0338\u2028İΣßé日😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


def brute_force_pack(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    bin_loads, num_bins, placements = {}, 0, []
    for length in lengths:
        candidates = [
            bin_id
            for bin_id in reversed(bin_loads)
            if bin_loads[bin_id] + length <= capacity
        ]
        if not candidates and len(bin_loads) == max_open_bins and length < capacity:
            del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
        bin_id, num_bins = (
            (max(candidates, key=bin_loads.get), num_bins)
            if candidates
            else (num_bins, num_bins + 1)
        )
        placements.append((bin_id, offset := bin_loads.pop(bin_id, 0)))
        if offset + length < capacity:
            bin_loads[bin_id] = offset + length
    return placements


def assert_contiguous(pieces: list, capacity: int) -> None:
    for _, group in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(
            *((row.offset, row.length) for row in group), strict=True
        )
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_placement_matches_brute_force(limit):
    rng = random.Random(limit)
    bins = OpenBins(40, limit)
    lengths = [rng.randint(1, 40) for _ in range(3000)]
    assert [bins.place(length) for length in lengths] == brute_force_pack(
        lengths, 40, limit
    )
    assert bins.open <= limit


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(monkeypatch, name, plain_specials):
    monkeypatch.setattr(tokenizing, "WORD_MEMORY_BYTES", 2000)
    path = vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder.from_file(path, plain_specials)
    tokenizer.encode_special_tokens = plain_specials

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 9)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    check_encoding()


def test_sequences_contain_every_token_exactly_once(spark):
    path = vocabulary_path(TRAINING_TOKENIZER)
    rows = [(doc_id, generate_prose(doc_id, doc_id % 30)) for doc_id in range(150)]
    rows += [
        (None, "no id"),
        (200, None),
        rows[5],
        (201, "a " * 31),
        (202, "a " * 32),
        (203, generate_prose("long", 3000)),
    ]
    docs_df = table(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS piece", "2 AS ids"
    )
    pieces_df = tokenize_and_split(docs_df, TextEncoder.from_file(path), 0, capacity=32)
    packed_df = pack_pieces(pieces_df, capacity=32, open_bins=4, pieces_per_stream=200)
    assert_contiguous(packed_df.collect(), 32)

    actual, tokenizer = [], Tokenizer.from_file(path)
    for row in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += [
            (doc_id, chunk.tolist())
            for doc_id, chunk in zip(row.doc_ids, chunks, strict=True)
        ]
    tokens = [(doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, ids[start : start + 32])
            for doc_id, ids in tokens
            for start in range(0, len(ids), 32)
        ],
    )


def test_packing_is_partition_independent_and_handles_invalid_rows(spark):
    rows = [(i % 90, 0, i % 13) for i in range(200)] + [(None, None, None), (1, 0, 1)]
    pieces_df = table(spark, "doc_id long, piece int, length long", rows)
    pieces_df = pieces_df.selectExpr("*", "1 AS stream", "2 AS row", "3 AS offset")
    packed = pack_pieces(pieces_df, capacity=10, pieces_per_stream=50).collect()
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), capacity=10, pieces_per_stream=50), packed
    )
    assert len(packed) == len(rows)
    assert all(
        (row.offset is not None) == (row.length in range(1, 11)) and row.stream == 1
        for row in packed
    )
    assert pack_pieces(pieces_df.limit(0)).collect() == []


def test_packing_stays_efficient_with_limited_open_bins(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, 0, min(1 + int(rng.expovariate(1 / 60)), 200))
        for doc_id in range(6000)
    ]
    packed = pack_pieces(
        table(spark, "doc_id long, piece int, length long", rows), 200, open_bins=300
    ).collect()
    assert_contiguous(packed, 200)
    assert (
        len({row.sequence_id for row in packed})
        < 1.003 * sum(length for _, _, length in rows) / 200
    )


def test_query_packs_all_documents_with_high_utilization(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER))
    expected = []
    for doc_id, text in query_example_data("SELECT doc_id, text FROM documents"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    packed = packed_documents(spark, get_example_data_dir("sf0.001")).collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert_contiguous(packed, 2048)
    assert sum(row.length for row in packed) > 0.92 * 2048 * len(
        {row.sequence_id for row in packed}
    )
