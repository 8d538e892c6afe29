"""Tests that byte-level word splitting and hashing are consistent with Python's ``bytes.split``."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.words import Words, text_slices

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\xa0é😀", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    words = Words.scan(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    actual = [
        words.raw[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual, hashes, strict=True)))
        == len(set(actual))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.scan(pa.array(variants)).hashes())) == 100


def test_ngrams_never_span_two_texts():
    words = Words.scan(pa.array(["a b c", "d", None, "a b"]))
    ngrams, text_indices = words.ngrams(words.hashes(), 2)
    assert text_indices.tolist() == [0, 0, 3] and ngrams[0] == ngrams[2] != ngrams[1]


def test_slices_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 50, "e"])
    assert list(text_slices(texts, max_bytes=4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
