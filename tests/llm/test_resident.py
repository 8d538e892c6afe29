"""Tests that state cached on a worker between tasks uses bounded memory."""

import string
import weakref
from itertools import batched, product

import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm import tokenizing
from touchline.llm.piece_lattice import PieceTrie
from touchline.llm.queries import TRAINING_TOKENIZER
from touchline.llm.resident import resident
from touchline.llm.tokenizing import TextEncoder, vocabulary_path


def test_cached_object_is_reused_until_evicted_by_another_operator():
    trie_ref = weakref.ref(resident(PieceTrie, (b"a", b"ab")))
    assert resident(PieceTrie, (b"a", b"ab")) is trie_ref()
    TextEncoder.from_file(vocabulary_path(TRAINING_TOKENIZER)).encode(
        pa.array(["word"]), 0
    )
    assert trie_ref() is None


def test_word_cache_stays_bounded_and_correct_on_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_MEMORY_BYTES", 20_000)
    path = vocabulary_path(TRAINING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder.from_file(path)
    texts = [
        " ".join(batch)
        for batch in batched(
            map("".join, product(string.ascii_lowercase, repeat=3)), 100
        )
    ]
    resident.cache_clear()
    baseline_bytes = pa.total_allocated_bytes()
    for i, new_words in enumerate(texts):
        text = f"{new_words} {texts[i // 2]} {texts[0]}"
        ids, _ = encoder.encode(pa.array([text]), 0)
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]
    assert (
        pa.total_allocated_bytes() - baseline_bytes < 2 * tokenizing.WORD_MEMORY_BYTES
    )
