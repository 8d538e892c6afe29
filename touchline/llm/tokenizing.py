"""Encode texts as token ids with a pretrained tokenizer, caching ids per word to avoid re-encoding."""

import json
import os
import string
from dataclasses import dataclass, field
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.resident import resident
from touchline.llm.words import (
    NOT_SPACE,
    Words,
    to_binary_array,
    counts_to_offsets,
    byte_class,
    flatten_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 2 * 2**20
WORD_MEMORY_BYTES = 40 * 2**20

_WORD_CACHE_PAGES = 32
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Pipeline config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_ASCII_LETTERS = byte_class(string.ascii_letters)
_PUNCTUATION = byte_class(string.punctuation)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """A ``tokenizers`` definition that is serialized to the executors, so they need no local copy of the file.

    If ``plain_specials`` is set, special-token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str, plain_specials: bool = False) -> "TextEncoder":
        """Load a tokenizer's JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), plain_specials)

    def encode(self, texts: pa.Array, eod_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eod_id`` after each text, and text offsets. Nulls count as empty."""
        ids, offsets = resident(_CachingEncoder, self).encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], eod_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """A per-worker tokenizer that caches token ids by word when tokens are guaranteed not to span words."""

    def __init__(self, encoder: TextEncoder):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoder.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_specials = encoder.plain_specials
        config = json.loads(encoder.definition)
        added_tokens = config.get("added_tokens", [])
        self._specials = (
            []
            if encoder.plain_specials
            else [token["content"] for token in added_tokens]
        )
        self._wordwise = (
            (config.get("normalizer") or {}).get("normalizers")
            == _WORD_LEVEL_NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and all(
                token["special"] and not token["normalized"] for token in added_tokens
            )
        )
        self._pages: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bypass_cache = pa.repeat(not self._wordwise, len(texts))
        for special_token in self._specials:
            bypass_cache = pc.or_(
                bypass_cache, pc.match_substring(texts, special_token)
            )
        encoded = self._by_words(pc.if_else(bypass_cache, "", texts))
        if bypass_cache.true_count:
            directly_encoded = self._directly(
                texts.filter(bypass_cache).to_pylist(), self._plain_specials
            )
            encoded = pc.replace_with_mask(encoded, bypass_cache, directly_encoded)
        pa.default_memory_pool().release_unused()
        data, offsets = flatten_bytes(encoded)
        return np.frombuffer(data, TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize

    def _directly(self, texts: list[str], plain_specials: bool) -> pa.Array:
        self._tokenizer.encode_special_tokens = plain_specials
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            counts_to_offsets(list(map(len, ids))),
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        data, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            np.frombuffer(data, np.uint8), word_offsets[text_offsets]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._pages, _WORD_CACHE_SCHEMA)
        matches = pc.index_in(cache["word"], distinct_words)
        hit_indices = matches.drop_null().to_numpy()
        is_new = np.ones(len(distinct_words), bool)
        is_new[hit_indices] = False
        new_words = distinct_words.filter(is_new)
        decoded_words = (
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        )
        new_ids = [
            self._directly(list(batch), plain_specials=True)
            for batch in batched(decoded_words, 512)
        ]
        ids = pa.chunked_array(
            [*cache["ids"].filter(matches.is_valid()).chunks, *new_ids], pa.binary()
        )
        if new_ids:
            self._remember(
                pa.record_batch(
                    [new_words, pa.concat_arrays(new_ids)], schema=_WORD_CACHE_SCHEMA
                )
            )
        return ids.combine_chunks().take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _remember(self, page: pa.RecordBatch) -> None:
        """Add words to the cache, which is paged so that appending never copies the whole cache."""
        pages = self._pages
        # Frequent words tend to appear first, so evict the newest pages when the cache is full.
        if sum(cached_page.nbytes for cached_page in pages) > WORD_MEMORY_BYTES:
            pages = pages[: len(pages) * 3 // 4]
        if pages and pages[-1].nbytes < WORD_MEMORY_BYTES // _WORD_CACHE_PAGES:
            pages, page = pages[:-1], pa.concat_batches([pages[-1], page])
        self._pages = [*pages, page]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words and per-text offsets, also splitting where ASCII punctuation follows an ASCII letter."""
    words = Words.scan(pc.ascii_lower(texts))
    punctuation_positions = np.flatnonzero(
        np.frombuffer(words.raw.translate(_PUNCTUATION), bool)
    )
    split_points = punctuation_positions[
        np.frombuffer(_ASCII_LETTERS, bool)[words.data[punctuation_positions - 1]]
    ]
    word_indices = np.searchsorted(words.starts, split_points) - 1
    offsets = counts_to_offsets(words.ends - words.starts)
    offsets = np.insert(
        offsets,
        word_indices + 1,
        offsets[word_indices] + split_points - words.starts[word_indices],
    )
    data = words.raw.translate(
        None, bytes(byte for byte in range(256) if not NOT_SPACE[byte])
    )
    return to_binary_array(
        np.frombuffer(data, np.uint8), offsets
    ), words.bounds + np.searchsorted(word_indices, words.bounds)
