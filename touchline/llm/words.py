"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
SLICE_ROWS = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class(chars: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``bytes.translate`` table: 1 for ``chars``, 0 for other ASCII, and ``beyond_ascii`` for non-ASCII."""
    return bytes(
        chr(byte) in chars if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_SPACE = bytes(1 - flag for flag in byte_class(string.whitespace))
LETTERS = byte_class(string.ascii_letters, beyond_ascii=True)
LETTERS_AND_DIGITS = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices to limit memory use. A text larger than ``max_bytes`` gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


@dataclass(frozen=True)
class Words:
    """Word spans of a text batch. Word ``i`` is ``raw[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def scan(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of bytes in the ``word_bytes`` class. Null texts have no words."""
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_offsets = flatten_bytes(padded_texts)
        raw = b"".join([b" ", data, b" " * 8])
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(raw, starts, ends, np.searchsorted(starts, text_offsets + 1))

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` array view of ``raw``."""
        return np.frombuffer(self.raw, np.uint8)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_group_indices(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[word_indices]
        offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            chunks[self.starts[word_indices] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        )
        return mix64(hashes)

    def ngrams(
        self, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each ``size``-word n-gram, excluding those that cross text boundaries."""
        hashes = ngram_hashes(word_hashes, size)
        text_indices = self.texts()
        in_same_text = text_indices[: len(hashes)] == text_indices[size - 1 :]
        return hashes[in_same_text], text_indices[: len(hashes)][in_same_text]
