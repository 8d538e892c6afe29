"""Subword segmentation lattices over a fixed vocabulary, marginalised with the forward algorithm."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from touchline.llm.words import LETTERS, Words, counts_to_offsets, expand_group_indices

MAX_WORD_BYTES = 256
LOG_ZERO = -1e4

_WORD_START = b" "
_LATTICE_CELLS = 2**18


def read_pieces(model_path: str) -> tuple[bytes, ...]:
    """Load the SentencePiece pieces that can occur in a lowercase word, plus every single byte as a fallback."""
    model = SentencePieceProcessor(model_file=model_path)
    pieces = {bytes([byte]) for byte in range(256)}
    for token in model.id_to_piece(list(range(model.vocab_size()))):
        piece = token.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        if token == token.lower() and all(
            piece.removeprefix(_WORD_START).translate(LETTERS)
        ):
            pieces.add(piece)
    return tuple(sorted(pieces))


def split_into_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words. Words longer than ``MAX_WORD_BYTES`` are chunked into multiple words."""
    words = Words.scan(pc.utf8_lower(texts), LETTERS)
    chunk_counts = -((words.starts - words.ends) // MAX_WORD_BYTES)
    if not (chunk_counts > 1).any():
        return words
    word_idx, chunk_idx = expand_group_indices(chunk_counts)
    starts = words.starts[word_idx] + chunk_idx * MAX_WORD_BYTES
    ends = np.minimum(starts + MAX_WORD_BYTES, words.ends[word_idx])
    return Words(words.raw, starts, ends, counts_to_offsets(chunk_counts)[words.bounds])


class PieceTrie:
    """A vocabulary trie stored as a byte transition table. Piece ids start at 1; row 0 of a model means no piece."""

    def __init__(self, pieces: tuple[bytes, ...]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self._step = np.zeros((len(states) + 1) * 256, np.min_scalar_type(len(states)))
        self._step[
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(2, len(states) + 1)
        self._piece = np.zeros(len(states) + 1, np.intp)
        self._piece[[states[piece] for piece in pieces]] = np.arange(1, len(pieces) + 1)

    def _lattices(
        self, words: Words, word_idx: np.ndarray, num_models: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of equal-length words with a lattice of piece ids indexed by end byte, piece length and word."""
        lengths = words.ends[word_idx] - words.starts[word_idx] + len(_WORD_START)
        for length in np.flatnonzero(np.bincount(lengths)).tolist():
            idx = np.flatnonzero(lengths == length)
            for group in np.array_split(
                idx, min(-(-len(idx) * length * num_models // _LATTICE_CELLS), len(idx))
            ):
                word_bytes = words.data[
                    words.starts[word_idx[group]] + np.arange(-1, length - 1)[:, None]
                ]
                word_bytes[0] = ord(_WORD_START)
                layers = []
                states = np.ones(word_bytes.shape, np.intp)
                while (
                    states := self._step.take(
                        states << 8 | word_bytes[len(layers) :]
                    ).astype(np.intp)
                ).any():
                    layers.append(self._piece.take(states))
                    states = states[:-1]
                lattice = np.zeros((length, len(layers), len(group)), np.intp)
                for depth, layer in enumerate(layers):
                    lattice[depth:, depth] = layer
                yield group, lattice

    def log_likelihoods(
        self, words: Words, word_idx: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each selected word's log-likelihood over all segmentations, for each column of ``log_probs``."""
        result = np.empty((len(word_idx), log_probs.shape[1]), np.float32)
        for group, lattice in self._lattices(words, word_idx, log_probs.shape[1]):
            result[group] = _forward_log_probabilities(lattice, log_probs)[-1]
        return result

    def expected_counts(
        self, words: Words, weights: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for weighted words under one model, using the forward-backward algorithm."""
        counts = np.zeros(len(log_probs))
        for group, lattice in self._lattices(words, np.arange(len(weights)), 1):
            forward = _forward_log_probabilities(lattice, log_probs[:, None])[..., 0]
            node_counts = np.zeros(forward.shape)
            edge_counts = np.zeros(lattice.shape)
            node_counts[-1] = weights[group]
            for end in reversed(range(len(lattice))):
                pieces = lattice[end, : end + 1]
                edge_probs = np.exp(
                    log_probs[pieces]
                    + forward[end::-1][: len(pieces)]
                    - forward[end + 1]
                )
                edge_counts[end, : len(pieces)] = edge_probs * node_counts[end + 1]
                node_counts[end::-1][: len(pieces)] += edge_counts[end, : len(pieces)]
            counts += np.bincount(lattice.ravel(), edge_counts.ravel(), len(counts))
        return counts


def _forward_log_probabilities(
    lattice: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the log-probability of every word prefix under each model."""
    forward = np.zeros(
        (len(lattice) + 1, lattice.shape[2], log_probs.shape[1]), np.float32
    )
    for end in range(len(lattice)):
        path_scores = log_probs.take(lattice[end, : end + 1], axis=0)
        path_scores += forward[end::-1][: len(path_scores)]
        max_score = path_scores.max(axis=0)
        path_scores -= max_score
        forward[end + 1] = max_score + np.log(
            np.exp(path_scores, out=path_scores).sum(axis=0)
        )
    return forward
