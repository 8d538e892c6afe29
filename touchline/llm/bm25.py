"""A BM25 inverted index that finds every item above a threshold by block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from touchline.llm.words import counts_to_offsets, expand_group_indices, run_start_mask

_PREFILTER_BITS = 22
_ROUNDING_MARGIN = 1 + 1e-9


def _min_window_sum(values: np.ndarray, size: int) -> float:
    """Return the minimum sum over sliding windows of ``size`` values, or the total if there are fewer values."""
    return np.convolve(values, np.ones(min(size, len(values))), "valid").min()


class CollectionStats(NamedTuple):
    """Collection-wide statistics. ``holders`` is the document frequency of each term in one index, in term order."""

    items: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """Posting lists of hashed terms, sorted by item and split into blocks that store their last item and max impact.

    An impact is a term's BM25 weight in an item divided by the item's self-score, so one threshold from 0 to 1 works
    for both long and short items. Every item must have at least one term. An index over one shard produces the same
    scores as a full index when given collection-wide ``statistics``.

    A short quote contributes little to a long item's score, so each item's impacts are boosted just enough for any
    ``run_terms`` consecutive terms to reach the threshold ``run_score``. Reported scores exclude this boost.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 16,
        run_terms: int = 1,
        run_score: float = 0.0,
        statistics: CollectionStats | None = None,
    ):
        lengths = np.array([len(terms) for terms in items])
        terms = np.concatenate(items)
        order = np.argsort(terms, kind="stable")
        terms, item_ids = terms[order], expand_group_indices(lengths)[0][order]
        postings = np.flatnonzero(run_start_mask(terms) | run_start_mask(item_ids))
        term_freqs = np.diff(postings, append=len(terms))
        self.items = item_ids[postings].astype(np.int32)
        self.terms, term_starts, doc_freqs = np.unique(
            terms[postings], return_index=True, return_counts=True
        )
        self.bounds = np.append(term_starts, len(postings)).astype(np.int32)

        stats = statistics or CollectionStats(len(items), lengths.mean(), doc_freqs)
        idf = np.repeat(
            np.log1p((stats.items - stats.holders + 0.5) / (stats.holders + 0.5)),
            doc_freqs,
        )
        length_norms = k1 * (1 - b + b * lengths / stats.mean_length)
        weights = idf * term_freqs * (k1 + 1) / (term_freqs + length_norms[self.items])
        self.impacts = weights / np.bincount(self.items, weights)[self.items]
        token_impacts = np.empty(len(terms))
        token_impacts[order] = np.repeat(self.impacts / term_freqs, term_freqs)
        min_run_scores = [
            _min_window_sum(item, run_terms)
            for item in np.split(token_impacts, counts_to_offsets(lengths)[1:-1])
        ]
        self._boosts = np.maximum(
            run_score * _ROUNDING_MARGIN / np.array(min_run_scores), 1
        )
        self.impacts *= self._boosts[self.items]
        self.ceilings = np.maximum.reduceat(self.impacts, term_starts)

        block_starts = np.flatnonzero(
            expand_group_indices(doc_freqs)[1] % block_size == 0
        )
        self._block_bounds = np.searchsorted(block_starts, self.bounds).astype(np.int32)
        self._block_ceilings = np.maximum.reduceat(self.impacts, block_starts)
        self._block_lasts = np.maximum.reduceat(self.items, block_starts)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        self._sieve = np.packbits(prefilter, bitorder="little")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are present in the index."""
        prefixes = (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
        positions = np.flatnonzero(self._sieve[prefixes >> 3] >> (prefixes & 7) & 1)
        term_ids = np.searchsorted(self.terms, hashes[positions])
        is_indexed = self.terms.take(term_ids, mode="clip") == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, terms: Sequence[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each item whose summed impacts reach a positive threshold, with its score. Term ids must be distinct."""
        items, impacts, offsets, max_impacts = map(
            memoryview, (self.items, self.impacts, self.bounds, self.ceilings)
        )
        cursors = sorted((items[offsets[term]], offsets[term], term) for term in terms)
        while True:
            # No item before the pivot appears in enough posting lists to reach the threshold.
            upper_bound, pivot = 0.0, None
            for item, _, term in cursors:
                upper_bound += max_impacts[term]
                if upper_bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return
            split = bisect_left(cursors, (pivot + 1,))
            active_cursors, cursors = cursors[:split], cursors[split:]
            upper_bound, target = self._block_ceiling(
                [term for _, _, term in active_cursors], pivot
            )
            if upper_bound < threshold:
                target = min(target, cursors[0][0]) if cursors else target
            elif active_cursors[0][0] < pivot:
                target = pivot
            else:
                score = sum(impacts[position] for _, position, _ in active_cursors)
                target = pivot + 1
                if score >= threshold:
                    yield pivot, score / float(self._boosts[pivot])
            for _, position, term in active_cursors:
                position = bisect_left(items, target, position, offsets[term + 1])
                if position < offsets[term + 1]:
                    cursors.append((items[position], position, term))
            cursors.sort()

    def _block_ceiling(self, terms: Sequence[int], pivot: int) -> tuple[float, float]:
        """Return the block-max upper bound on the pivot's score and the first item past the next block boundary."""
        offsets, last_items, max_impacts = map(
            memoryview, (self._block_bounds, self._block_lasts, self._block_ceilings)
        )
        upper_bound, next_item = 0.0, float("inf")
        for term in terms:
            block = bisect_left(last_items, pivot, offsets[term], offsets[term + 1])
            if block < offsets[term + 1]:
                upper_bound = upper_bound + max_impacts[block]
                next_item = min(next_item, last_items[block] + 1)
        return upper_bound, next_item
