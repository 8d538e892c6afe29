"""Exact maximum inner product search in one shard, by branch and bound on a ball tree (Ram and Gray, 2012)."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max

_FLOAT64_EXACT_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9
# Query batch size for tree traversal.
_PARTY = 4096


class Ball(NamedTuple):
    """A tree node covering a subset of a shard's rows, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


class TopKMatches:
    """Running top-``k`` matches for a block of integer query vectors, accumulated across the shards a task searches.

    ``floors`` holds each query's pruning threshold: a score that ``k`` candidates, from any shard, are known to reach.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = thresholds.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate scores into the given queries' top k, excluding self-matches. ``ids`` must be sorted."""
        self.comparisons += scores.size
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        k = self.scores.shape[1]
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [self.scores[query_idx], np.take_along_axis(scores, top, axis=1)]
        )
        ids = np.hstack([self.ids[query_idx], ids[top]])
        top = np.lexsort((ids, -scores))[:, :k]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top, 1
        ), np.take_along_axis(ids, top, 1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )


class BallTree:
    """A ball tree of integer vectors, built by recursive median splits along the line between two distant points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaf_size = leaf_size
        self._points = self._vectors.astype(float)
        self._root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> Ball:
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            halves = np.array_split(
                rows[np.argsort(points @ (right_pivot - left_pivot), kind="stable")], 2
            )
            children = tuple(self._grow(np.sort(half)) for half in halves)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        return Ball(rows, centre, radius, children)

    def search(self, top_k: TopKMatches) -> None:
        """Update ``top_k`` using best-first search, visiting the node with the highest upper bound first.

        A node's scores are bounded by ``dot(query, centre) + norm(query) * radius``. It is pruned for a query only if
        that bound is strictly below the query's threshold, so ties are preserved. Missing dimensions are treated as 0.
        """
        dims = min(top_k.queries.shape[1], self._points.shape[1])
        int_queries = top_k.queries[:, :dims]
        queries = int_queries.astype(float)
        norms = np.linalg.norm(queries, axis=1)
        fits_float64 = (
            norms.max() * (np.linalg.norm(self._root.centre) + self._root.radius)
            < _FLOAT64_EXACT_LIMIT
        )
        lhs, rhs = (
            (queries, self._points) if fits_float64 else (int_queries, self._vectors)
        )
        tiebreaker = count()
        batches = np.split(np.arange(len(queries)), range(_PARTY, len(queries), _PARTY))
        heap = [
            (np.inf, next(tiebreaker), self._root, batch, np.full(len(batch), np.inf))
            for batch in batches
        ]
        while heap:
            _, _, node, query_idx, upper_bounds = heapq.heappop(heap)
            query_idx = query_idx[upper_bounds >= top_k.floors[query_idx]]
            if not len(query_idx):
                continue
            if not node.children:
                top_k.offer(
                    query_idx,
                    self._ids[node.rows],
                    (lhs[query_idx] @ rhs[node.rows, :dims].T).astype(np.int64),
                )
            for child in node.children:
                upper_bounds = (
                    queries[query_idx] @ child.centre[:dims]
                    + norms[query_idx] * child.radius
                )
                heapq.heappush(
                    heap,
                    (
                        -upper_bounds.max(),
                        next(tiebreaker),
                        child,
                        query_idx,
                        upper_bounds,
                    ),
                )
