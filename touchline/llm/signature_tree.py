"""Exact Jaccard similarity self-join within a single task, using dual-tree traversal of a signature tree.

Each set is hashed into a bitmap signature. A node stores the bitwise OR of its members' bitmaps and their size range.
The overlap of two sets is at most the number of bits their nodes share plus the tokens lost to bit collisions, so any
pair of subtrees whose similarity upper bound is below the threshold is pruned.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16
BITS_PER_TOKEN = 16


class Node(NamedTuple):
    """A tree node holding set indices and the statistics that bound their overlap with other sets."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    hidden: int  # Maximum number of tokens that any member loses to bit collisions.
    children: tuple["Node", ...]


def meets_jaccard_threshold(overlap, left_size, right_size, threshold_pct: int):
    """Return whether sets with the given sizes and overlap have a Jaccard similarity of at least ``threshold_pct``."""
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


class SignatureTree:
    """A balanced binary tree that groups similar sets. Each set is a non-empty sorted array of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        num_bits = 64 * int(np.ceil(BITS_PER_TOKEN * self.sizes.mean() / 64))
        bits = np.zeros((len(sets), num_bits), bool)
        bits[
            np.repeat(np.arange(len(sets)), self.sizes),
            np.concatenate(sets) % np.uint64(num_bits),
        ] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        min_hashes = np.array([tokens[0] for tokens in sets])
        self.root = self._grow(
            np.lexsort((self.sizes, min_hashes, np.log2(self.sizes).astype(int)))
        )

    def _grow(self, members: np.ndarray) -> Node:
        children = (
            tuple(map(self._grow, np.array_split(members, 2)))
            if len(members) > LEAF_SIZE
            else ()
        )
        bitmap = np.bitwise_or.reduce(
            [child.bitmap for child in children] or self.bitmaps[members]
        )
        sizes = self.sizes[members]
        return Node(
            members,
            bitmap,
            int(sizes.min()),
            int(sizes.max()),
            int(self.hidden[members].max()),
            children,
        )

    def candidates(
        self, threshold_pct: int, should_skip: Callable[[np.ndarray, np.ndarray], bool]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs that pass the bitmap filter, batched by leaf pair, pruning node pairs with ``should_skip``."""
        stack = [(self.root, self.root)]
        while stack:
            left, right = stack.pop()
            shared_bits = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
            overlap = min(
                shared_bits + min(left.hidden, right.hidden),
                left.largest,
                right.largest,
            )
            if not meets_jaccard_threshold(
                overlap,
                max(left.smallest, overlap),
                max(right.smallest, overlap),
                threshold_pct,
            ):
                continue
            if should_skip(left.members, right.members):
                continue
            if len(left.members) < len(right.members):
                left, right = right, left
            if not left.children:
                yield self._leaf_pairs(left, right, threshold_pct)
            elif left is right:
                left_child, right_child = left.children
                stack += [
                    (left_child, right_child),
                    (right_child, right_child),
                    (left_child, left_child),
                ]
            else:
                stack += [(child, right) for child in left.children]

    def _leaf_pairs(
        self, left: Node, right: Node, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = left.members[:, None]
        columns = right.members[None, :]
        overlap = np.bitwise_count(self.bitmaps[rows] & self.bitmaps[columns]).sum(
            axis=2, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[rows], self.hidden[columns])
        is_candidate = meets_jaccard_threshold(
            overlap, self.sizes[rows], self.sizes[columns], threshold_pct
        )
        pair_indices = np.nonzero(
            is_candidate & (rows < columns) if left is right else is_candidate
        )
        return left.members[pair_indices[0]], right.members[pair_indices[1]]


def _overlap_if_similar(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> int:
    """Return the exact intersection size of two sets if they meet the Jaccard threshold, otherwise 0."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return (
        overlap
        if meets_jaccard_threshold(overlap, len(left), len(right), threshold_pct)
        else 0
    )


def similar_pairs(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (lower index, higher index, overlap) for every pair of sets that meets the Jaccard threshold."""
    for left_ids, right_ids in SignatureTree(sets).candidates(
        threshold_pct, lambda left, right: False
    ):
        for left, right in zip(left_ids.tolist(), right_ids.tolist(), strict=True):
            if overlap := _overlap_if_similar(sets[left], sets[right], threshold_pct):
                yield min(left, right), max(left, right), overlap


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the cluster labels of pairs meeting the Jaccard threshold. Sets in the same cluster are never compared."""
    labels = labels.copy()

    def in_same_cluster(left: np.ndarray, right: np.ndarray) -> bool:
        return bool((labels[np.concatenate([left, right])] == labels[left[0]]).all())

    for left_ids, right_ids in SignatureTree(sets).candidates(
        threshold_pct, in_same_cluster
    ):
        labels_differ = labels[left_ids] != labels[right_ids]
        for left, right in zip(
            left_ids[labels_differ].tolist(),
            right_ids[labels_differ].tolist(),
            strict=True,
        ):
            if labels[left] != labels[right] and _overlap_if_similar(
                sets[left], sets[right], threshold_pct
            ):
                labels[labels == labels[right]] = labels[left]
    return labels
