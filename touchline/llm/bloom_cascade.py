"""A Bloom filter cascade for exact set membership within a known universe of keys (Larisch et al., 2017).

The first level stores the set's members, the second stores the first level's false positives from the universe, the
third stores the members that pass the second, and so on until a level has no false positives. A key is a member if it
passes an odd number of levels. Size scales linearly with the set and only logarithmically with the universe.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import materialize_and_measure
from touchline.llm.words import run_start_mask, mix64

# Conservative upper bound across all levels, for a universe up to 2^40 times the size of the set.
BYTES_PER_LISTED_KEY = 12

_MIN_PROBES = 6


def fingerprint(key: Column) -> Column:
    """Hash a key to the 128-bit fingerprint used by the filters."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def _split_key_halves(keys: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        keys.field(name).to_numpy().view(np.uint64) for name in ("high", "low")
    )


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: ``size`` 64-bit words, in which each key sets ``probes`` bits hashed with ``seed``."""

    seed: int
    probes: int
    size: int
    words: np.ndarray | None = None

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_negatives: int, seed: int
    ) -> "BloomFilter":
        """Build a filter over ``keys``, sized for fewer than ``num_keys`` false positives among ``num_negatives``."""
        probes = max(
            math.ceil(math.log2(max(num_negatives, 1) / num_keys)) + 1, _MIN_PROBES
        )
        empty_filter = cls(
            seed, probes, math.ceil(num_keys * probes / math.log(2) / 64)
        )
        bitmasks = keys.mapInArrow(empty_filter._set_bits, "word long, bits long")
        merged_bitmasks = bitmasks.groupBy("word").agg(F.bit_or("bits")).toArrow()
        words = np.zeros(empty_filter.size, np.int64)
        words[merged_bitmasks[0].to_numpy()] = merged_bitmasks[1].to_numpy()
        return replace(empty_filter, words=words.view(np.uint64))

    def _places(self, high: np.ndarray, low: np.ndarray, probe: int) -> np.ndarray:
        return mix64(mix64(high + np.uint64(self.seed << 8 | probe)) + low) % np.uint64(
            64 * self.size
        )

    def _set_bits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = _split_key_halves(batch["key"])
            positions = np.sort(
                np.concatenate(
                    [self._places(*halves, probe) for probe in range(self.probes)]
                )
            )
            starts = np.flatnonzero(run_start_mask(positions >> 6))
            bitmasks = np.bitwise_or.reduceat(np.uint64(1) << (positions & 63), starts)
            yield pa.record_batch(
                {
                    "word": (positions[starts] >> 6).view(np.int64),
                    "bits": bitmasks.view(np.int64),
                }
            )

    def passing(
        self, high: np.ndarray, low: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the subset of ``indices`` whose keys have all their probe bits set."""
        for probe in range(self.probes):
            positions = self._places(high[indices], low[indices], probe)
            indices = indices[
                (self.words[positions >> 6] >> (positions & 63) & 1).astype(bool)
            ]
        return indices

    def sift(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each batch to the rows whose ``key`` passes this Bloom filter."""
        for batch in batches:
            yield batch.take(
                self.passing(*_split_key_halves(batch["key"]), np.arange(len(batch)))
            )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in a known universe. Results for other keys are undefined."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build from two DataFrames with one ``fingerprint`` column, ``key``. Either may be empty or have duplicates."""
        positives, num_positives = materialize_and_measure(members.distinct())
        negatives, num_negatives = materialize_and_measure(
            universe.distinct().join(positives, "key", "left_anti")
        )
        levels = []
        while num_positives:
            levels.append(
                BloomFilter.of(
                    positives, num_positives, num_negatives, seed=len(levels)
                )
            )
            false_positives = materialize_and_measure(
                negatives.mapInArrow(levels[-1].sift, negatives.schema)
            )
            (positives, num_positives), (negatives, num_negatives) = false_positives, (
                positives,
                num_positives,
            )
        return cls(tuple(levels))

    def contains(self, keys: pa.StructArray) -> np.ndarray:
        """Return a boolean mask of the fingerprints that are in the set."""
        halves = _split_key_halves(keys)
        candidates = np.arange(len(keys))
        is_member = np.zeros(len(keys), bool)
        for level in self.levels:
            candidates = level.passing(*halves, candidates)
            is_member[candidates] ^= True
        return is_member
