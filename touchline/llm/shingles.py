"""Compute word shingles and count how many each group of texts shares with the rest of the corpus."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from touchline.llm.frames import rebatch_by_text_size, make_text_udf
from touchline.llm.words import (
    SLICE_ROWS,
    Words,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    ngram_hashes,
    run_start_mask,
    mix64,
    sorted_distinct,
)

SHINGLES_PER_BUCKET = 1_000_000

# Each posting is packed into one integer sort key: its bucket, 32 more shingle hash bits and its text or class index.
_CLASS_BITS = (SLICE_ROWS - 1).bit_length()
_MAX_BUCKETS = 2 ** (32 - _CLASS_BITS)
_BUCKETS_PER_REDUCER = 4
_POSTING_SLICE_BYTES = 2 * 2**20
_POSTINGS_SCHEMA = (
    "bucket long, shingles binary, labels binary, common binary, common_labels binary"
)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``size`` words produces a
    single shingle of all its words; a text with no words produces none.
    """
    words = Words.scan(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, size)
    return [
        (
            sorted_distinct(ngrams[start : stop - size + 1])
            if stop - start >= size
            else ngram_hashes(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def shingles(text: Column | str, size: int) -> Column:
    """Return a text's shingle set as an array of longs, sorted as unsigned values."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    return make_text_udf(compute_shingles, "array<long>")(text)


def shingle_profile(text: Column | str, size: int) -> Column:
    """Return the size (``n_shingles``), 128-bit ``digest`` and minimum hash (``least``) of a text's shingle set."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        min_hashes = np.array(
            [hashes[0] if len(hashes) else 0 for hashes in sets], np.uint64
        ).view(np.int64)
        columns = [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            min_hashes,
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["n_shingles", "digest", "least"]
        )

    return make_text_udf(
        compute_profiles, "n_shingles long, digest binary, least long"
    )(text)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    starts = run_start_mask(values)
    return ~(starts & np.roll(starts, -1))


def _build_postings(
    batches: Iterable[pa.RecordBatch], size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket. Shingles shared across labels in a batch are emitted once, in ``common``."""
    for batch in rebatch_by_text_size(batches, _POSTING_SLICE_BYTES):
        batch = batch.sort_by("label")
        labels, text_to_class = np.unique(
            batch["label"].to_numpy(), return_inverse=True
        )
        sets = shingle_sets(batch["text"], size)
        hashes = np.concatenate(sets)
        if not len(hashes):
            continue
        keys = ((hashes >> 32) % buckets << 32) | (hashes & 0xFFFFFFFF)
        postings = np.sort(
            keys << _CLASS_BITS
            | np.repeat(np.arange(len(sets), dtype=np.uint64), list(map(len, sets)))
        )
        keys = postings >> _CLASS_BITS
        classes = text_to_class.astype(np.uint64)[postings & (2**_CLASS_BITS - 1)]
        # Truncated hashes that collide within a text must count as shared to preserve the upper bound.
        collisions = classes[~run_start_mask(postings)]
        is_distinct = run_start_mask(keys) | run_start_mask(classes)
        keys = keys[is_distinct]
        classes = classes[is_distinct]
        bucket_ids = (keys >> 32)[run_start_mask(keys >> 32)]
        bounds = np.append(bucket_ids, np.uint64(buckets))
        is_shared = _duplicate_mask(keys)
        common = keys[is_shared & run_start_mask(keys)]
        # Sort by class within each bucket so that labels form runs and compress well.
        unshared = np.sort(
            (((keys >> 32) << _CLASS_BITS | classes) << 32 | keys & 0xFFFFFFFF)[
                ~is_shared
            ]
        )
        unshared_offsets = np.searchsorted(unshared >> (32 + _CLASS_BITS), bounds)
        common_labels = labels[np.sort(np.append(classes[is_shared], collisions))]
        columns = {
            "bucket": bucket_ids.view(np.int64),
            "shingles": to_binary_array(unshared.astype(np.uint32), unshared_offsets),
            "labels": to_binary_array(
                labels[(unshared >> 32) & (2**_CLASS_BITS - 1)], unshared_offsets
            ),
            "common": to_binary_array(
                common.astype(np.uint32), np.searchsorted(common >> 32, bounds)
            ),
            "common_labels": to_binary_array(
                common_labels,
                np.arange(len(bounds)) * len(common_labels) // len(bucket_ids),
            ),
        }
        yield pa.record_batch(columns)


def _unpack_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(flatten_bytes(chunk)[0], dtype) for chunk in column.chunks]
    )


def _count_shared_shingles(postings: pa.Table, num_reducers: int) -> pa.Table:
    """Count shared shingles per label in one bucket, returning one row of partial counts per target reducer."""
    classes = pa.array(
        _unpack_binary_column(postings["labels"], np.int64)
    ).dictionary_encode()
    labels, sentinel = classes.dictionary.to_numpy(), 0xFFFFFFFF
    unshared, common = (
        _unpack_binary_column(postings[name], np.uint32).astype(np.uint64) << 32
        for name in ("shingles", "common")
    )
    pairs = sorted_distinct(
        np.concatenate(
            [unshared | classes.indices.to_numpy().astype(np.uint64), common | sentinel]
        )
    )
    matches = pairs[_duplicate_mask(pairs >> 32)] & sentinel
    matches = np.concatenate(
        [
            labels[matches[matches != sentinel]],
            _unpack_binary_column(postings["common_labels"], np.int64),
        ]
    )
    labels, counts = np.unique(matches, return_counts=True)
    reducer_ids = (mix64(labels.view(np.uint64)) % num_reducers).view(np.int64)
    order = np.argsort(reducer_ids, kind="stable")
    unique_reducer_ids, sizes = np.unique(reducer_ids, return_counts=True)
    columns = (
        to_binary_array(values[order], counts_to_offsets(sizes))
        for values in (labels, counts.astype(np.int32))
    )
    return pa.table([unique_reducer_ids, *columns], ["tally", "labels", "counts"])


def _sum_shared_counts(tally: pa.Table) -> pa.Table:
    counts = pa.table(
        {
            "label": _unpack_binary_column(tally["labels"], np.int64),
            "count": _unpack_binary_column(tally["counts"], np.int32),
        }
    )
    return (
        counts.group_by("label", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["label", "shared"])
    )


def shared_shingle_bounds(
    texts: DataFrame, size: int, total_shingles: int
) -> DataFrame:
    """Return ``shared``, an upper bound on how many of each ``label``'s shingles also occur under another label.

    Every shingle in the corpus is included, packed into a few bytes. The bound is not always tight, because truncated
    hashes can collide and a label's texts can span multiple batches. Labels with no shared shingles are omitted.
    """
    buckets = min(max(math.ceil(total_shingles / SHINGLES_PER_BUCKET), 1), _MAX_BUCKETS)
    num_reducers = math.ceil(buckets / _BUCKETS_PER_REDUCER)
    return (
        texts.select("label", "text")
        .mapInArrow(
            partial(_build_postings, size=size, buckets=buckets), _POSTINGS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _count_shared_shingles(postings, num_reducers),
            "tally long, labels binary, counts binary",
        )
        .groupBy("tally")
        .applyInArrow(_sum_shared_counts, "label long, shared long")
    )
