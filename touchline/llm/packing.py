"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from touchline.llm.frames import (
    bucket,
    select_id_and_text,
    materialize_and_measure,
    rebatch_by_text_size,
)
from touchline.llm.tokenizing import ENCODING_SLICE_BYTES, TextEncoder
from touchline.llm.words import to_binary_array, counts_to_offsets, expand_group_indices

_SEQUENCE_BITS = 32


class OpenBins:
    """A bounded set of open bins, indexed by a bitmask: bit ``f`` is set if a bin has exactly ``f`` free slots."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        self.open = 0
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits in, and return the bin id and the item's offset in that bin.

        If it fits in none, open a new bin, first closing the fullest one if the open-bin limit would be exceeded.
        """
        if self._free_spaces >> length:
            bin_id, free = self._take_fullest(length)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take_fullest(1)
            bin_id, free = self.made, self._capacity
            self.made += 1
        if free > length:
            self._bins[free - length].append(bin_id)
            self._free_spaces |= 1 << (free - length)
            self.open += 1
        return bin_id, self._capacity - free

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        candidate_mask = self._free_spaces >> min_free
        free = min_free + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins[free].pop()
        if not self._bins[free]:
            self._free_spaces ^= 1 << free
        self.open -= 1
        return bin_id, free


def tokenize_and_split(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian 32-bit
    integers). A null or empty text produces one piece containing only ``eos_id``. Rows with null or duplicate ids are
    processed too. Other columns are dropped, and empty input produces empty output.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, ENCODING_SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], eos_id)
            token_counts = np.diff(offsets)
            row_idx, piece_idx = expand_group_indices(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, counts_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 4096,
    pieces_per_stream: int = 100_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into streams, and each stream is packed in a single pass with at most ``open_bins``
    bins in memory. A stream is processed in buckets of about that many pieces, each sorted longest first, so short
    pieces fill the gaps while the bins are still open. The result is independent of partitioning and task retries.

    Ties between equally full bins go to the most recently used one. Duplicate rows are placed separately. Rows whose
    length is null or not between 1 and ``capacity`` get nulls. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Empty input produces empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("The capacity and the number of open bins must be positive.")
    pieces, count = materialize_and_measure(pieces.drop("sequence_id", "offset"))
    num_streams = max(math.ceil(count / pieces_per_stream), 1)
    sort_bucket = bucket(
        max(math.ceil(count / num_streams / open_bins), 1),
        "stream",
        "row.doc_id",
        "row.piece",
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            sequence_ids = [None] * len(batch)
            offsets = [None] * len(batch)
            lengths = batch["row"].field("length").fill_null(0).to_numpy().tolist()
            for row, (stream, length) in enumerate(
                zip(batch["stream"].to_numpy().tolist(), lengths, strict=True)
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                if 0 < length <= capacity:
                    bin_id, offsets[row] = bins.place(length)
                    sequence_ids[row] = stream << _SEQUENCE_BITS | bin_id
            packed = pa.RecordBatch.from_struct_array(batch["row"])
            packed = packed.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        pieces.select(
            bucket(num_streams, "doc_id", "piece").cast("int").alias("stream"),
            F.struct("*").alias("row"),
        )
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions(
            "stream",
            sort_bucket,
            F.desc("row.length"),
            "row.doc_id",
            "row.piece",
            F.xxhash64("row"),
        )
        .mapInArrow(pack_batches, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )
