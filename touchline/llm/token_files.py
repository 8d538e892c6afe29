"""Write flat binary files of token ids, and count tokens per document by scanning for the separator.

A token file contains only little-endian ids, with an end-of-document id after each document and no index.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.files import (
    create_empty_output_dir,
    list_files,
    open_random_access,
    publish,
)
from touchline.llm.frames import (
    select_id_and_text,
    materialize_and_measure,
    rebatch_by_text_size,
)
from touchline.llm.tokenizing import ENCODING_SLICE_BYTES, TextEncoder
from touchline.sources.folders import materialize

_BLOCKS_PER_TASK = 16


def _token_dtype(id_bytes: int, eod_id: int) -> np.dtype:
    if id_bytes not in (1, 2, 4, 8) or not 0 <= eod_id < 256**id_bytes:
        raise ValueError(
            f"The end-of-document id {eod_id} cannot be stored in {id_bytes} bytes."
        )
    return np.dtype(f"<u{id_bytes}")


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eod_id: int,
    id_bytes: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, write one file per partition, and return ``doc_id``, ``path`` and ``position``.

    ``folder`` must be new or empty. Every row is written, including duplicates and rows with a null id; null text is
    treated as empty. Other columns are ignored, and empty partitions produce no file. Raises an error if a text encodes
    to ids that include ``eod_id`` or do not fit in ``id_bytes``.
    """
    dtype, folder = _token_dtype(id_bytes, eod_id), create_empty_output_dir(
        docs.sparkSession, folder
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_text_size(batches, ENCODING_SLICE_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.bin"
        num_written = 0
        with publish(path) as stream:
            for batch in chain([first_batch], batches):
                ids, _ = encoder.encode(batch["text"], eod_id)
                if ids.max() > np.iinfo(dtype).max or np.count_nonzero(
                    ids == eod_id
                ) != len(batch):
                    raise ValueError(
                        "A text yields the end-of-document id, or an id that is too large to store."
                    )
                stream.write(ids.astype(dtype))
                positions, num_written = np.arange(
                    len(batch)
                ) + num_written, num_written + len(batch)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "path": [path] * len(batch),
                        "position": positions,
                    }
                )

    # Sort so that a retried task writes an identical file.
    sorted_docs = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    return materialize(
        sorted_docs.mapInArrow(
            write_partition, "doc_id long, path string, position long"
        )
    )


def _scan_blocks(blocks: DataFrame, dtype: np.dtype, eod_id: int) -> DataFrame:
    """Find the document end offsets in each block, and flag whether the last of those documents is unterminated."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with open_random_access(block["path"]) as file:
                ids = np.frombuffer(
                    file.read_at(
                        block["size"] * dtype.itemsize, block["first"] * dtype.itemsize
                    ),
                    dtype,
                )
            is_end = ids == eod_id
            is_truncated = block["is_last"] and not is_end[-1]
            is_end[-1] |= is_truncated
            ends = np.flatnonzero(is_end) + block["first"]
            if len(ends):
                summary = {
                    "path": [block["path"]],
                    "count": [len(ends)],
                    "last": ends[-1:],
                    "cut_off": [is_truncated],
                }
                yield pa.record_batch(
                    {**summary, "ends": pa.ListArray.from_arrays([0, len(ends)], ends)}
                )

    return blocks.mapInArrow(
        scan_partition,
        "path string, count long, last long, cut_off boolean, ends array<long>",
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    eod_id: int,
    id_bytes: int = 2,
    pattern: str = "*.bin",
    block_tokens: int = 2**21,
) -> DataFrame:
    """Count the tokens in the token files under ``folder``, returning one row per document.

    The columns are ``path``, ``position`` (zero-based), ``start`` (token offset), ``n_tokens`` (excluding the
    separator) and ``terminated``. Files are split into blocks and scanned in parallel. A prefix scan over the block
    summaries then gives each block the preceding document count and end offset, so a document may span any number of
    blocks. Consecutive separators produce an empty document. Tokens after a file's last separator form a document with
    ``terminated`` set to false, and a trailing partial id is ignored. Empty files and folders produce no rows.
    """
    dtype = _token_dtype(id_bytes, eod_id)
    blocks, num_blocks = materialize_and_measure(
        list_files(spark, folder, pattern)
        .selectExpr("path", f"length div {id_bytes} AS tokens")
        .where("tokens > 0")
        .selectExpr("*", f"explode(sequence(0, tokens - 1, {block_tokens})) AS first")
        .selectExpr(
            "*",
            f"least(tokens - first, {block_tokens}) AS size",
            "first + size = tokens AS is_last",
        )
    )
    num_partitions = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    block_summaries = materialize(
        _scan_blocks(blocks.repartition(num_partitions), dtype, eod_id)
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_summaries.select(
        "path",
        "last",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "earlier_documents"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias(
            "earlier_end"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("earlier_end")), 1, F.size("ends")
    )
    return (
        block_summaries.join(block_offsets, ["path", "last"])
        .withColumn("previous", previous_ends)
        .select(
            "path",
            "last",
            "cut_off",
            "earlier_documents",
            F.posexplode(F.arrays_zip("previous", "ends")),
        )
        .withColumn(
            "terminated", ~(F.col("cut_off") & (F.col("col.ends") == F.col("last")))
        )
        .selectExpr(
            "path",
            "earlier_documents + pos AS position",
            "col.previous + 1 AS start",
            "col.ends - col.previous - int(terminated) AS n_tokens",
            "terminated",
        )
    )
