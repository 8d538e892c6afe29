"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import SLICE_BYTES, text_slices
from touchline.sources.folders import materialize_with_aggregates

MAX_BROADCAST_BYTES_KEY = "spark.touchline.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20


def sanitize_utf8(column: Column | str) -> Column:
    """Cast a column to string, substituting the Unicode replacement character for invalid UTF-8 bytes."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to size-bounded batches of texts, never splitting a text."""

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return lambda text: apply_in_slices(sanitize_utf8(text))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each batch."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )


def materialize_and_measure(
    df: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum ``measure`` in the same pass. Counts rows by default."""
    materialized, (total,) = materialize_with_aggregates(
        df, F.sum(F.lit(1) if measure is None else measure)
    )
    return materialized, total or 0


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the session's limit, in bytes, on the data that an operator may broadcast."""
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, evenly distributed bucket id in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
