"""Join wide rows, such as documents, to a narrow lookup table while shuffling as few of them as possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import get_broadcast_limit
from touchline.operators.sieve import Sieve
from touchline.sources.folders import materialize_with_aggregates


def _estimate_row_bytes(num_columns: int) -> int:
    return 8 * num_columns + 16


def _materialize_lookup(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the materialized DataFrame, its row count and whether it fits within the session's broadcast limit."""
    row_bytes = F.lit(_estimate_row_bytes(len(df.columns)))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    materialized, (row_count, total_bytes) = materialize_with_aggregates(
        df, F.count("*"), F.sum(row_bytes)
    )
    return materialized, row_count, (total_bytes or 0) <= get_broadcast_limit(df)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it fits within the session's broadcast limit."""
    materialized, _, can_broadcast = _materialize_lookup(df)
    return F.broadcast(materialized) if can_broadcast else materialized


def sift(
    df: DataFrame, keys: DataFrame, join_key: str, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``join_key`` may be in ``keys`` and rows that cannot match.

    Uses a split-block Bloom filter (Putze et al., 2007) sized for ``num_keys`` keys. Its size is capped at the
    session's broadcast limit or one block, whichever is larger; beyond that, more keys raise the false positive rate.
    Null keys never match.
    """
    keys = keys.select(
        F.col(join_key).try_cast(df.schema[join_key].dataType).alias(join_key)
    )
    return Sieve.of(keys, join_key, num_keys, get_broadcast_limit(df)).divide(df)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` for an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    Uses a broadcast join if the lookup fits within the session's broadcast limit. Otherwise, a Bloom filter on the
    first column of ``on`` prefilters ``df`` so that only potential matches are shuffled.
    """
    lookup, row_count, can_broadcast = _materialize_lookup(lookup)
    if can_broadcast:
        return df.join(F.broadcast(lookup), list(on), how)
    candidates, unmatched = sift(df, lookup, on[0], row_count)
    joined = candidates.join(lookup, list(on), how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
