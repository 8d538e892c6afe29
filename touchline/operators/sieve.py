"""Bloom filter prefiltering to keep unmatched rows out of a join's shuffle.

When neither side of a join can be broadcast, Spark shuffles both in full, even though most sessions match no buyer and
most stored rows match no incoming row. A Bloom filter of one side's join keys takes two bytes per key, so it can be
broadcast for much larger inputs. It has no false negatives, and the subsequent join is exact.
"""

import math
import operator
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.slices import Slices
from touchline.session import may_need_shuffle
from touchline.sources.folders import materialize

# A key sets one bit in each word of its block. At this load the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 24
_MAX_BYTES = 32 * 2**20


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, `{key}`), {6 * word_index}) & 63))"
    )


@dataclass(frozen=True)
class Sieve:
    """A split-block Bloom filter over join keys (Putze et al., 2007).

    Attributes:
        key: The column to filter on.
        blocks: The number of blocks.
        words: The index and words of each non-empty block. If None, every row passes the filter.
    """

    key: str
    blocks: int = 0
    words: DataFrame | None = None

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: str, num_keys: int, max_bytes: int = _MAX_BYTES
    ) -> "Sieve":
        """Build a filter for about ``num_keys`` keys. Hitting the ``max_bytes`` cap raises the false positive rate."""
        num_blocks = max(
            min(math.ceil(num_keys / _KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES), 1
        )
        block_col = f"block_{uuid.uuid4().hex}"
        word_aggs = (
            F.bit_or(_bit_mask(key, i)).alias(f"{block_col}_{i}")
            for i in range(_WORDS_PER_BLOCK)
        )
        return cls(
            key,
            num_blocks,
            materialize(
                keys_df.groupBy(_block_index(key, num_blocks).alias(block_col)).agg(
                    *word_aggs
                )
            ),
        )

    @classmethod
    def for_join(cls, df: DataFrame, other: DataFrame, key: str) -> "Sieve":
        """Build a filter on the keys of ``other``, or a no-op one if either side is small or the key types differ."""
        if (
            not may_need_shuffle(df, other)
            or df.select(key).dtypes != other.select(key).dtypes
        ):
            return cls(key)
        return cls.of(other, key, other.agg(F.approx_count_distinct(key)).first()[0])

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches (including null keys), without a shuffle."""
        if self.words is None:
            return df, df.limit(0)
        block_col, *word_cols = self.words.columns
        joined_df = df.join(
            F.broadcast(self.words),
            _block_index(self.key, self.blocks) == F.col(block_col),
            "left",
        )
        masks = {name: _bit_mask(self.key, i) for i, name in enumerate(word_cols)}
        bit_checks = (
            F.col(name).bitwiseAND(mask).eqNullSafe(mask)
            for name, mask in masks.items()
        )
        may_match = reduce(operator.and_, bit_checks, F.col(self.key).isNotNull())
        return joined_df.where(may_match).drop(block_col, *word_cols), joined_df.where(
            ~may_match
        ).drop(block_col, *word_cols)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.divide(df)[0]


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows with a matching key in ``other``, allowing false positives if that avoids a shuffle."""
    keys_df = other.select(key)
    if may_need_shuffle(df, keys_df):
        return Sieve.for_join(df, keys_df, key).keep(df)
    return df.join(keys_df, key, "left_semi").select(df.columns)


def bloom_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join, shuffling only the rows that may match.

    ``df`` is Bloom-filtered on the first column of ``on``. If that column may be skewed, set ``spread_by`` to the
    column to derive a salt from, so that the rows of a hot key are distributed across tasks.
    """
    if not may_need_shuffle(df, other):
        return df.join(other, list(on), how)
    bloom_filter = Sieve.for_join(df, other, on[0])
    salt_cols = []
    candidate_df, unmatched_df = bloom_filter.divide(df)
    if spread_by:
        candidate_df, other, salt_cols = Slices.find(
            on[0], [spread_by], df, prepare=bloom_filter.keep
        ).salted(candidate_df, other, "salt")
    joined_df = candidate_df.join(other, [*on, *salt_cols], how).drop(*salt_cols)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
