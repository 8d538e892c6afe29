"""Skew-aware window aggregates and joins.

A placeholder user id can account for a third of all sessions, which a plain window or join would send to one task.
Such a *hot* key is range-partitioned into slices. Windows run within each slice, and one partial aggregate per slice
is used to combine results across slices. Other keys are not split and incur no overhead.

Split points affect only how work is distributed: every row is processed and results are exact for any split points.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchline.session import estimated_bytes
from touchline.sources.folders import materialize

SLICE_COLUMN = "slice"
ROWS_PER_SLICE_CONF = "spark.touchline.rowsPerSlice"
MIN_BYTES_TO_SLICE_CONF = "spark.touchline.minBytesToSlice"
MIN_SPLIT_POINTS_PER_HOT_KEY = 5
MAX_SPLIT_POINTS = 50_000

_DEFAULTS = {ROWS_PER_SLICE_CONF: 25_000, MIN_BYTES_TO_SLICE_CONF: 16 * 2**20}


class Measure(NamedTuple):
    """A SQL aggregate ``function`` of a ``value``, with a SQL template to ``combine`` two partial aggregates."""

    function: str
    value: str
    combine: str

    @property
    def sql(self) -> str:
        """The aggregate expression, for use in a GROUP BY or over a window."""
        return f"{self.function}({self.value})"


def sum_of(value: str, where: str = "true") -> Measure:
    """Build a measure that sums ``value`` over the rows matching ``where``, yielding 0 if none match."""
    return Measure("sum", f"if({where}, {value}, 0)", "coalesce({0} + {1}, {0}, {1})")


def count_of(where: str = "true") -> Measure:
    """Build a measure that counts the rows matching ``where``."""
    return sum_of("1", where)


def min_of(value: str, where: str = "true") -> Measure:
    """Build a measure for the minimum of ``value`` over the rows matching ``where``."""
    return Measure("min", f"if({where}, {value}, NULL)", "least({0}, {1})")


def max_of(value: str, where: str = "true") -> Measure:
    """Build a measure for the maximum of ``value`` over the rows matching ``where``."""
    return Measure("max", f"if({where}, {value}, NULL)", "greatest({0}, {1})")


def xor_of(value: str, where: str = "true") -> Measure:
    """Build a measure for the bitwise XOR of ``value`` over the rows matching ``where``."""
    return Measure(
        "bit_xor", f"if({where}, {value}, 0)", "coalesce({0} ^ {1}, {0}, {1})"
    )


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _hot_key_share_threshold(inputs: Sequence[DataFrame]) -> float:
    return _get_int_conf(inputs[0].sparkSession, MIN_BYTES_TO_SLICE_CONF) / max(
        sum(map(estimated_bytes, inputs)), 1
    )


def may_have_hot_keys(*inputs: DataFrame) -> bool:
    """Return whether the inputs are large enough for any key to qualify as hot."""
    return _hot_key_share_threshold(inputs) <= 1


@dataclass(frozen=True)
class Slices:
    """Split points that range-partition hot keys into slices.

    Attributes:
        key: The grouping column.
        order: The non-null sort columns within a key; the last is an id.
        cuts: The ``(key, *order)`` split points that each start a slice, ascending; at most ``MAX_SPLIT_POINTS``.
    """

    key: str
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()

    @classmethod
    def find(
        cls,
        key: str,
        order: Sequence[str],
        *inputs: DataFrame,
        prepare: Callable[..., DataFrame] = lambda df: df,
    ) -> "Slices":
        """Sample the inputs as a range partitioner does, and use the sampled rows of hot keys as split points.

        A key is hot if its share of the inputs exceeds both the ``MIN_BYTES_TO_SLICE_CONF`` setting and the average
        per task, so small inputs are not scanned at all. The sample is capped at ``MAX_SPLIT_POINTS`` rows.

        Args:
            key: The string column to group by.
            order: The sort columns within a key.
            inputs: The source DataFrames.
            prepare: A row-wise transformation from the inputs to the rows to split. Applied only to the sample.
        """
        spark = inputs[0].sparkSession
        min_hot_share = _hot_key_share_threshold(inputs)
        if min_hot_share > 1:
            return cls(key, tuple(order))
        samples = (
            df.sample(1 / _get_int_conf(spark, ROWS_PER_SLICE_CONF), seed=0)
            for df in inputs
        )
        candidate_df = prepare(*samples).select(key, *order)
        sampled_rows = (
            candidate_df.dropna()
            .repartition(8)
            .orderBy(F.xxhash64(key, *order))
            .limit(MAX_SPLIT_POINTS)
            .collect()
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        key_counts = Counter(row[key] for row in sampled_rows)
        min_hot_count = max(
            MIN_SPLIT_POINTS_PER_HOT_KEY,
            len(sampled_rows) * min_hot_share,
            len(sampled_rows) / num_tasks,
        )
        split_points = {
            tuple(row) for row in sampled_rows if key_counts[row[key]] >= min_hot_count
        }
        return cls(key, tuple(order), tuple(sorted(split_points)))

    @property
    def label_columns(self) -> list[str]:
        """The columns added by ``label``; empty if there are no hot keys."""
        return [SLICE_COLUMN] if self.cuts else []

    def label(self, df: DataFrame) -> DataFrame:
        """Add the slice index required by ``running`` and ``totals``.

        The index is the number of split points at or before the row for hot keys, and 0 for all other keys.
        """
        if not self.cuts:
            return df
        columns = [self.key, *self.order]
        point_schema = df.select(*columns).schema.toNullable()
        df = df.withColumns(
            {
                "place": F.when(self._is_hot(), F.struct(*columns).cast(point_schema)),
                "found": F.lit(0),
            }
        )
        # Binary search that resolves one bit of the slice index per projection, so that it stays within codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = [
                dict(zip(columns, point, strict=True))
                for point in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            ]
            pivot = F.get(
                F.from_json(F.lit(json.dumps(pivots)), ArrayType(point_schema)), "found"
            )
            df = df.withColumn(
                "found",
                F.col("found") * 2 + F.when(F.col("place") >= pivot, 1).otherwise(0),
            )
        # explode stops the optimizer from inlining the steps into a join key, which would double in size per step.
        return df.withColumn(SLICE_COLUMN, F.explode(F.array("found"))).drop(
            "place", "found"
        )

    def salted(
        self, skewed_df: DataFrame, other: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys of ``skewed_df`` and replicate the matching rows of ``other`` once per salt value.

        Returns both sides and the columns to add to the join key, which are empty if there are no hot keys.
        """
        if not self.cuts:
            return skewed_df, other, []
        buckets_by_key = F.from_json(
            F.lit(json.dumps(self._cuts_per_key())), "map<string, int>"
        )
        num_buckets = F.coalesce(
            F.when(self._is_hot(), buckets_by_key[F.col(self.key)]), F.lit(1)
        )
        return (
            skewed_df.withColumn(
                salt_col,
                F.coalesce(F.pmod(F.hash(self.order[-1]), num_buckets), F.lit(0)),
            ),
            other.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
            ),
            [salt_col],
        )

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left or semi join on the key, salting hot keys in ``df`` and replicating them in ``other``."""
        df, other, salt_cols = self.salted(df, other, "salt")
        return df.join(other, [self.key, *salt_cols], how).drop(*salt_cols)

    def join_both_hot(
        self, df: DataFrame, other: DataFrame, other_slices: "Slices"
    ) -> DataFrame:
        """Run a salted inner join where either side may be skewed. Keys hot on both are salted in two dimensions."""
        df, other, salt_cols = self.salted(df, other, "salt")
        other, df, other_salt_cols = other_slices.salted(other, df, "other_salt")
        return df.join(other, [self.key, *salt_cols, *other_salt_cols]).drop(
            *salt_cols, *other_salt_cols
        )

    def running(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        *,
        per: Sequence[str] = (),
        reverse: bool = False,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running aggregates within each group.

        Args:
            df: A DataFrame with the slice index added by ``label``.
            measures: The aggregates to add, keyed by output column name.
            per: The grouping columns, defaulting to the key. A group must not span multiple keys.
            reverse: Whether to accumulate in descending order.
            inclusive: Whether the frame includes the current row. If not, a group's first row gets nulls.
        """
        group_cols = per or [self.key]
        direction = " DESC" if reverse else ""
        sort_cols = [
            column for column in self.order if column not in group_cols
        ] or self.order
        order_by = ", ".join(column + direction for column in sort_cols)
        exclusive_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        frame = (
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
            if inclusive
            else exclusive_frame
        )
        result_df = self._within_slices(
            df, measures, group_cols, f"ORDER BY {order_by} {frame}"
        )
        if not self.cuts:
            return result_df
        prefix_df = self._across_slices(
            df,
            measures,
            group_cols,
            f"ORDER BY {SLICE_COLUMN}{direction} {exclusive_frame}",
        )
        combined = {
            name: F.expr(measure.combine.format(name, f"across.{name}"))
            for name, measure in measures.items()
        }
        return (
            result_df.join(prefix_df, [*group_cols, SLICE_COLUMN], "left")
            .withColumns(combined)
            .drop("across")
        )

    def totals(
        self, df: DataFrame, measures: Mapping[str, Measure], *, per: Sequence[str] = ()
    ) -> DataFrame:
        """Add aggregates over each row's entire group. See ``running`` for the arguments."""
        group_cols = per or [self.key]
        result_df = self._within_slices(df, measures, group_cols)
        if not self.cuts:
            return result_df
        hot_totals_df = self._across_slices(df, measures, group_cols)
        total_cols = {name: F.coalesce(f"across.{name}", name) for name in measures}
        return (
            result_df.join(hot_totals_df, [*group_cols, SLICE_COLUMN], "left")
            .withColumns(total_cols)
            .drop("across")
        )

    def _cuts_per_key(self) -> Counter:
        return Counter(key for key, *_ in self.cuts)

    def _is_hot(self) -> Column:
        return F.col(self.key).isin(list(self._cuts_per_key()))

    def _within_slices(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        group_cols: Sequence[str],
        frame: str = "",
    ) -> DataFrame:
        # Put sort columns last so that a per-instant window reuses the sort of a window over the whole slice.
        partition_cols = sorted(
            [*group_cols, *self.label_columns], key=lambda column: column in self.order
        )
        window = f"OVER (PARTITION BY {', '.join(partition_cols)} {frame})"
        return df.withColumns(
            {
                name: F.expr(f"{measure.sql} {window}")
                for name, measure in measures.items()
            }
        )

    def _across_slices(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        group_cols: Sequence[str],
        frame: str = "",
    ) -> DataFrame:
        """Return one row per slice of each hot group, with the measures aggregated over the slices in its frame.

        The result is materialized because each window chained onto this one would otherwise double the query plan.
        """
        window = f"OVER (PARTITION BY {', '.join(group_cols)} {frame})"
        aggs_sql = ", ".join(
            f"{measure.function}({measure.sql}) {window} AS {name}"
            for name, measure in measures.items()
        )
        return materialize(
            df.where(self._is_hot())
            .groupBy(*group_cols, SLICE_COLUMN)
            .agg(F.expr(f"struct({aggs_sql}) AS across"))
        )
