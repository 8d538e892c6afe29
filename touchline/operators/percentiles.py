"""Exact percentiles of large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 10


def exact_percentiles(
    df: DataFrame, group_keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of a non-null integer column, returning one row per group with columns such as ``p50``.

    Uses the nearest-rank method: percentile p of n ascending values is the one at 1-based position ceil(p * n / 100).
    To avoid sorting an entire group, counts per bucket of adjacent values locate each position, and only the
    distinct values in that bucket are ranked.
    """
    counts = (
        df.groupBy(*group_keys, column)
        .count()
        .withColumn("bucket", F.shiftright(column, _BUCKET_BITS))
    )
    group_window = Window.partitionBy(*group_keys)
    buckets = counts.groupBy(*group_keys, "bucket").agg(
        F.sum("count").alias("inside"),
        (
            F.sum(F.sum("count")).over(group_window.orderBy("bucket")) - F.sum("count")
        ).alias("below"),
        F.sum(F.sum("count")).over(group_window).alias("total"),
    )
    target_buckets = (
        buckets.withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("position", F.expr("(percent * total + 99) div 100 - below"))
        .where("position BETWEEN 1 AND inside")
    )
    reaches_rank = F.sum("count").over(
        Window.partitionBy(*group_keys, "percent").orderBy(column)
    ) >= F.col("position")
    ranked = (
        counts.join(target_buckets, [*group_keys, "bucket"])
        .withColumn("reached", reaches_rank)
        .where("reached")
    )
    return ranked.groupBy(*group_keys).agg(
        *(F.expr(f"min(if(percent = {p}, {column}, NULL)) AS p{p}") for p in percents)
    )
