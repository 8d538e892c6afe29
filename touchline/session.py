"""SparkSession setup, size estimation and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_MIN_SPLIT_BYTES = 4 * 2**20
_UNKNOWN_SIZE = 2**56


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned SparkSession. The defaults only affect performance, so any other session also works."""
    spark = (
        SparkSession.builder.appName("touchline")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based only on file sizes and is very large when unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, excluding inputs of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def may_need_shuffle(rows: DataFrame, other: DataFrame) -> bool:
    """Return True if neither join side is certain to be broadcast, leaving headroom for columns added later."""
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(
        2 * estimated_bytes(side) > broadcast_threshold for side in (other, rows)
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to scan on all cores; return larger inputs unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimated_bytes(rows) < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Failures are raised after all finish."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
