"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """In local mode, add the library root to the workers' ``PYTHONPATH`` so it imports even when not installed."""
    sc = spark.sparkContext
    root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in existing_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Arrow buffers grow by doubling and batches slightly exceed the limit, so the limit is set between powers of two.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "3m")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    configure_worker_pythonpath(spark)
    limit_arrow_batch_size(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
