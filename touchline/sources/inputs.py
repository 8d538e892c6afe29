"""Input readers. Each input table is stored in the data directory as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.schemas import SOURCE_TABLES, TableSpec


class Sources(NamedTuple):
    """The three source tables used to compute attribution."""

    sessions: DataFrame
    conversions: DataFrame
    costs: DataFrame


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


def read_inputs(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_input(spark, data_dir, spec) for spec in specs]


def read_json_arrays(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read files that each contain a JSON array, as pandas and many services write. Fails on malformed records."""
    return spark.read.json(path, spec.ddl, multiLine=True, mode="FAILFAST")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the sessions, conversions and costs tables from a data directory."""
    return Sources(*read_inputs(spark, data_dir, *SOURCE_TABLES))
