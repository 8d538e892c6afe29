"""Catalog registration, which exposes stored tables to Spark SQL and any tool that shares the metastore."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from touchline.sources.schemas import TableSpec


def register_tables(
    spark: SparkSession, database: str, folder: str, specs: Iterable[TableSpec]
) -> None:
    """Register the Parquet tables in a folder as external tables, refreshing any that are already registered."""
    location = folder.replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_catalog'"
    )
    for spec in specs:
        table_name = f"`{database}`.{spec.name}"
        if spark.catalog.tableExists(table_name):
            spark.catalog.refreshTable(table_name)
        else:
            storage_clause = (
                f"OPTIONS (recursiveFileLookup true) LOCATION '{location}/{spec.name}'"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) USING parquet {storage_clause}"
            )
