"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.definitions import with_shared_ctes
from touchline.sources.schemas import INPUT_TABLES, MARKET_TABLES, TableSpec

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_example_data_dir(scale: str) -> str:
    """Return the example data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_input_tables(
    path: Path, tables: Mapping[TableSpec, Iterable[Sequence]]
) -> str:
    """Write the input tables as Parquet and return their directory. Tables not provided are written empty."""
    path.mkdir(exist_ok=True)
    for spec in (*INPUT_TABLES, *MARKET_TABLES):
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, [])), path / f"{spec.name}.parquet"
        )
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in (*INPUT_TABLES, *MARKET_TABLES):
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection


def select(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in ``data_dir``, with the shared CTEs available."""
    return connect_duckdb(data_dir).execute(with_shared_ctes(query))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values and then by their rounded float values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def close(left: object, right: object, tolerance: float = 1e-9) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
