"""Test that each query matches its SQL definition, if it has one, and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_example_data_dir, connect_duckdb
from touchline.definitions import discover_queries, load_sql_definitions

QUERIES = discover_queries()
STATEMENTS = load_sql_definitions()
CASES = [
    *(("example", name) for name in STATEMENTS),
    *(("awkward", name) for name in STATEMENTS),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "example": get_example_data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, slicing_spark, folders):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(data: str, name: str) -> pa.Table:
        return QUERIES[name](
            slicing_spark if data == "awkward" else spark, folders[data]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(results, folders, data, name):
    actual = results[data, name].result()
    if name not in STATEMENTS:
        assert actual.num_rows == 0
        return
    expected = connect_duckdb(folders[data]).sql(STATEMENTS[name]).to_arrow_table()
    assert data == "empty" or expected.num_rows > 0
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
