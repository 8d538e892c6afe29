"""Discovery of the queries that run on a data directory, and of their reference SQL definitions.

The reference SQL is written for DuckDB and lives in the ``sql`` directories next to the query modules. It enumerates
every journey and is not designed to scale, which keeps it independent of the Spark implementation. The tests validate
the Spark jobs against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = ("plans", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return every public function whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE / package)], f"touchline.{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module.name
                    and required == ["spark", "data_dir"]
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs, such as ``journeys`` and ``scores``, to a query."""
    return f"{(_PACKAGE / 'operators' / 'shared_relations.sql').read_text()}SELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference SQL by query name. It expects each input table as a view of the same name."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
