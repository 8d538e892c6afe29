"""Data quality checks for unique keys, required columns and valid timestamps, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import is_valid_date, is_valid_time
from touchline.sources.folders import materialize
from touchline.sources.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when a source table has duplicate keys or nulls in required columns."""


def _is_incomplete(spec: TableSpec) -> str:
    return " OR ".join(f"{name} IS NULL" for name in spec.required)


def _has_invalid_time(spec: TableSpec) -> str:
    date, time = spec.clock
    return f"({is_valid_date(date)} AND {is_valid_time(time)}) IS NOT true"


def count_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the ``violations`` per source table, rule and column, including zero counts.

    ``not_null`` counts the nulls in a required column, ``duplicate_keys`` the key values that occur more than once and
    ``surplus_rows`` their rows beyond the first. Only the key column is shuffled, and Parquet statistics let
    the null check skip row groups without nulls.
    """
    return reduce(
        DataFrame.union,
        (_count_table_violations(df, spec) for spec, df in tables.items()),
    )


def _count_table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    def count_by_rule(
        violations: DataFrame, checks: list[tuple[str, str, str]]
    ) -> DataFrame:
        values = ", ".join(
            f"'{spec.name}', '{rule}', '{column}', {count_expr}"
            for rule, column, count_expr in checks
        )
        return violations.selectExpr(
            f"stack({len(checks)}, {values}) AS (table_name, rule, column_name, violations)"
        )

    (key,) = spec.key
    incomplete = df.where(_is_incomplete(spec))
    duplicate_keys = (
        df.where(f"{key} IS NOT NULL").groupBy(key).count().where("count > 1")
    )
    null_checks = [
        ("not_null", name, f"count_if({name} IS NULL)") for name in spec.required
    ]
    duplicate_checks = [
        ("duplicate_keys", key, "count(*)"),
        ("surplus_rows", key, "coalesce(sum(count - 1), 0)"),
    ]
    return count_by_rule(incomplete, null_checks).union(
        count_by_rule(duplicate_keys, duplicate_checks)
    )


def require_constraints(tables: Mapping[TableSpec, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any source table has duplicate keys or nulls in required columns."""
    failures = count_violations(tables).where("violations > 0").collect()
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{table}.{column}: {count} {rule}"
                for table, rule, column, count in failures
            )
        )


def rows_without_valid_time(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``table_name``, ``row_key``, ``date`` and ``time`` of rows with an invalid date or time.

    These rows are excluded from all journeys.
    """
    date, time = spec.clock
    invalid = df.where(_has_invalid_time(spec))
    return invalid.selectExpr(
        f"'{spec.name}' AS table_name",
        f"{spec.key[0]} AS row_key",
        f"{date} AS date",
        f"{time} AS time",
    )


def find_candidate_violations(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return supersets of the rows that violate a constraint and of the rows with an invalid timestamp.

    The second result has at least the key, date and time columns. A single scan checks for both duplicate keys and
    invalid timestamps. The full table is returned only if it has duplicate keys.
    """
    (key,), (date, time) = spec.key, spec.clock
    flagged = df.selectExpr(
        key, f"if({_has_invalid_time(spec)}, struct({date}, {time}), NULL) AS untimed"
    )
    per_key = flagged.groupBy(key).agg(
        F.count("*").alias("copies"), F.first("untimed").alias("untimed")
    )
    violations = materialize(per_key.where("copies > 1 OR untimed IS NOT NULL"))
    if not violations.where("copies > 1").isEmpty():
        return df, df
    return df.where(_is_incomplete(spec)), violations.select(key, "untimed.*")
