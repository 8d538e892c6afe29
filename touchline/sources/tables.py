"""Warehouse tables, stored at fixed paths as plain folders of Parquet or JSON files that any tool can read.

An in-place overwrite deletes the old data before the new data exists, so writes are staged and then committed by
renaming. Large tables are hash-partitioned into shards, and a change rewrites only the affected shards.
Only one job may use a warehouse at a time.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sieve import Sieve, bloom_join
from touchline.session import input_bytes, may_need_shuffle
from touchline.sources.catalog import register_tables
from touchline.sources.folders import (
    COMPRESSION_OPTIONS,
    Folder,
    materialize,
    create_scratch_folder,
)
from touchline.sources.inputs import Sources
from touchline.sources.schemas import CORE_TABLES, SOURCE_TABLES, TableSpec
from touchline.sources.switch import WRITES, StagedWrite, finish_pending_commits

SHARDS_CONF = "spark.touchline.shards"

_SHARD_COLUMN_PREFIX = "shard_of_"
_VERSION_MARKER = "_version"
_MAX_PUSHDOWN_VALUES = 1_000
_FORMAT_OPTIONS = {
    "parquet": COMPRESSION_OPTIONS,
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}


def _choose_shard_count(rows: DataFrame) -> int:
    """Return the configured shard count, or scale it with the square root of input size (100 TB: 40,000 x 2.5 GB)."""
    return int(
        rows.sparkSession.conf.get(SHARDS_CONF, None)
        or max(math.isqrt(input_bytes(rows) // 2**16), 1)
    )


def _shard_column(spec: TableSpec, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(spec.shard_by), num_shards).alias(
        f"{_SHARD_COLUMN_PREFIX}{num_shards}"
    )


def _load(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.load(
        path, spec.file_format, spec.ddl, **_FORMAT_OPTIONS[spec.file_format]
    )


class Table:
    """A warehouse table. As with any overwrite, a write invalidates DataFrames previously read from it."""

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.warehouse, self.spec = warehouse, spec
        self.path = f"{warehouse.path}/{spec.name}"

    def stamp(self) -> list[str]:
        """Return the table's version followed by the input versions it was built from; empty if it does not exist."""
        root = self.warehouse.root
        marker = f"{self.spec.name}/{_VERSION_MARKER}"
        return (
            root.read_text(marker).split(",")
            if root.holds(marker)
            else ["unstamped"] * root.holds(self.spec.name)
        )

    @property
    def version(self) -> str:
        """An identifier that changes on every write, or an empty string if the table does not exist."""
        return next(iter(self.stamp()), "")

    @property
    def shard_count(self) -> int:
        """The number of shards, parsed from the partition folder names."""
        names = (
            name
            for name in self.warehouse.root.names(self.spec.name)
            if name.startswith(_SHARD_COLUMN_PREFIX)
        )
        return int(
            next(names, "1").removeprefix(_SHARD_COLUMN_PREFIX).partition("=")[0]
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.columns.items()
        )
        return self.warehouse.spark.range(1).selectExpr(*columns).limit(0)

    def read(self, shards: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given shards."""
        if shards == [] or not self.warehouse.root.holds(self.spec.name):
            return self.no_rows()
        rows = _load(self.warehouse.spark, self.path, self.spec)
        if shards and len(shards) < (num_shards := self.shard_count):
            rows = rows.where(
                f"{_SHARD_COLUMN_PREFIX}{num_shards} IN ({', '.join(map(str, shards))})"
            )
        return rows.select(*self.spec.columns)

    def shards_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct shard IDs that the given rows hash to."""
        if (num_shards := self.shard_count) == 1:
            return [] if rows.isEmpty() else [0]
        return [
            shard
            for (shard,) in rows.select(_shard_column(self.spec, num_shards))
            .distinct()
            .collect()
        ]

    def near(self, lookup_df: DataFrame, column: str) -> DataFrame:
        """Read a superset of the rows matching ``lookup_df`` on ``column``, pruning files where the layout allows."""
        if self.shard_count == 1:
            return self.read()
        if column == self.spec.shard_by:
            return self.read(self.shards_of(lookup_df))
        values = [
            value
            for (value,) in lookup_df.select(column).take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        return (
            self.read().where(F.col(column).isin(values))
            if len(values) <= _MAX_PUSHDOWN_VALUES
            else self.read()
        )

    def with_keys(self, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows matching ``keys``. Unless ``exact``, false positives may be included to avoid a shuffle."""
        key_cols = list(self.spec.key)
        rows = self.near(
            keys, self.spec.shard_by if self.spec.shard_by in key_cols else key_cols[0]
        )
        keys = keys.select(key_cols)
        if not exact and may_need_shuffle(rows, keys):
            return Sieve.for_join(rows, keys, key_cols[0]).keep(rows)
        return bloom_join(
            rows, keys, key_cols, "left_semi", self.spec.spread_by
        ).select(*self.spec.columns)

    def change(self, rows: DataFrame, keys: DataFrame | None = None) -> "Change":
        """Build a change set that upserts ``rows``. To also delete rows, pass all ``keys`` to replace or delete."""
        after = materialize(rows.select(*self.spec.columns), COMPRESSION_OPTIONS)
        return Change(
            self,
            materialize(
                self.with_keys(after if keys is None else keys), COMPRESSION_OPTIONS
            ),
            after,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        with self.warehouse.update() as txn:
            txn.replace(self.spec, rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unsharded table without rewriting existing files."""
        with self.warehouse.update() as txn:
            txn.append(self.spec, rows)

    def upsert(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert rows by key, creating the table if needed. See ``change`` for the meaning of ``keys``."""
        with self.warehouse.update() as txn:
            if self.version:
                txn.apply(self.change(rows, keys))
            else:
                txn.replace(self.spec, rows)


class Change(NamedTuple):
    """A pending change set for a table: the ``before`` and ``after`` rows of the affected keys."""

    table: Table
    before: DataFrame
    after: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The union of the old and new versions of the changed rows."""
        return self.before.unionByName(self.after)

    def applied_to(self, rows: DataFrame) -> DataFrame:
        """Apply the change to a subset of the table: drop the replaced rows and add all ``after`` rows."""
        spec = self.table.spec
        replaced_keys = self.before.select(*spec.key)
        if spec.spread_by:
            replaced_keys = materialize(replaced_keys.distinct())
        unchanged_df = bloom_join(
            rows, replaced_keys, spec.key, "left_anti", spec.spread_by
        )
        return unchanged_df.select(rows.columns).unionByName(self.after)

    def around(
        self, keys: DataFrame, exact: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``with_keys`` rows before and after the change. ``keys`` must include every changed key."""
        rows = materialize(self.table.with_keys(keys, exact), COMPRESSION_OPTIONS)
        return rows, self.applied_to(rows)


def _shard_count_for_rewrite(change: Change) -> int:
    """Choose the shard count for a change that rewrites the whole table.

    Sharding needs a full shuffle, so unless a count is configured, it is deferred until a change would skip a shard.
    """
    table = change.table
    num_shards = (
        _choose_shard_count(table.read().unionByName(change.after))
        if table.spec.shard_by
        else 1
    )
    can_defer = (
        num_shards > 1
        and table.version
        and table.shard_count == 1
        and not table.warehouse.spark.conf.get(SHARDS_CONF, "")
    )
    return (
        1
        if can_defer
        and change.touched.select(_shard_column(table.spec, num_shards))
        .distinct()
        .count()
        == num_shards
        else num_shards
    )


class Transaction:
    """A group of table writes that are committed together. Each table may be written at most once."""

    def __init__(self, warehouse: "Warehouse"):
        self._warehouse = warehouse
        self.write = StagedWrite(warehouse.root)
        self._paths: list[str] = []
        self._inputs: dict[TableSpec, Sequence[TableSpec]] = {}

    def replace(
        self,
        spec: TableSpec,
        rows: DataFrame,
        inputs: Sequence[TableSpec] = (),
        num_shards: int | None = None,
    ) -> DataFrame:
        """Stage a table overwrite, recording any upstream ``inputs``, and return the staged rows for reuse."""
        path = self._save(
            spec,
            rows,
            num_shards or (_choose_shard_count(rows) if spec.shard_by else 1),
        )
        self._paths.append(spec.name)
        self._inputs[spec] = inputs
        return _load(rows.sparkSession, path, spec).select(*spec.columns)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Stage new files to append to a table."""
        self._save(spec, rows, 1)
        self._swap_entries(
            spec, self._warehouse.root.names(f"{self.write.new}/{spec.name}"), ()
        )

    def apply(self, change: Change, inputs: Sequence[TableSpec] = ()) -> None:
        """Rewrite the affected shards, or the whole table if all are affected or it has outgrown its shard count."""
        table, spec = change.table, change.table.spec
        num_shards = table.shard_count
        shards = table.shards_of(change.touched)
        if (
            not table.version
            or len(shards) == num_shards
            or spec.shard_by
            and _choose_shard_count(table.read()) >= 2 * num_shards
        ):
            self.replace(
                spec,
                change.applied_to(table.read()),
                inputs,
                _shard_count_for_rewrite(change),
            )
        elif shards or inputs:
            if shards:
                self._save(spec, change.applied_to(table.read(shards)), num_shards)
            self._swap_entries(
                spec,
                [f"{_SHARD_COLUMN_PREFIX}{num_shards}={shard}" for shard in shards],
                inputs,
            )

    def _swap_entries(
        self, spec: TableSpec, entries: Sequence[str], inputs: Sequence[TableSpec]
    ) -> None:
        self._paths.extend(
            [f"{spec.name}/{entry}" for entry in (*entries, _VERSION_MARKER)]
        )
        self._inputs[spec] = inputs

    def _save(self, spec: TableSpec, rows: DataFrame, num_shards: int) -> str:
        rows = rows.select(*spec.columns)
        options = dict(_FORMAT_OPTIONS[spec.file_format])
        partition_cols = []
        if spec.gzipped:
            options["compression"] = "gzip"
        if num_shards > 1:
            if spec.shard_by not in spec.key:
                # A key can be in any shard, so write Bloom filters to let lookups skip files that do not contain it.
                expected_ndv = min(input_bytes(rows) // 8 // num_shards + 1_000, 2**23)
                options[f"parquet.bloom.filter.expected.ndv#{spec.key[0]}"] = (
                    expected_ndv
                )
                options["parquet.bloom.filter.max.bytes"] = 2**24
            partition_cols = [f"{_SHARD_COLUMN_PREFIX}{num_shards}"]
            rows = rows.select("*", _shard_column(spec, num_shards)).hint(
                "rebalance", *partition_cols
            )
            rows = rows.sortWithinPartitions(*partition_cols, *(spec.clock or ())[:1])
        path = f"{self._warehouse.path}/{self.write.new}/{spec.name}"
        rows.write.options(**options).save(
            path, spec.file_format, partitionBy=partition_cols or None
        )
        return path

    def commit(self) -> None:
        """Write version markers, commit the staged files and update the catalog if needed."""
        warehouse, write = self._warehouse, self.write
        previous_versions = {
            spec.name: warehouse[spec].version for spec in self._inputs
        }
        for spec, inputs in self._inputs.items():
            versions = (
                write.name if s.name in previous_versions else warehouse[s].version
                for s in (spec, *inputs)
            )
            warehouse.root.write_text(
                f"{write.new}/{spec.name}/{_VERSION_MARKER}", ",".join(versions)
            )
        if previous_versions:
            write.switch_in(self._paths, previous_versions)
        if warehouse.database and any(
            spec.name in previous_versions for spec in CORE_TABLES
        ):
            existing_specs = [
                spec for spec in CORE_TABLES if warehouse.root.holds(spec.name)
            ]
            register_tables(
                warehouse.spark,
                warehouse.database,
                warehouse.root.create(),
                existing_specs,
            )


class Warehouse:
    """A folder with one subfolder per table. If ``database`` is set, the core tables are registered in the catalog."""

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database
        self.root = Folder(spark, self.path)

    @classmethod
    def scratch(cls, spark: SparkSession, use_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse for one-off runs, deleted on exit. If ``use_catalog``, give it a database."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"touchline_{uuid.uuid4().hex}" if use_catalog else None,
        )

    def __getitem__(self, spec: TableSpec) -> Table:
        finish_pending_commits(self.root)
        return Table(self, spec)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        txn = Transaction(self)
        try:
            yield txn
        except BaseException:
            txn.write.abandon()
            raise
        txn.commit()

    def sources(self) -> Sources:
        """Read the current sessions, conversions and costs. Raises if the warehouse has not been initialized."""
        missing = [spec.name for spec in SOURCE_TABLES if not self[spec].version]
        if missing:
            raise FileNotFoundError(
                f"{self.path} lacks {', '.join(missing)}; set the warehouse up first."
            )
        return Sources(*(self[spec].read() for spec in SOURCE_TABLES))

    def obsolete_folders(self) -> list[str]:
        """List folders of superseded or uncommitted data from earlier runs, for a retention job to delete."""
        finish_pending_commits(self.root)
        return [f"{self.path}/{WRITES}/{name}" for name in self.root.names(WRITES)]
