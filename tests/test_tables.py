"""Test warehouse tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import make_dataframe, to_sorted_tuples
from touchline.session import run_concurrently
from touchline.sources import switch
from touchline.sources.folders import (
    CHECKPOINT_DIR_CONF,
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from touchline.sources.schemas import TableSpec
from touchline.sources.tables import SHARDS_CONF, Warehouse

PAIRS = TableSpec(
    "pairs", {"key": "string", "value": "int"}, key=("key",), shard_by="key"
)
LOG = TableSpec("log", PAIRS.columns)


@pytest.fixture(params=[1, 50], ids=["whole", "sharded"])
def warehouse(request, spark, tmp_path) -> Warehouse:
    session = spark.newSession()
    session.conf.set(SHARDS_CONF, request.param)
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse):
    return warehouse[PAIRS]


@pytest.fixture
def rows(warehouse):
    return lambda **values: make_dataframe(warehouse.spark, PAIRS, values.items())


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_preserves_existing_rows(table, rows, write):
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(
            rows(a=2, b=3).selectExpr(
                "key", "if(value = 3, raise_error('lost'), value) AS value"
            )
        )
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    getattr(table, write)(rows(a=4))
    assert to_sorted_tuples(table.read()) == [("a", 4)]


def test_upsert_updates_inserts_and_deletes_keys_in_plain_parquet(
    warehouse, table, rows
):
    table.replace(rows(a=1, b=2, c=3))
    table.upsert(rows(a=10, d=40))
    table.upsert(rows(d=41).union(rows(d=42)), keys=rows(b=0, d=0))
    expected = [("a", 10), ("c", 3), ("d", 41), ("d", 42)]
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(pq.read_table(table.path, columns=["key", "value"]))
        == expected
    )
    assert (
        to_sorted_tuples(
            warehouse.spark.read.parquet(table.path).select("key", "value")
        )
        == expected
    )
    assert warehouse.obsolete_folders() == []


@pytest.mark.parametrize("warehouse", [50], indirect=True)
def test_upsert_reads_and_rewrites_only_affected_shards_unless_resharding(
    warehouse, table, rows, capsys
):
    table.replace(rows(a=1, b=2, c=3))
    table.with_keys(rows(a=0)).explain("formatted")
    assert "PartitionFilters: [isnotnull(shard_of_50" in capsys.readouterr().out
    original_files = set(table.read().inputFiles())
    table.upsert(rows(a=10))
    assert (
        len(original_files - set(table.read().inputFiles())) == 1 < len(original_files)
    )
    warehouse.spark.conf.set(SHARDS_CONF, 100)
    table.upsert(rows(b=20))
    assert (table.shard_count, to_sorted_tuples(table.read())) == (
        100,
        [("a", 10), ("b", 20), ("c", 3)],
    )


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_commit_is_atomic_across_tables(
    warehouse, table, rows, monkeypatch, renames
):
    table.replace(rows(a=1, b=2))
    allowed_moves = iter(range(renames))
    original_move = Folder.move

    def move_or_fail(*args) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped"
    ), warehouse.update() as update:
        update.apply(table.change(rows(a=10), keys=rows(a=0, b=0)))
        update.append(LOG, rows(done=1))
        patched.setattr(Folder, "move", move_or_fail)
    reopened = Warehouse(warehouse.spark, warehouse.path)
    actual = [to_sorted_tuples(reopened[spec].read()) for spec in (PAIRS, LOG)]
    assert actual == (
        [[("a", 10)], [("done", 1)]] if renames else [[("a", 1), ("b", 2)], []]
    )


def test_files_from_previous_run_are_retained_as_obsolete(
    warehouse, table, rows, monkeypatch
):
    table.replace(rows(a=1))
    monkeypatch.setattr(switch, "_own_entries", {})
    table.upsert(rows(a=2))
    table.upsert(rows(a=3))
    (obsolete_dir,) = warehouse.obsolete_folders()
    assert [
        row
        for file in Path(obsolete_dir).rglob("*.parquet")
        for row in to_sorted_tuples(pq.ParquetFile(file).read())
    ] == [("a", 1)]


def test_scratch_scope_cleans_up_only_its_own_dirs(spark):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        (inner,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inner")
        )
        assert Path(inner).is_dir()
    assert Path(outer).is_dir() and not Path(inner).exists()


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    path = tmp_path / "a, b"
    assert Folder(spark, str(path)).names() == []
    path.mkdir()
    assert Folder(spark, str(path)).names() == []
    for name in ("x,y", "{z}"):
        (path / name).touch()
    assert sorted(Folder(spark, str(path)).names()) == ["x,y", "{z}"]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
