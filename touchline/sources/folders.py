"""Hadoop file system helpers and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Parquet options for ID-heavy data: the default codec barely compresses IDs, and higher zstd levels gain nothing.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scope: ContextVar[list["Folder"] | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = self._java("hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.{class_name}")

    def _entry(self, relative_path: str):
        return self._new_path(self._path, relative_path)

    def names(self, relative_path: str = ".") -> list[str]:
        """List the entry names directly under ``relative_path``, or return an empty list if it does not exist."""
        folder = self._entry(relative_path)
        if not self._files.exists(folder):
            return []
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(folder)
        )
        if not len(paths):
            return []
        # Fetch all paths from the JVM as one "{a,b}" string; a Py4J call per entry is slow for thousands of entries.
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._files.exists(self._entry(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._entry(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        destination = self._entry(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._entry(source), destination):
            raise OSError(f"{source} could not be renamed to {target} in {self._path}.")

    def replace_file(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing target file. Fails if the target is a folder."""
        rename_enum = self._java("hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("hadoop.fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            *(
                self._files.makeQualified(self._entry(name))
                for name in (source, target)
            ),
            options,
        )

    def discard(self, relative_path: str = ".") -> None:
        """Recursively delete a path, by default the whole folder. Only use on data created by the current run."""
        entry = self._entry(relative_path)
        self._files.cancelDeleteOnExit(entry)
        self._files.delete(entry, True)

    def create(self) -> str:
        """Create the folder if needed and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def create_for_this_run(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it already exists."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint directory that is deleted when its scope or the application ends.

    The checkpoint directory is required except in local mode, which falls back to the system temp directory.
    """
    path = f"{_shared_root(spark)}/touchline-{label}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create_for_this_run()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in long-running jobs."""
    scratch_folders: list[Folder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so later actions do not recompute it."""
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column | str
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = {
        f"total_{i}": F.expr(agg) if isinstance(agg, str) else agg
        for i, agg in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(observation, *(agg.alias(name) for name, agg in agg_exprs.items()))
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in agg_exprs]
