"""Direct file I/O from Spark tasks, on any shared file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.folders import Folder


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files matching a glob, without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return listing.select("path", "length")


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for byte-range reads with ``read_at``."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks expose no partial output."""
    filesystem, resolved_path = _resolve_filesystem(path)
    folder, name = posixpath.split(resolved_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def create_empty_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified path. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    return folder.create()
