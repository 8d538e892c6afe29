"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

Three stages are each distributed across the cluster, regardless of skew in archive size: plan index splits from the
ZIP directories, read record locations from each split, and fetch adjacent records with a single range read.
"""

import math
import posixpath
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.files import list_files, open_random_access
from touchline.llm.frames import materialize_and_measure
from touchline.llm.warc import GZIP_WINDOW, find_records, parse_index_line, parse_record
from touchline.llm.zip_directory import (
    STORED,
    Member,
    data_offset,
    inflate,
    read_directory,
    read_member,
)

RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, date string, refers_to string, "
    "status int, content_type string, payload_bytes long, payload_digest string, payload binary, error string"
)

_SPLITS_SCHEMA = "path string, member string, start long, stop long, error string"
_LOCATIONS_SCHEMA = "path string, offset long, size long, error string"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_CORRUPTION_ERRORS = (ValueError, LookupError, TypeError, struct.error, zlib.error)
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 512


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        yield from complete_lines
    yield remainder


def _read_index_lines(
    file: pa.NativeFile, index: Member, start: int, stop: int | None
) -> Iterator[bytes]:
    """Yield the index entries that start within a byte range."""
    offset = max(start - 1, 0)
    chunks = read_member(file, index, offset)
    for line in _lines(
        inflate(chunks, GZIP_WINDOW) if index.name.endswith(".gz") else chunks
    ):
        if stop is not None and offset >= stop:
            return
        if offset >= start and line.strip() and not line.startswith(b"!meta"):
            yield line
        offset += len(line) + 1


def _plan_splits(file: pa.NativeFile, _: dict, range_bytes: int) -> Iterator[dict]:
    """Yield byte-range splits of an archive's indexes, or one split per WARC file if it has no index."""
    members = read_directory(file).values()
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    for member in indexes or [
        member for member in members if member.name.endswith(_WARC_SUFFIXES)
    ]:
        if indexes and member.method == STORED and not member.name.endswith(".gz"):
            for start in range(0, min(member.size, file.size()), range_bytes):
                yield {
                    "member": member.name,
                    "start": start,
                    "stop": start + range_bytes,
                }
        else:
            yield {"member": member.name, "start": 0}


def _locate_records(file: pa.NativeFile, part: dict) -> Iterator[dict]:
    """Yield the archive offset and size of each record in a split."""
    members = read_directory(file)
    members_by_name = {
        posixpath.basename(name): member for name, member in members.items()
    } | members
    get_data_offset = cache(partial(data_offset, file))

    def resolve_location(name: str, offset: int, size: int) -> dict:
        member = members_by_name[name]
        if member.method != STORED:
            raise ValueError(
                f"{member.name} is compressed as a whole, so its records cannot be read in place."
            )
        if not 0 <= offset < offset + size <= min(member.size, file.size()):
            raise ValueError(f"A record lies outside {member.name}.")
        return {"offset": get_data_offset(member) + offset, "size": size}

    source = members[part["member"]]
    if source.name.endswith(_WARC_SUFFIXES):
        yield from (
            resolve_location(source.name, *extent)
            for extent in find_records(read_member(file, source))
        )
        return
    for line in _read_index_lines(file, source, part["start"], part["stop"]):
        try:
            yield resolve_location(*parse_index_line(line))
        except _CORRUPTION_ERRORS as exc:
            yield {"error": repr(exc)}


def _apply_step_per_row(
    step: Callable[[pa.NativeFile, dict], Iterator[dict]], rows: Iterable[dict]
) -> Iterator[dict]:
    """Apply ``step`` to each row's archive. Corrupt data yields an ``error`` row, which later steps pass through."""
    for row in rows:
        if row.get("error"):
            yield row
            continue
        with open_random_access(row["path"]) as file:
            try:
                yield from (
                    {"path": row["path"], **result} for result in step(file, row)
                )
            except _CORRUPTION_ERRORS as exc:
                yield {"path": row["path"], "error": repr(exc)}


def _fetch_records(places: Iterable[dict]) -> Iterator[dict]:
    """Fetch and parse the records at sorted locations, with one range read per ``path`` and ``span``."""
    for (path, span), group in groupby(
        places, lambda location: (location["path"], location["span"])
    ):
        if span is None:
            yield from group
            continue
        group = list(group)
        start = group[0]["offset"]
        stop = max(location["offset"] + location["size"] for location in group)
        with open_random_access(path) as file:
            data = file.read_at(stop - start, start)
        for offset, size in {
            location["offset"]: location["size"] for location in group
        }.items():
            try:
                record = parse_record(
                    data[offset - start : offset - start + size]
                )._asdict()
            except _CORRUPTION_ERRORS as exc:
                record = {"error": repr(exc)}
            yield {"path": path, "offset": offset, **record}


def _map_rows(
    rows: DataFrame, step: Callable[[Iterable[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in step(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_batches, schema_ddl)


def read_archives(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.{wacz,zip}",
    range_bytes: int = 2**20,
    task_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Read the archives under a folder into ``RECORDS_SCHEMA`` rows: indexed records, or all if there is no index.

    ``range_bytes`` is the approximate size of each read and ``task_bytes`` the approximate input per task. Duplicate
    index entries yield one row, while identical records at different locations are all kept. Missing headers become
    nulls. A corrupt archive, index line or record yields a row with only ``path``, ``error`` and ``offset`` (if known),
    without affecting other rows; file system errors are raised. A folder with no archives yields no rows.
    """
    archives, total_bytes = materialize_and_measure(
        list_files(spark, folder, pattern), F.col("length")
    )
    num_partitions = max(
        math.ceil(total_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )
    plan = partial(_apply_step_per_row, partial(_plan_splits, range_bytes=range_bytes))
    locate = partial(_apply_step_per_row, _locate_records)
    splits = _map_rows(archives.repartition(num_partitions), plan, _SPLITS_SCHEMA)
    locations = _map_rows(splits.repartition(num_partitions), locate, _LOCATIONS_SCHEMA)
    spans = locations.withColumn(
        "span", F.expr(f"offset div {range_bytes}")
    ).repartition(num_partitions, "path", "span")
    return _map_rows(
        spans.sortWithinPartitions("path", "offset"), _fetch_records, RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload from a response with the same digest, leaving it null if none matches."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_by_digest = records.where(F.col("record_type") == "response").groupBy(
        "payload_digest"
    )
    payloads = responses_by_digest.agg(F.first("payload").alias("payload"))
    resolved = (
        records.where(is_revisit)
        .drop("payload")
        .join(payloads, "payload_digest", "left")
    )
    return records.where(~is_revisit).unionByName(resolved)
