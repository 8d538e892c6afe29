"""Write pages to ZIP-packaged web archives (WACZ) with payload deduplication."""

import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.files import create_empty_output_dir, publish
from touchline.llm.frames import sanitize_utf8
from touchline.llm.lookups import join_lookup
from touchline.llm.warc import (
    SAME_PAYLOAD_PROFILE,
    escape_uri,
    serialize_header,
    serialize_index_line,
    serialize_record,
)
from touchline.sources.folders import materialize

_WARC_NAME = "data.warc.gz"


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by this module, returning null for any other record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _render_page_record(page: dict, captured_at: datetime) -> bytes:
    is_revisit = page["original_id"] is not None
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page["url"] and escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<urn:page:{page['original_id']}>",
        }
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    return serialize_record(warc_headers, http_header + (page["payload"] or b""))


def _write_zip_member(
    archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write an uncompressed ZIP member and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with archive.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    batches: Iterable[pa.RecordBatch], folder: str, captured_at: datetime
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    index_lines = []
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def render_and_index_records() -> Iterator[bytes]:
        offset = 0
        for page in chain([first_page], pages):
            record = _render_page_record(page, captured_at)
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            metadata = {"digest": f"sha1:{page['digest']}", **location}
            index_lines.append(
                serialize_index_line(escape_uri(page["url"] or ""), timestamp, metadata)
            )
            offset += len(record)
            yield record

    path = f"{folder}/part-{TaskContext.get().partitionId():05d}.wacz"
    with publish(path) as stream, zipfile.ZipFile(stream, "w") as archive:
        resources = [
            _write_zip_member(
                archive, f"archive/{_WARC_NAME}", render_and_index_records()
            )
        ]
        resources.append(
            _write_zip_member(archive, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_zip_member(archive, "datapackage.json", [json.dumps(manifest).encode()])
    yield pa.record_batch({"path": [path], "records": [len(index_lines)]})


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as WARC records to a new or empty folder, one archive per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response
    and the rest become revisit records. Null html becomes an empty payload, a null url omits that header, and a page
    with a null id is always a response. Duplicate rows produce duplicate records, extra columns are ignored, and empty
    input writes no archive. ``captured_at`` is in UTC. Returns each archive's ``path`` and ``records`` count.
    """
    folder = create_empty_output_dir(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    originals = (
        hashed_pages.select("page_id", "digest", "size")
        .where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.min("page_id").alias("least_id"))
        .where(F.col("least_id") < F.col("original_id"))
    )
    is_revisit = F.col("page_id") < F.col("original_id")
    records = join_lookup(
        hashed_pages, originals.drop("least_id"), ["digest"], "left"
    ).withColumns(
        {
            "original_id": F.when(is_revisit, F.col("original_id")),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    )
    write_partition = partial(_write_package, folder=folder, captured_at=captured_at)
    return materialize(records.mapInArrow(write_partition, "path string, records long"))
