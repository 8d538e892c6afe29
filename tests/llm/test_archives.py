"""Tests for reading ZIP-packaged web archives without extraction, including third-party and corrupt archives."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest

from tests.llm.samples import generate_prose, table
from tests.support import assert_same_rows
from touchline.llm.archive_reader import read_archives, resolve_revisits
from touchline.llm.archive_writer import page_id_of, write_archives
from touchline.llm.warc import find_records, parse_record
from touchline.llm.zip_directory import read_directory, read_member

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, 12)


def make_resource_record(text: str) -> bytes:
    return f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def make_cdxj_index(records: list[bytes], filename: str) -> bytes:
    byte_ranges = [
        (sum(map(len, records[:i])), len(record)) for i, record in enumerate(records)
    ]
    entries = [
        {"filename": filename, "offset": str(offset), "length": str(size)}
        for offset, size in byte_ranges
    ]
    return "".join(
        f"org,example)/ 20250101120000 {json.dumps(entry)}\n" for entry in entries
    ).encode()


@pytest.mark.parametrize("zip64_from", [2**31, 10])
def test_zip_reader_matches_standard_library(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a/é.bin": b"PK\x05\x06" * 50,
        "empty": b"",
        "text": b"squeezed " * 300_000,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06 looks like the end record, and is only a comment"
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "text" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        name: b"".join(read_member(file, member))
        for name, member in read_directory(file).items()
    } == contents


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_finds_records_across_chunk_boundaries(pack):
    records = [
        pack(make_resource_record(generate_prose(i, 10**i) + "\r\n\r\nWARC/1.0\r\n"))
        for i in range(5)
    ]
    data = b"".join(records)
    chunks = (data[start : start + 777] for start in range(0, len(data), 777))
    assert [
        data[offset : offset + size] for offset, size in find_records(chunks)
    ] == records


def test_converts_base32_revisit_digest_to_hex():
    digest = hashlib.sha1(b"page")
    header = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}"
    assert (
        parse_record(
            f"{header}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()
        ).payload_digest
        == digest.hexdigest()
    )


@pytest.mark.parametrize("session", ["spark", "frugal_spark"])
def test_round_trip(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    output_dir = tmp_path / "crawl 100%"
    large, small = "é" * 500, "é" * 499 + "x"
    htmls = [
        large,
        large,
        large,
        small,
        small,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\x00",
        generate_prose("long", 400_000),
    ]
    rows = [
        (i - 2, f"https://example.org/{i} x\r\n", html) for i, html in enumerate(htmls)
    ]
    rows += [
        (None, None, large),
        rows[0],
        *((i, None, generate_prose(i, 20)) for i in range(100, 200)),
    ]
    pages = table(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS original_id"
    )
    assert sum(
        row.records
        for row in write_archives(pages, str(output_dir), CAPTURED_AT).collect()
    ) == len(rows)
    assert all(zipfile.ZipFile(path).testzip() is None for path in output_dir.iterdir())

    records = resolve_revisits(read_archives(spark, str(output_dir), range_bytes=700))
    actual = records.select(
        *map(page_id_of, ("record_id", "refers_to")),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    payloads = [
        (page_id, 0 if page_id in (-2, -1) else None, (html or "").encode())
        for page_id, _, html in rows
    ]
    expected = [
        (*ids, len(body), hashlib.sha1(body).hexdigest(), body)
        for *ids, body in payloads
    ]
    assert_same_rows(actual, expected)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir), CAPTURED_AT)


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    plain = [make_resource_record("one"), make_resource_record("two")]
    gzipped = [gzip.compress(make_resource_record(text)) for text in ("three", "four")]
    with zipfile.ZipFile(tmp_path / "unindexed.zip", "w") as archive:
        archive.writestr("archive/a.warc", b"".join(plain))
    with zipfile.ZipFile(tmp_path / "indexed.wacz", "w") as archive:
        archive.writestr("archive/b.warc.gz", b"".join(gzipped))
        archive.writestr(
            "indexes/index.cdx.gz", gzip.compress(make_cdxj_index(gzipped, "b.warc.gz"))
        )
        archive.writestr(
            "indexes/again.cdxj",
            make_cdxj_index(gzipped, "b.warc.gz"),
            zipfile.ZIP_DEFLATED,
        )
    # Simulate corruption with a corrupt record, a malformed index line and a truncated file.
    corrupt = [b"\x1f\x8b garbled", make_resource_record("five")]
    with zipfile.ZipFile(tmp_path / "garbled.wacz", "w") as archive:
        archive.writestr("archive/c.warc", b"".join(corrupt))
        archive.writestr(
            "indexes/index.cdxj", b"no entry\n" + make_cdxj_index(corrupt, "c.warc")
        )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "indexed.wacz").read_bytes()[:-30])

    records = read_archives(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in records if not row.error) == [
        b"five",
        b"four",
        b"one",
        b"three",
        b"two",
    ]
    assert sorted(row.path.rpartition("/")[2] for row in records if row.error) == [
        "cut.wacz",
        *["garbled.wacz"] * 2,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(
            table(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), CAPTURED_AT
        ).collect()
        == []
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
