"""Serialize and parse WARC records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

GZIP_WINDOW = 16 + zlib.MAX_WBITS
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HOST_AND_REST_PATTERN = re.compile(r"(?:[^/]*//)?(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no ``payload`` and report the original payload's size and SHA-1."""

    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    date: str | None = None
    refers_to: str | None = None
    status: int | None = None
    content_type: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def escape_uri(url: str) -> str:
    """Percent-encode any characters in a URL that could break a header or an index line."""
    return quote(url, safe=string.punctuation)


def serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read independently."""
    header = serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(b"".join([header, block, _BLANK_LINE]), 1, GZIP_WINDOW)


def _parse_header(data: bytes) -> tuple[str, dict[str, str], int]:
    """Parse a header into its start line, its fields keyed by lowercase name, and its size in bytes."""
    end = data.find(_BLANK_LINE)
    if end < 0:
        raise ValueError("A head does not end.")
    start_line, *lines = data[:end].decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return start_line, fields, end + len(_BLANK_LINE)


def _hex_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def parse_record(data: bytes) -> Record:
    """Parse an uncompressed or gzipped record. For HTTP messages, the payload is the raw, undecoded body."""
    data = zlib.decompress(data, GZIP_WINDOW) if data.startswith(_GZIP_MAGIC) else data
    version, fields, start = _parse_header(data)
    payload = data[start : start + int(fields["content-length"])]
    if not version.startswith("WARC/") or len(payload) != int(fields["content-length"]):
        raise ValueError("These bytes are no whole WARC record.")
    status, payload_headers = None, fields
    if payload and fields.get("content-type", "").startswith("application/http"):
        start_line, payload_headers, start = _parse_header(payload)
        status = (
            int(start_line.split()[1][:3]) if start_line.startswith("HTTP/") else None
        )
        payload = payload[start:]
    metadata = [
        fields.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "date", "refers-to")
    ]
    if fields.get("warc-type") == "revisit":
        content_length = payload_headers.get("content-length", "") if status else ""
        size = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        content = size, _hex_sha1(fields.get("warc-payload-digest", "")), None
    else:
        content = len(payload), hashlib.sha1(payload).hexdigest(), payload
    return Record(*metadata, status, payload_headers.get("content-type"), *content)


def _record_size(data: memoryview) -> int | None:
    """Return the size in bytes of the first record in ``data``, or None if the record is incomplete."""
    chunk_size = 2**14
    if data[:2] == _GZIP_MAGIC:
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        for start in range(0, len(data), chunk_size):
            decompressor.decompress(data[start : start + chunk_size])
            if decompressor.eof:
                return min(start + chunk_size, len(data)) - len(
                    decompressor.unused_data
                )
    elif match := re.search(_BLANK_LINE, data):
        size = (
            match.end()
            + max(
                int(_parse_header(bytes(data[: match.end()]))[1]["content-length"]), 0
            )
            + len(_BLANK_LINE)
        )
        return size if size <= len(data) else None
    return None


def find_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of every record in an unindexed WARC file, including a truncated final record."""
    offset, buffer = 0, memoryview(b"")
    for chunk in chunks:
        buffer = memoryview(b"".join([buffer, chunk]))
        while size := _record_size(buffer):
            yield offset, size
            offset, buffer = offset + size, buffer[size:]
    if len(buffer):
        yield offset, len(buffer)


def serialize_index_line(
    uri: str, timestamp: str, fields: Mapping[str, object]
) -> bytes:
    """Serialize a CDXJ line with a SURT-style key, so that captures of the same site sort together."""
    host, path_and_query = _HOST_AND_REST_PATTERN.match(uri.lower()).groups()
    key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n".encode()


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse a CDXJ line into the WARC filename and the record's offset and size."""
    fields = json.loads(line[line.index(b" {") :])
    return fields["filename"], int(fields["offset"]), int(fields["length"])
