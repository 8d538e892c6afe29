"""Locate and read ZIP or ZIP64 members from the central directory, using only range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 2**20

# Signature and struct layout of each ZIP record type; unused fields are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s6xH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF


class Member(NamedTuple):
    """A ZIP archive entry with its compression ``method``, compressed ``size`` and local ``header`` offset."""

    name: str
    method: int
    size: int
    header: int


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(
            f"A ZIP record of type {signature[2:].hex()} is missing or cut off."
        )
    return layout.unpack_from(data, offset)[1:]


def _read_record(
    record_format: tuple[bytes, struct.Struct], file: pa.NativeFile, offset: int
) -> tuple:
    return _unpack_record(record_format, file.read_at(record_format[1].size, offset))


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    (signature, eocd), (locator_signature, locator) = _EOCD, _ZIP64_EOCD_LOCATOR
    tail_size = min(file.size(), locator.size + eocd.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - eocd.size + len(signature)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(signature, 0, pos)) >= 0:
        entry_count, size, offset, comment_size = _unpack_record(_EOCD, tail, pos)
        if pos + eocd.size + comment_size == len(tail):
            if pos >= locator.size and tail.startswith(
                locator_signature, pos - locator.size
            ):
                return _read_record(
                    _ZIP64_EOCD,
                    file,
                    *_unpack_record(_ZIP64_EOCD_LOCATOR, tail, pos - locator.size),
                )
            return entry_count, size, offset
    raise ValueError("The file has no ZIP directory.")


def _resolve_zip64_values(values: Iterable[int], extra: bytes) -> list[int]:
    """Return a member's sizes and offset, reading any that overflow 32 bits from its ZIP64 extra field."""
    zip64_values = iter(())
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
        extra = extra[4 + size :]
    return [
        next(zip64_values, value) if value == _SEE_ZIP64 else value for value in values
    ]


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Return the archive members by name. Raises ``ValueError`` if the file is not a complete ZIP archive."""
    entry_count, size, offset = _locate_central_directory(file)
    directory = file.read_at(min(size, file.size()), offset)
    pos = 0
    members = {}
    for _ in range(entry_count):
        (
            method,
            compressed_size,
            raw_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_record(_CENTRAL_HEADER, directory, pos)
        pos += _CENTRAL_HEADER[1].size
        name = directory[pos : pos + name_size].decode(errors="replace")
        pos += name_size
        _, compressed_size, header_offset = _resolve_zip64_values(
            (raw_size, compressed_size, header_offset),
            directory[pos : pos + extra_size],
        )
        pos += extra_size + comment_size
        members[name] = Member(name, method, compressed_size, header_offset)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data, which can only be determined from its local header."""
    return (
        member.header
        + _LOCAL_HEADER[1].size
        + sum(_read_record(_LOCAL_HEADER, file, member.header))
    )


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def read_member(file: pa.NativeFile, member: Member, start: int = 0) -> Iterator[bytes]:
    """Read a member's content in chunks. Only stored (uncompressed) members support a nonzero ``start``."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}."
        )
    offset = data_offset(file, member)
    chunk_starts = range(start, member.size, CHUNK_BYTES)
    chunks = (
        file.read_at(min(CHUNK_BYTES, member.size - pos), offset + pos)
        for pos in chunk_starts
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
