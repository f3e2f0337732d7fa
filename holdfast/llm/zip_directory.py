"""Locate the members of a ZIP or ZIP64 file by reading only its central directory (PKWARE APPNOTE, section 4)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_EOCD = struct.Struct("<4s4H2LH")
_ZIP64_EOCD_LOCATOR = struct.Struct("<4sLQL")
_ZIP64_EOCD = struct.Struct("<4sQ2H2L4Q")
_CENTRAL_DIRECTORY_HEADER = struct.Struct("<4s6H3L5H2L")
_LOCAL_FILE_HEADER = struct.Struct("<4s5H3L2H")
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt, or its format doesn't support range reads."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Its local header may differ in length from its directory entry."""
        *_, name_len, extra_len = _read_record(
            file, self.header_offset, _LOCAL_FILE_HEADER, b"PK\x03\x04"
        )
        return self.header_offset + _LOCAL_FILE_HEADER.size + name_len + extra_len

    def blocks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's uncompressed content in blocks of bounded size, then verify its checksum."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        start = self.data_offset(file)
        inflater = zlib.decompressobj(-zlib.MAX_WBITS)
        checksum = 0
        for bytes_read in range(0, self.stored_bytes, _READ_BYTES):
            block = read_range(
                file,
                start + bytes_read,
                min(_READ_BYTES, self.stored_bytes - bytes_read),
            )
            block = (
                block
                if self.method == STORED
                else inflater.decompress(block, _READ_BYTES)
            )
            while block:
                checksum = zlib.crc32(block, checksum)
                yield block
                block = (
                    b""
                    if self.method == STORED
                    else inflater.decompress(inflater.unconsumed_tail, _READ_BYTES)
                )
        if checksum != self.crc32:
            raise ArchiveError(f"{self.name} fails its checksum")


def read_range(file: pa.NativeFile, offset: int, n_bytes: int) -> bytes:
    if offset < 0 or n_bytes < 0 or offset + n_bytes > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + n_bytes} lie outside the file")
    return file.read_at(n_bytes, offset)


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield a `ZipMember` for each central directory entry."""
    n_entries, n_bytes, offset = _locate_central_directory(file)
    directory = pa.BufferReader(read_range(file, offset, n_bytes))
    pos = 0
    for _ in range(n_entries):
        fields = _read_record(directory, pos, _CENTRAL_DIRECTORY_HEADER, b"PK\x01\x02")
        (
            _,
            _,
            flags,
            method,
            _,
            _,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            *_,
            header_pos,
        ) = fields
        name_and_extra = read_range(
            directory, pos + _CENTRAL_DIRECTORY_HEADER.size, name_len + extra_len
        )
        name = name_and_extra[:name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, stored_size, header_pos = _resolve_zip64_fields(
            [size, stored_size, header_pos], name_and_extra[name_len:]
        )
        yield ZipMember(name, method, crc32, stored_size, header_pos)
        pos += _CENTRAL_DIRECTORY_HEADER.size + name_len + extra_len + comment_len


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_offset = max(0, file.size() - _EOCD.size - 0xFFFF)
    tail = read_range(file, tail_offset, file.size() - tail_offset)
    pos = len(tail) - _EOCD.size + 1
    # The archive comment may contain the signature too. The real EOCD record's comment ends exactly at EOF.
    while pos > 0 and (pos := tail.rfind(b"PK\x05\x06", 0, pos + 3)) >= 0:
        _, disk, _, _, *directory_info, comment_len = _EOCD.unpack_from(tail, pos)
        if pos + _EOCD.size + comment_len == len(tail):
            if disk not in (0, 0xFFFF):
                raise ArchiveError("the package spans several files")
            locator_offset = tail_offset + pos - _ZIP64_EOCD_LOCATOR.size
            if (
                locator_offset >= 0
                and read_range(file, locator_offset, 4) == b"PK\x06\x07"
            ):
                _, eocd_offset, _ = _read_record(
                    file, locator_offset, _ZIP64_EOCD_LOCATOR, b"PK\x06\x07"
                )
                return _read_record(file, eocd_offset, _ZIP64_EOCD, b"PK\x06\x06")[-3:]
            return tuple(directory_info)
    raise ArchiveError("not a ZIP file: the end of its central directory is missing")


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Return size, stored size and offset, reading any that overflow 32 bits from the ZIP64 extra field in order."""
    n_overflows = values.count(_ZIP64_SENTINEL)
    zip64_data = b""
    while len(extra) >= 4 and not zip64_data:
        tag, n_bytes = struct.unpack_from("<2H", extra)
        zip64_data = extra[4 : 4 + n_bytes] if tag == 1 else b""
        extra = extra[4 + n_bytes :]
    if len(zip64_data) < 8 * n_overflows:
        raise ArchiveError("a directory entry lacks its ZIP64 field")
    replacements = iter(struct.unpack_from(f"<{n_overflows}Q", zip64_data))
    return [
        next(replacements) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _read_record(
    file: pa.NativeFile, offset: int, layout: struct.Struct, signature: bytes
) -> tuple:
    actual_signature, *fields = layout.unpack(read_range(file, offset, layout.size))
    if actual_signature != signature:
        raise ArchiveError(f"expected the ZIP signature {signature!r} at byte {offset}")
    return tuple(fields)
