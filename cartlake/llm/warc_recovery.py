"""Fault-tolerant WARC reader that limits data loss to the corrupt records.

Crawlers compress each record as a separate gzip member. After corruption, reading resumes at the
next member, or at the next version line of an uncompressed file. A file that was compressed as a
single member can't be resumed.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from cartlake.llm.warc_format import parse_records

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes | None
    damage: str | None = None


def read_archive(file: BinaryIO) -> Iterator[Record]:
    """Yield the valid records of a seekable file, plus one with `damage` set per corrupt region."""
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    offset, in_corrupt_region = 0, False
    while offset is not None:
        file.seek(offset)
        gzip_reader = _GzipMemberReader(file)
        pending = None
        try:
            # Buffer each record until the next is read, because its checksum comes after it.
            for record in parse_records(
                io.BufferedReader(gzip_reader) if is_compressed else file
            ):
                if pending:
                    yield pending
                pending, in_corrupt_region = Record(*record), False
                offset = gzip_reader.current if is_compressed else file.tell() - 1
        except (ValueError, zlib.error) as error:
            is_suspect = (
                pending
                and isinstance(error, zlib.error)
                and gzip_reader.current == offset
            )
            if pending:
                yield pending._replace(damage=str(error)) if is_suspect else pending
            if not is_suspect and not in_corrupt_region:
                yield Record({}, None, str(error))
            offset = _find_marker(
                file, _GZIP_MAGIC if is_compressed else _VERSION, offset + 1
            )
            in_corrupt_region = True
        else:
            if pending:
                yield pending
            return


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses consecutive gzip members, starting at the file's position.

    `current` is the start offset of the member being read.
    """

    def __init__(self, file: BinaryIO):
        self.current = file.tell()
        self._file = file
        self._member = zlib.decompressobj(_GZIP_WBITS)
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            compressed, self._unread = (
                self._unread or self._file.read(_READ_CHUNK_BYTES),
                b"",
            )
            if self._member.eof:
                if not compressed:
                    return 0
                if not (compressed := compressed.lstrip(b"\0")):
                    continue
                self.current = self._file.tell() - len(compressed)
                self._member = zlib.decompressobj(_GZIP_WBITS)
            decompressor = self._member
            content = decompressor.decompress(compressed, len(buffer))
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if not (compressed or content or decompressor.eof):
                raise zlib.error("a compressed record is cut off")
        buffer[: len(content)] = content
        return len(content)


def _find_marker(file: BinaryIO, marker: bytes, start: int) -> int | None:
    """Return the first offset of `marker` at or after `start`, or None if it is not found."""
    file.seek(start)
    window = b""
    while chunk := file.read(_READ_CHUNK_BYTES):
        window = window[1 - len(marker) :] + chunk
        if marker in window:
            return file.tell() - len(window) + window.index(marker)
    return None
