"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_READ_CHUNK_BYTES = 16 << 20


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return _CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block.

    Raises ValueError if a record is malformed or truncated.
    """
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.strip().lower()] = value.strip()
        content_length = int(headers.get("content-length", -1))
        if (
            content_length < 0
            or len(block := _read_in_chunks(stream, content_length)) < content_length
        ):
            raise ValueError("a record is cut off")
        if stream.read(1).strip():
            raise ValueError("a record doesn't end where it says")
        yield headers, block


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks so that a corrupt length can't cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def format_http_headers(content_type: str) -> bytes:
    fields = f"Content-Type: {content_type}\r\nTransfer-Encoding: chunked"
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode()


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP response body, decoding chunked transfer encoding if present.

    Raises ValueError if the headers are unterminated or the chunked encoding is malformed.
    """
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        raise ValueError("the HTTP headers don't end")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunk_end = min(size_match.end() + chunk_size, len(message))
        if not (line_end := _LINE_END_PATTERN.match(message, chunk_end)):
            break
        chunks.append(message[size_match.end() : chunk_end])
        position = line_end.end()
    raise ValueError("the chunked framing is broken")
