"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

MAGIC = b"WARC/"

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ (\d{3})")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase header field names."""

    fields: dict[str, str]
    block: bytes
    is_truncated: bool = False

    def number(self, name: str) -> int | None:
        """Parse a field as a non-negative integer, or return None if it is missing or invalid."""
        value = self.fields.get(name, "")
        return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    fields = fields | {"Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return _LINE_END.join([MAGIC + b"1.1", *lines]) + _BLANK_LINE + block + _BLANK_LINE


def parse_records(pieces: Iterable[bytes]) -> Iterator[Record]:
    """Incrementally parse records from a file's byte stream, skipping bytes between records."""
    buffer, header = bytearray(), None
    for piece in pieces:
        buffer += piece
        while header := header or _pop_header(buffer):
            length = header.number("content-length") or 0
            if len(buffer) < length:
                break
            yield Record(
                header.fields,
                bytes(buffer[:length]),
                header.number("content-length") is None,
            )
            del buffer[:length]
            header = None
    if header:
        yield Record(header.fields, bytes(buffer), is_truncated=True)
    elif version_match := _VERSION_LINE.search(buffer):
        yield Record(
            _parse_fields(buffer[version_match.end() :]), b"", is_truncated=True
        )


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize a chunked HTTP response, or only its header if ``payload`` is None."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Return the HTTP status, headers and raw body. A non-HTTP block is returned as the body."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        return None, {}, block
    header, _, body = block.partition(_BLANK_LINE)
    return int(status_match[1]), _parse_fields(header.partition(_LINE_END)[2]), body


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_LINE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + len(_LINE_END)] != _LINE_END:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + len(_LINE_END)
    return None


def _pop_header(buffer: bytearray) -> Record | None:
    """Remove and return the next record header, or return None if it is not fully buffered."""
    version_match = _VERSION_LINE.search(buffer)
    end = buffer.find(_BLANK_LINE, version_match.start()) if version_match else -1
    if end < 0:
        return None
    header = Record(_parse_fields(buffer[version_match.end() : end]), b"")
    del buffer[: end + len(_BLANK_LINE)]
    return header


def _parse_fields(lines: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }
