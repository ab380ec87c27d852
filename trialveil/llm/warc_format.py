"""Parse and serialize individual WARC 1.1 records (ISO 28500) and their HTTP messages."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
MAX_HEADER_LINE_BYTES = 1 << 24

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\r\n]*\bchunked\b", re.IGNORECASE)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Parsed records have lowercase field names."""

    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, omitting fields that are ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        return b"".join(
            [b"WARC/1.1\r\n", "".join(lines).encode(), CRLF, self.block, CRLF, CRLF]
        )

    def segments(self, max_bytes: int) -> Iterator[Record]:
        """Yield the record if its block fits, otherwise a first segment and continuation records."""
        if len(self.block) <= max_bytes:
            yield self
            return
        origin_id = self.fields["WARC-Record-ID"]
        yield Record({**self.fields, "WARC-Segment-Number": 1}, self.block[:max_bytes])
        for segment_number, start in enumerate(
            range(max_bytes, len(self.block), max_bytes), 2
        ):
            is_last = start + max_bytes >= len(self.block)
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": record_id(f"{origin_id}#{segment_number}"),
                "WARC-Date": self.fields["WARC-Date"],
                "WARC-Target-URI": self.fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": len(self.block) if is_last else None,
            }
            yield Record(fields, self.block[start : start + max_bytes])


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so that retried tasks write the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header. A missing URL becomes ``about:blank``."""
    return _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, without the algorithm prefix."""
    return base32(hashlib.sha1(payload).digest())


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive. Raises ``ValueError`` on reaching corrupt data."""
    archive = io.BufferedReader(stream, 1 << 20)
    if archive.peek(2).startswith(GZIP_MAGIC):
        archive = io.BufferedReader(_MultiMemberGzipReader(archive), 1 << 16)
    try:
        while line := archive.readline(MAX_HEADER_LINE_BYTES):
            if line.strip():
                yield _read_record(line, archive)
    except zlib.error as error:
        raise ValueError(f"damaged compression: {error}") from error


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. The standard library reader is slow on small members."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._member = None
        self._input = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            self._input = self._input or self._stream.read(1 << 14)
            if not self._input:
                if self._member:
                    raise zlib.error("the last member is cut off")
                break
            decompressor = self._member or zlib.decompressobj(GZIP_WINDOW)
            data = decompressor.decompress(self._input, len(buffer))
            self._member = None if decompressor.eof else decompressor
            self._input = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        buffer[: len(data)] = data
        return len(data)


def _read_record(first_line: bytes, archive: BinaryIO) -> Record:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    fields: dict[str, str] = {}
    name = None
    while (
        line := archive.readline(MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    length = int(fields.get("content-length", "-1"))
    block = archive.read(max(length, 0))
    if len(block) != length:
        raise ValueError("a record is shorter than its stated length, or states none")
    return Record(fields, block)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Returns ``None`` if malformed."""
    chunks, position = [], 0
    while header := _CHUNK_SIZE.match(body, position):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        line_end = end < len(body) and _LINE_END.match(body, end)
        if not line_end:
            return None
        chunks.append(body[header.end() : end])
        position = line_end.end()
    return None


def parse_response(message: bytes) -> tuple[int | None, bytes | None]:
    """Return the status and payload of an HTTP response, or ``(None, message)`` for other blocks."""
    status_match = _STATUS_LINE.match(message)
    if not status_match:
        return None, message
    headers, *body = _HEAD_END.split(message, maxsplit=1)
    content = body[0] if body else b""
    return int(status_match[1]), (
        decode_chunked(content) if _IS_CHUNKED.search(headers) else content
    )
