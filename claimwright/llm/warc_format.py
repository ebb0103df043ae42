"""Streaming reader and writer for WARC records (ISO 28500), holding at most one payload chunk in memory."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_RECORD_END = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31
_MAX_LINE_BYTES = 1 << 24


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative payload length and digest up to and including it."""

    record_id: str
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    # Set only on a record's last chunk: the WARC header fields, keyed by lowercased name, and the HTTP head.
    fields: dict[str, str] | None
    http_head: str | None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    out: BinaryIO,
    fields: Mapping[str, str],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
    level: int,
) -> bytes:
    """Write one record as a separate gzip member and return the SHA-1 of the written payload."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {_escape_control_chars(value)}" for name, value in fields.items()),
    ]
    lines.append(f"Content-Length: {len(http_head) + payload_bytes}")
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    digest = hashlib.sha1()
    length = 0
    out.write(
        compressor.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http_head)
    )
    for chunk in chunks:
        digest.update(chunk)
        length += len(chunk)
        out.write(compressor.compress(chunk))
    if length != payload_bytes:
        raise ValueError(
            f"{fields['WARC-Record-ID']} has {length} bytes in its chunks, not {payload_bytes}"
        )
    out.write(compressor.compress(_RECORD_END) + compressor.flush())
    return digest.digest()


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from an uncompressed WARC stream. An empty payload yields one empty chunk."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a record, found {line[:40]!r}")
        fields = _read_fields(stream)
        block_bytes = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = _read_http_head(stream, block_bytes) if is_http else b""
        payload_bytes = block_bytes - len(http_head)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"{fields['warc-record-id']} is cut off")
            digest.update(data)
            headers = (
                (fields, http_head.decode("latin-1"))
                if end == payload_bytes
                else (None, None)
            )
            yield Chunk(
                fields["warc-record-id"],
                chunk_no,
                data,
                end,
                base32(digest.digest()),
                *headers,
            )


def _escape_control_chars(value: str) -> str:
    """Percent-encode control characters to prevent header injection."""
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1F\x7F]", lambda match: quote(match[0]), value)
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if (
        "warc-record-id" not in fields
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("A record lacks its id or its length")
    return fields


def _read_http_head(stream: BinaryIO, block_bytes: int) -> bytes:
    """Read the HTTP start line and headers through the first blank line, leaving the raw payload unread."""
    http_head = bytearray()
    while line := stream.readline(min(block_bytes, _MAX_LINE_BYTES) - len(http_head)):
        http_head += line
        if not line.rstrip(b"\r\n"):
            break
    return bytes(http_head)
