"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_MAX_HEADER_LINE_BYTES = 1 << 24
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed or truncated."""


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF
        + CRLF
    )


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    headers, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and content block of each record."""
    while version := stream.readline(_MAX_HEADER_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise FramingError(f"expected a record, found {version[:40]!r}")
        headers = _parse_headers(
            iter(lambda: stream.readline(_MAX_HEADER_LINE_BYTES).rstrip(CRLF), b"")
        )
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise FramingError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding (RFC 9112, section 7.1), skipping chunk extensions and trailers."""
    chunks, position = [], 0
    while header := _CHUNK_START.match(body, position):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if end > len(body) or not (terminator := _CHUNK_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        position = terminator.end()
    raise FramingError(f"no whole chunk at byte {position}")


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed. Content encodings such as gzip are preserved."""
    if not (header_end := _HEAD_END.search(message)):
        raise FramingError("the HTTP headers do not end")
    headers = _parse_headers(message[: header_end.start()].splitlines()[1:])
    body = message[header_end.end() :]
    return (
        decode_chunked(body)
        if headers.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )
