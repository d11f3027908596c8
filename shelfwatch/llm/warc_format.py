"""Serialize and parse WARC 1.1 records and the HTTP messages they contain. Runs on executors."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_VERSION_PREFIX = b"WARC/1."
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ (\d{3})")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_COMPRESSION_ENCODINGS = ("deflate", "gzip", "x-gzip")
# Treat larger decompressed bodies as corrupt so that one record cannot exhaust a task's memory.
_MAX_INFLATED_BYTES = 2**27


class WarcRecord(NamedTuple):
    """A raw WARC record: headers keyed by lowercase name, content block and optional error code."""

    headers: dict[str, str]
    block: bytes | None
    problem: str | None = None


def format_segmented_record(
    headers: dict[str, str | None], block: bytes, size: int
) -> Iterator[bytes]:
    """Yield a serialized record, followed by continuation records if its block exceeds ``size``."""
    if len(block) <= size:
        yield format_record(headers, block)
        return
    yield format_record(headers | {"WARC-Segment-Number": "1"}, block[:size])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(range(size, len(block), size), start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
            "WARC-Segment-Total-Length": (
                str(len(block)) if start + size >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + size])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record. Omit null headers and percent-encode control characters in the rest."""
    header_lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in headers.items()
        if value is not None
    ]
    header_text = "\r\n".join(
        ("WARC/1.1", *header_lines, f"Content-Length: {len(block)}")
    )
    return b"".join((header_text.encode(), BLANK_LINE, block, BLANK_LINE))


def parse_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from a stream of file chunks, resuming at the next record after corruption."""
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    is_resyncing = False
    while True:
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_next_chunk():
                if buffer.strip() and not is_resyncing:
                    yield WarcRecord({}, None, "malformed_record")
                return
        skipped_bytes, _, header_bytes = bytes(buffer[:header_end]).partition(
            _VERSION_PREFIX
        )
        del buffer[: header_end + len(BLANK_LINE)]
        if skipped_bytes.strip() and not is_resyncing:
            is_resyncing = True
            yield WarcRecord({}, None, "malformed_record")
        if not header_bytes:
            continue
        headers = _parse_headers(header_bytes)
        length_header = headers.get("content-length", "")
        length = (
            int(length_header)
            if _CONTENT_LENGTH_PATTERN.fullmatch(length_header)
            else -1
        )
        while len(buffer) < length + len(BLANK_LINE) and read_next_chunk():
            pass
        is_resyncing = length < 0 or not buffer.startswith(BLANK_LINE, length)
        if is_resyncing:
            yield WarcRecord(headers, None, "wrong_content_length")
        else:
            yield WarcRecord(headers, bytes(buffer[:length]))
            del buffer[: length + len(BLANK_LINE)]


def build_http_response(payload: bytes | None, chunk_bytes: int | None) -> bytes:
    """Build an HTML response, chunked if ``chunk_bytes`` is set, or headers only for a null payload."""
    header_bytes = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if payload is None:
        return header_bytes + BLANK_LINE
    if not chunk_bytes:
        return b"%b\r\nContent-Length: %d\r\n\r\n%b" % (
            header_bytes,
            len(payload),
            payload,
        )
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))
    return b"%b\r\nTransfer-Encoding: chunked\r\n\r\n%b" % (header_bytes, body)


def parse_http_response(message: bytes) -> tuple[int | None, str | None, bytes | None]:
    """Return a response's status, content encoding and payload. The payload is None if malformed."""
    header_bytes, separator, body = message.partition(BLANK_LINE)
    status_match = _HTTP_STATUS_PATTERN.match(header_bytes)
    if not (status_match and separator):
        return None, None, None
    headers = _parse_headers(header_bytes)
    for encoding in reversed(
        headers.get("transfer-encoding", "").lower().replace(",", " ").split()
    ):
        if body is not None and encoding == "chunked":
            body = _decode_chunked_body(body)
        elif body is not None and encoding in _COMPRESSION_ENCODINGS:
            body = _decompress_body(body)
    return int(status_match[1]), headers.get("content-encoding"), body


def _decompress_body(body: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        data = decompressor.decompress(body, _MAX_INFLATED_BYTES)
    except zlib.error:
        return None
    return data if decompressor.eof and not decompressor.unused_data else None


def _decode_chunked_body(body: bytes) -> bytes | None:
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    return None


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name."""
    _, *lines = _HEADER_FOLDING_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}
