"""Web archive record formats: read ARC versions 1 and 2, and read and write WARC."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

# ARC header line fields. Legacy crawlers wrote spaces in URLs and content types, and truncated dates.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_ARC_V2_FIELDS = rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_ARC_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    b"2": re.compile(_ARC_HEADER_PREFIX + _ARC_V2_FIELDS + _ARC_HEADER_SUFFIX),
}

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 16
_READ_CHUNK_BYTES = 1 << 24

Record = dict[str, object]


def arc_records(stream: BinaryIO) -> Iterator[Record]:
    """Read ARC records by their declared lengths. Each version block sets the format of subsequent headers."""
    header_pattern = None

    def parse_record(line: bytes) -> Record | None:
        nonlocal header_pattern
        is_version_block = line.startswith(b"filedesc://")
        patterns = (
            reversed(_ARC_HEADERS.values())
            if is_version_block
            else [header_pattern] if header_pattern else []
        )
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
        )
        if header is None:
            return None
        fields = {
            name: value.decode("latin-1") for name, value in header.groupdict().items()
        }
        block = _read_exactly(stream, int(fields.pop("length")))
        record = {
            name: fields.pop(name) for name in ("url", "ip", "content_type")
        } | _split_http_block(block)
        record["url"] = re.sub(
            r"[^\x21-\x7e]", lambda match: f"%{ord(match[0]):02X}", record["url"]
        )
        digits = fields.pop("date").ljust(14, "0")
        record |= {
            "captured_at": _parse_timestamp(f"{digits[:8]}T{digits[8:14]}Z"),
            "fields": list(fields.items()),
        }
        if is_version_block and not (
            header_pattern := _ARC_HEADERS.get(block.partition(b" ")[0])
        ):
            return record | {"problem": "unknown version"}
        return (
            record if record["captured_at"] else record | {"problem": "impossible date"}
        )

    return _records(stream, parse_record)


def warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Read WARC records by their declared lengths and verify their SHA-1 block digests."""

    def parse_record(line: bytes) -> Record | None:
        if not re.fullmatch(rb"WARC/\d+\.\d+\r?\n", line):
            return None
        fields = _read_header_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            return None
        block = _read_exactly(stream, int(fields["content-length"]))
        record = _split_http_block(block) | {
            "url": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"),
            "captured_at": _parse_timestamp(fields.get("warc-date", "")),
            "fields": list(fields.items()),
        }
        algorithm, _, expected_digest = (
            fields.get("warc-block-digest", "").upper().partition(":")
        )
        digest = hashlib.sha1(block).digest()
        if algorithm == "SHA1" and expected_digest not in (
            base64.b32encode(digest).decode(),
            digest.hex().upper(),
        ):
            record["problem"] = "wrong block digest"
        return record

    return _records(stream, parse_record)


def open_archive(content: bytes) -> BinaryIO:
    """Open archive bytes as a stream, decompressing any gzip members as they are read."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content.startswith(b"\x1f\x8b") else raw


def serialize_warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length. Fields set to None are omitted."""
    fields = fields | {
        "WARC-Block-Digest": format_warc_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def format_warc_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as ``sha1:<base32>``, as WARC tools expect."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _records(
    stream: BinaryIO, parse_record: Callable[[bytes], Record | None]
) -> Iterator[Record]:
    """Scan for record headers with ``parse_record``. Each corrupt region is reported once, with its offset."""
    offset, in_corrupt_region = 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.strip():
                record = parse_record(line)
                if record or not in_corrupt_region:
                    yield (record or {"problem": "no record header"}) | {
                        "offset": offset
                    }
                in_corrupt_region = record is None
            offset = stream.tell()
    except EOFError:
        yield {"offset": offset, "problem": "cut off"}
    except (gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "problem": "damaged compression"}


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so memory use is bounded by the actual data even if the length is wrong."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise EOFError
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _split_http_block(block: bytes) -> Record:
    """Split an HTTP response into headers and payload. Any other block is treated entirely as payload."""
    header_length = 0
    if block.startswith(b"HTTP/"):
        header_length = (
            match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
        )
    payload = block[header_length:]
    return {
        "http_head": block[:header_length],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except (ValueError, OverflowError):
        return None
