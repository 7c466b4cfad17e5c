"""Stream WARC 1.1 records (ISO 28500) in chunks, without buffering whole records in memory."""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa

# Schema of the chunked record table. Every record has a chunk 0, the only chunk with headers.
CHUNKS = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
    }
)

# The reader adds the base32 SHA-1 of the payload up to the chunk's end, and a last-chunk flag.
READ_CHUNKS = pa.schema(
    [*CHUNKS, ("running_digest", pa.string()), ("is_last", pa.bool_())]
)

_GZIP_FRAME = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_MAX_HEAD_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when bytes or chunks do not form complete, valid records."""


def write_record(
    out: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    """Write a record as one gzip member, consuming ``remaining_chunks`` until it is complete."""
    http_head = first_chunk["http_head"] or b""
    remaining_bytes = first_chunk["payload_bytes"]
    fields = [
        (name, value)
        for name, value in first_chunk["headers"] or ()
        if value is not None
    ]
    fields = [field for field in fields if field[0].lower() != "content-length"]
    fields.append(("Content-Length", str(len(http_head) + remaining_bytes)))
    lines = (
        f"{name}: {line}\r\n" for name, value in fields for line in value.split("\n")
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAME)
    out.write(
        compressor.compress(f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_head)
    )
    for chunk_no in count():
        chunk = next(remaining_chunks, None) if chunk_no else first_chunk
        is_in_order = chunk and (chunk["record_id"], chunk["chunk_no"]) == (
            first_chunk["record_id"],
            chunk_no,
        )
        if not is_in_order or len(chunk["data"]) > remaining_bytes:
            raise CorruptArchiveError(
                f"chunk {chunk_no} of {first_chunk['record_id']} is missing or too long"
            )
        out.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if not remaining_bytes:
            break
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into rows with the ``READ_CHUNKS`` schema."""
    while version_line := stream.readline(_MAX_HEAD_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version_line[:40]!r}")
        headers = _fields(_read_header_lines(stream, math.inf))
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} has no length"
            )
        length = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = b"".join(_read_header_lines(stream, length))
        yield from _read_chunks(
            stream, headers, http_head, length - len(http_head), chunk_bytes
        )


def _read_header_lines(stream: BinaryIO, block_bytes: float) -> Iterator[bytes]:
    """Yield lines up to and including the next empty line, or until the end of the block."""
    size = 0
    while line := stream.readline(min(block_bytes, _MAX_HEAD_BYTES + 1) - size):
        if (size := size + len(line)) > _MAX_HEAD_BYTES:
            raise CorruptArchiveError(f"a head is longer than {_MAX_HEAD_BYTES} bytes")
        yield line
        if line in (b"\r\n", b"\n"):
            return


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers by lowercase name, unfolding lines and joining duplicates with line feeds."""
    fields, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines if not raw.isspace()):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields


def _read_chunks(
    stream: BinaryIO,
    headers: dict[str, str],
    http_head: bytes,
    size: int,
    chunk_bytes: int,
) -> Iterator[dict]:
    hasher = hashlib.sha1()
    record_id = headers.get("warc-record-id")
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        data = stream.read(expected_bytes := min(chunk_bytes, size - offset))
        if len(data) < expected_bytes:
            raise CorruptArchiveError(f"record {record_id} is cut off")
        hasher.update(data)
        running_digest = base64.b32encode(hasher.digest()).decode()
        is_last = offset + expected_bytes == size
        if is_last and _has_digest_mismatch(
            headers, {running_digest, hasher.hexdigest().upper()}
        ):
            raise CorruptArchiveError(f"record {record_id} does not match its digest")
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "headers": None if chunk_no else list(headers.items()),
            "http_head": None if chunk_no else http_head,
            "payload_bytes": size,
            "data": data,
            "running_digest": running_digest,
            "is_last": is_last,
        }


def _has_digest_mismatch(headers: dict[str, str], digest_encodings: set[str]) -> bool:
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    has_full_payload = headers.get("warc-type") != "revisit" and not is_partial
    return (
        has_full_payload
        and algorithm == "SHA1"
        and declared_digest not in digest_encodings
    )
