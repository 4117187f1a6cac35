"""Streaming serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEAD_BYTES = 16 * 2**20

_GZIP_WBITS = 31


class MalformedArchiveError(ValueError):
    """Raised when a file is not valid WARC or contains a truncated record."""


class Chunk(NamedTuple):
    """A chunk of a record's payload. A record without a payload has one empty chunk."""

    record_id: str | None
    record_no: (
        int  # position in the file; distinguishes records with missing or duplicate ids
    )
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    fields: dict[str, str]  # WARC header fields, keyed by lowercase name
    http_head: bytes | None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    out: BinaryIO,
    fields: Mapping[str, object],
    block_bytes: int,
    block: Iterable[bytes],
) -> None:
    """Write a record as a single gzip member, streaming its block one chunk at a time."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {block_bytes}", "", ""])
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    bytes_written = 0
    out.write(compressor.compress(header.encode()))
    for chunk in block:
        out.write(compressor.compress(chunk))
        bytes_written += len(chunk)
    if bytes_written != block_bytes:
        raise ValueError(
            f"a block announced as {block_bytes} bytes had {bytes_written}"
        )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of each record in an uncompressed stream, with a running SHA-1."""
    lines = iter(lambda: stream.readline(MAX_HEAD_BYTES), b"")
    for record_no, version in enumerate(filter(bytes.strip, lines)):
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record starts with {version[:40]!r}")
        fields = _parse_header_fields(_read_header_block(stream, MAX_HEAD_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record has no valid Content-Length")

        payload_bytes = int(fields["content-length"])
        http_head = None
        if fields.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_header_block(stream, min(payload_bytes, MAX_HEAD_BYTES))
            payload_bytes -= len(http_head)

        record_id = fields.get("warc-record-id")
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, payload_bytes or 1, chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise MalformedArchiveError(f"record {record_id} is cut short")
            hasher.update(data)
            digest = base32(hasher.digest())
            is_last = end == payload_bytes
            yield Chunk(
                record_id,
                record_no,
                chunk_no,
                data,
                end,
                digest,
                is_last,
                fields,
                http_head,
            )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }
