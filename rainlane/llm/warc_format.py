"""Stream WARC 1.1 records (ISO 28500) to and from chunk rows without buffering whole records in memory."""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

_DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_GZIP_LEVEL = 4
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


def with_heads(chunks: Iterable[dict], date: str) -> Iterator[dict]:
    """Add a ``head`` to each record's first chunk, built from its ``record`` metadata."""
    for row in chunks:
        yield (
            row | {"head": _build_header(row["record"], date)}
            if row["chunk_no"] == 0
            else row
        )


def verified(chunks: Iterable[dict]) -> Iterator[dict]:
    """Yield chunk rows, raising on the first missing chunk, duplicate chunk or running digest mismatch."""
    expected_key = None
    for row in chunks:
        chunk_key = archive, record_no, chunk_no = (
            row["archive"],
            row["record_no"],
            row["chunk_no"],
        )
        if expected_key is None:
            expected_key = (archive, record_no, 0)
            digest = hashlib.sha256()
        digest.update(row["chunk"])
        if chunk_key != expected_key or digest.hexdigest() != row["digest_so_far"]:
            break
        expected_key = None if row["is_last"] else (archive, record_no, chunk_no + 1)
        yield row
    if expected_key:
        raise CorruptArchiveError(
            "{}: record {} lacks its true chunk {}".format(*expected_key)
        )


def compress_records(chunks: Iterable[dict]) -> Iterator[bytes]:
    """Compress ordered chunk rows into archive bytes, with one gzip member per record."""
    for row in chunks:
        if row["chunk_no"] == 0:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
            yield compressor.compress(row["head"])
        yield compressor.compress(row["chunk"])
        if row["is_last"]:
            yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def stream_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from a plain or gzipped archive. The payload of an HTTP message is its raw, undecoded body.

    The ``head`` field of a record's first row holds all the bytes that precede the payload.
    """
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    record_no = 0
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(stream, line, record_no, chunk_bytes)
            record_no += 1
        elif line.strip():
            raise CorruptArchiveError(
                f"Record {record_no} does not start with a version line"
            )


def _build_header(record: dict, date: str) -> bytes:
    http_header = _HTTP_HEADER % record["size"]
    is_revisit = record["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(record["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=punctuation),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": _DIGEST_LABEL + record["digest"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_urn(record["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else record["size"]),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + http_header


def _format_urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id, version=5).urn}>"


def _read_header_fields(
    stream: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Parse headers up to a blank line. Return the fields, keyed by lowercase name, and the raw bytes consumed."""
    fields, name, consumed = {}, "", bytearray()
    while (line := stream.readline(max_bytes - len(consumed))).strip(b"\r\n"):
        consumed += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes(consumed + line)


def _read_record_chunks(
    stream: BinaryIO, version_line: bytes, record_no: int, chunk_bytes: int
) -> Iterator[dict]:
    fields, warc_header = _read_header_fields(stream, _MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError(f"Record {record_no} has no length")
    head = version_line + warc_header
    size = int(fields["content-length"])
    if fields.get("content-type", "").lower().startswith("application/http"):
        _, http_header = _read_header_fields(stream, min(size, _MAX_HEADER_BYTES))
        head = head + http_header
        size = size - len(http_header)
    page_id = fields.get("warc-page-id", "")
    record = {
        "record_no": record_no,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "original_id": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
    }
    expected = fields.get("warc-payload-digest", "").lower()
    digest = hashlib.sha256()
    is_verifiable = (
        expected.startswith(_DIGEST_LABEL)
        and len(expected) == len(_DIGEST_LABEL) + 2 * digest.digest_size
    )
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        digest.update(chunk := stream.read(end - start))
        if len(chunk) < end - start:
            raise CorruptArchiveError(f"Record {record_no} is cut short")
        is_complete_response = end == size and record["record_type"] == "response"
        if (
            is_complete_response
            and is_verifiable
            and expected != _DIGEST_LABEL + digest.hexdigest()
        ):
            raise CorruptArchiveError(
                f"Record {record_no} does not have the digest that it declares"
            )
        progress = {
            "is_last": end == size,
            "bytes_so_far": end,
            "digest_so_far": digest.hexdigest(),
        }
        yield record | {
            "chunk_no": chunk_no,
            "head": None if chunk_no else head,
            "chunk": chunk,
        } | progress
