"""Streaming WARC 1.1 reader and writer that holds at most one header and one chunk in memory."""

import base64
import gzip
import hashlib
import io
import math
import string
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field that stores the record's id from its source table.
SOURCE_ID_FIELD = "WARC-Source-ID"

# Headers are read fully into memory, so longer ones are reported as malformed.
MAX_HEADER_BYTES = 16 << 20

_GZIP_MAGIC = b"\x1f\x8b"


class MalformedRecordError(ValueError):
    """Raised when a record is truncated or does not follow the WARC format."""


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(out: BinaryIO, header: dict, chunks: Iterable[bytes]) -> None:
    """Write a response or revisit record as one gzip member. Revisits do not consume ``chunks``."""
    is_revisit = header["refers_to"] is not None
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": header["content_type"],
            "Content-Length": header["payload_bytes"],
        },
    )
    remaining_bytes = 0 if is_revisit else header["payload_bytes"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": header["record_id"],
        "WARC-Date": header["date"],
        "WARC-Target-URI": quote(
            header["url"] or "about:blank", safe=string.punctuation
        ),
        SOURCE_ID_FIELD: header["id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": header["refers_to"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(header['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + remaining_bytes,
    }
    compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
    out.write(compressor.compress(_encode_header("WARC/1.1", fields) + http_header))
    for chunk in () if is_revisit else chunks:
        out.write(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise MalformedRecordError(
            f"the chunks of {header['record_id']} do not add up to its length"
        )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk table rows from a plain or gzipped archive.

    If the archive is corrupt, a final row reports the error in ``problem``.
    """
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    record_id = None
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            record_id = None
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise MalformedRecordError(
                    "a record does not begin with a WARC version"
                )
            headers, _ = _read_fields(stream, len(line))
            record_id = headers.get("warc-record-id")
            for chunk in _read_payload(stream, headers, chunk_bytes):
                yield {"record_id": record_id, **chunk}
    except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_id": record_id, "last": True, "problem": str(error)}


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_fields(
    stream: BinaryIO, bytes_read: int, end: float = math.inf
) -> tuple[dict[str, str], int]:
    """Parse the header fields that follow a first line of ``bytes_read`` bytes.

    Returns the fields, keyed by lowercase name, and the total header size in bytes. Parsing stops
    at an empty line or at the ``end`` of the enclosing block.
    """
    fields, name = {}, ""
    while line := stream.readline(min(end, MAX_HEADER_BYTES + 1) - bytes_read):
        bytes_read += len(line)
        if bytes_read > MAX_HEADER_BYTES:
            raise MalformedRecordError(
                f"a header is longer than {MAX_HEADER_BYTES} bytes"
            )
        text = line.decode(errors="replace").strip()
        if not text:
            break
        if name and line.startswith((b" ", b"\t")):
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _read_payload(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[dict]:
    """Yield a record's content block, excluding any HTTP header, as one or more chunks."""
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise MalformedRecordError("a record has no valid Content-Length")
    payload_bytes, http = int(length), None
    if headers.get("content-type", "").startswith("application/http"):
        first_line = stream.readline(min(payload_bytes, MAX_HEADER_BYTES))
        fields, header_bytes = _read_fields(stream, len(first_line), payload_bytes)
        http = {
            "first_line": first_line.decode(errors="replace").strip(),
            "headers": fields,
        }
        payload_bytes -= header_bytes
    digest = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(offset + chunk_bytes, payload_bytes)
        data = stream.read(end - offset)
        if len(data) < end - offset:
            raise MalformedRecordError("the archive ends within a record")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": encode_base32(digest.digest()),
            "last": end == payload_bytes,
            **({"headers": headers, "http": http} if end == payload_bytes else {}),
        }
