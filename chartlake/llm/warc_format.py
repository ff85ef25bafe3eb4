"""Serialize WARC records (ISO 28500) and read them sequentially, filtering on their headers."""

import base64
import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import SEEK_CUR, BufferedReader, BytesIO
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

from pyarrow import fs

# Gzip member header with the 'sl' extra field, where crawlers store the compressed and uncompressed sizes.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_GZIP_MEMBER_PREFIX) + struct.calcsize(_MEMBER_SIZES_FORMAT)
_BLANK_LINE = b"\r\n\r\n"
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_MAX_LINE_BYTES = 2**24
_PEEK_BYTES = 512

Headers = dict[str, str]
# Decides from a record's headers whether to read its content block. Header names are lowercase.
HeaderPredicate = Callable[[Headers], bool]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def pack_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null headers and escaping line breaks in the rest."""
    lines = [
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}"
        for name, value in headers.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        _MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record)
    )
    return (
        _GZIP_MEMBER_PREFIX
        + struct.pack(
            _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
        )
        + body
    )


def read_records(
    file: BufferedReader, predicate: HeaderPredicate
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield `(headers, block)` for each record, with `block` set to None if `predicate` rejects the headers.

    Rejected blocks are skipped with a seek in uncompressed files and in gzip members that declare their size. In
    other gzip files they must be decompressed, but are discarded chunk by chunk. Corrupt input raises an error.
    """
    while prefix := file.read(_MEMBER_HEADER_BYTES):
        if (
            prefix[:4] == _GZIP_MEMBER_PREFIX[:4]
            and prefix[10:16] == _GZIP_MEMBER_PREFIX[10:]
        ):
            yield _read_member(file, prefix, predicate)
        else:
            file.seek(-len(prefix), SEEK_CUR)
            yield from _read_stream(
                (
                    gzip.GzipFile(fileobj=file)
                    if prefix[:2] == _GZIP_MEMBER_PREFIX[:2]
                    else file
                ),
                predicate,
            )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header section and raw body."""
    head, _, body = block.partition(_BLANK_LINE)
    if b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head.decode("latin-1"), body


def format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_member(
    file: BinaryIO, member_header: bytes, predicate: HeaderPredicate
) -> tuple[Headers, bytes | None]:
    """Decompress just enough of a gzip member to parse its WARC headers, and the rest only if they match."""
    remaining_bytes = struct.unpack_from(
        _MEMBER_SIZES_FORMAT, member_header, len(_GZIP_MEMBER_PREFIX)
    )[0] - len(member_header)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record = bytearray()
    decompressor.decompress(member_header)
    while _BLANK_LINE not in record and remaining_bytes > 0:
        chunk = _read_exactly(file, min(remaining_bytes, max(_PEEK_BYTES, len(record))))
        record += decompressor.decompress(chunk)
        remaining_bytes -= len(chunk)
    header_stream = BytesIO(record)
    headers = _read_headers(header_stream, header_stream.readline())
    if not predicate(headers):
        _skip(file, remaining_bytes)
        return headers, None
    record += decompressor.decompress(_read_exactly(file, remaining_bytes))
    return headers, _read_exactly(
        BytesIO(record[header_stream.tell() :]), int(headers["content-length"])
    )


def _read_stream(
    stream: BinaryIO, predicate: HeaderPredicate
) -> Iterator[tuple[Headers, bytes | None]]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            headers = _read_headers(stream, line)
            consume_block = _read_exactly if predicate(headers) else _skip
            yield headers, consume_block(stream, int(headers["content-length"]))


def _read_headers(stream: BinaryIO, first_line: bytes) -> Headers:
    """Parse WARC headers, unfolding continuation lines and joining repeated fields with commas."""
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"A WARC record cannot start with {first_line[:20]!r}.")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdigit():
        raise ValueError("A WARC record lacks its Content-Length.")
    return headers


def _read_exactly(stream: BinaryIO, count: int) -> bytes:
    data = stream.read(count)
    if len(data) != count:
        raise EOFError("The archive ends inside a record.")
    return data


def _skip(stream: BinaryIO, count: int) -> None:
    """Skip `count` bytes, reading the last one because a seek alone would not detect a truncated file."""
    if count:
        stream.seek(count - 1, SEEK_CUR)
        _read_exactly(stream, 1)
