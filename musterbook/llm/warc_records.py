"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31


class CorruptArchive(ValueError):
    """Raised when an archive's contents don't match its headers or manifest."""


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record with the non-null ``fields`` plus the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    record = b"".join([VERSION_LINE, header.encode(), b"\r\n", block, BLANK_LINE])
    return compressor.compress(record) + compressor.flush()


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from an uncompressed stream, verifying its digest."""
    while line := stream.readline():
        if line != VERSION_LINE:
            raise CorruptArchive(f"a record starts with {line[:20]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != BLANK_LINE or fields.get("WARC-Block-Digest") != digest(
            block
        ):
            raise CorruptArchive(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block
