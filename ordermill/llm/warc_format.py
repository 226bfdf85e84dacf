"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Generator, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10
# Enough bytes to cover a member's gzip header, its Huffman tables and the first line of its record.
_PROBE_BYTES = 2 << 10
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed gzip member at `offset`, with lowercase header names.

    `problem` is None if the record's framing and digests are valid.
    """

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, adding block digest and length headers and omitting headers set to None."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    return gzip.compress(
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of an archive in order, holding one in memory at a time.

    Invalid framing, digest mismatches and oversized records are reported without stopping the read. Corrupt gzip data
    is also reported, and reading resumes at the next member that starts with the WARC version prefix. The stream only
    needs to be seekable for this recovery.
    """
    offset = 0
    while (
        corrupt_offset := (
            yield from _read_until_corruption(stream, offset, max_record_bytes)
        )
    ) is not None:
        offset = stream.seek(_find_next_member(stream, corrupt_offset + 1))


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip member at or after `offset` with the WARC version prefix, or of EOF."""
    while True:
        stream.seek(offset)
        buffer = stream.read(_READ_BYTES + _PROBE_BYTES)
        pos = -1
        while 0 <= (pos := buffer.find(_GZIP_MAGIC, pos + 1)) < _READ_BYTES:
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WBITS).decompress(
                        buffer[pos : pos + _PROBE_BYTES], len(_VERSION)
                    )
                    == _VERSION
                ):
                    return offset + pos
        if len(buffer) <= _READ_BYTES:
            return offset + len(buffer)
        offset += _READ_BYTES


def _read_until_corruption(
    stream: BinaryIO, offset: int, max_record_bytes: int
) -> Generator[Record, None, int | None]:
    """Yield records from a stream positioned at `offset`.

    Return the offset of the first member that fails to decompress, or None if there is no such member.
    """
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        start = offset
        while not decompressor.eof:
            if not pending:
                yield Record(start, {}, {}, None, "the archive ends inside a record")
                return start
            try:
                chunk = decompressor.decompress(pending)
            except zlib.error:
                yield Record(start, {}, {}, None, "the compressed data are damaged")
                return start
            size += len(chunk)
            if size <= max_record_bytes:
                chunks.append(chunk)
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        if size > max_record_bytes:
            yield Record(
                start, {}, {}, None, f"the record has {size} bytes, more than allowed"
            )
        else:
            yield _parse_record(start, b"".join(chunks))
    return None


def _parse_record(offset: int, member: bytes) -> Record:
    raw_headers, _, body = member.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if (
        not raw_headers.startswith(_VERSION)
        or not re.fullmatch("[0-9]{1,18}", length)
        or body[int(length) :] != _BLANK_LINE
    ):
        return Record(
            offset,
            headers,
            {},
            None,
            "the member is not one record of its stated length",
        )
    block = payload = body[: int(length)]
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_http_headers)
    # A revisit's payload digest describes the original record, so it cannot be verified here.
    if headers.get("warc-type") == "revisit":
        payload = None
    for name, content in (("block", block), ("payload", payload)):
        expected_digest = headers.get(f"warc-{name}-digest")
        if (
            expected_digest
            and content is not None
            and not _digest_matches(expected_digest, content)
        ):
            return Record(
                offset,
                headers,
                http_headers,
                payload,
                f"the {name} digest does not match",
            )
    return Record(offset, headers, http_headers, payload, None)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Return whether the content matches an `algorithm:value` digest, in hex or in base32 as most crawlers write it."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
