"""Test WARC round trips, revisit records and recovery from deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from ordermill.llm.warc import (
    list_archives,
    read_archives,
    restore_pages,
    write_archives,
)
from ordermill.llm.warc_format import encode_record, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

GZIP_MEMBER = encode_record({"WARC-Type": "resource"}, b"content", 6)


def read_record_errors(
    archive: bytes, max_record_bytes: int = 1000
) -> list[str | None]:
    return [
        record.problem for record in read_records(io.BytesIO(archive), max_record_bytes)
    ]


def replace_in_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(GZIP_MEMBER).replace(old, new))


@pytest.mark.parametrize("read_bytes", [1, len(GZIP_MEMBER), 4096])
def test_reads_gzip_members_regardless_of_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr("ordermill.llm.warc_format._READ_BYTES", read_bytes)
    blocks = [
        b"content",
        b"",
        random.Random(0).randbytes(20_000),
        gzip.decompress(GZIP_MEMBER),
        GZIP_MEMBER,
    ]
    members = [encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), 10**6))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:count])) for count in range(len(members))
    ]


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (replace_in_member(b"content", b"CONTENT"), "block digest"),
        (replace_in_member(b"Length: 7", b"Length: 6"), "stated length"),
        (replace_in_member(b"Length: 7", b"Length: x"), "stated length"),
        (replace_in_member(b"WARC/1.1", b"HTTP/1.1"), "stated length"),
        (encode_record({}, bytes(10**6), 6), "more than allowed"),
    ],
    ids=["digest", "length", "no length", "version", "size"],
)
def test_reports_invalid_record_and_continues_reading(member, problem):
    previous_error, error, next_error = read_record_errors(
        GZIP_MEMBER + member + GZIP_MEMBER
    )
    assert previous_error is None and next_error is None and problem in error


@pytest.mark.parametrize("read_bytes", [1, len(GZIP_MEMBER), 4096])
def test_reports_corrupt_gzip_and_resumes_at_next_record(monkeypatch, read_bytes):
    monkeypatch.setattr("ordermill.llm.warc_format._READ_BYTES", read_bytes)
    gzip_error = "the compressed data are damaged"
    assert read_record_errors(GZIP_MEMBER + GZIP_MEMBER[:-3]) == [
        None,
        "the archive ends inside a record",
    ]
    assert read_record_errors(GZIP_MEMBER + b"garbage" + GZIP_MEMBER) == [
        None,
        gzip_error,
        None,
    ]
    assert read_record_errors(
        b"garbage" * 2000 + GZIP_MEMBER[:3] + gzip.compress(b"no record") + GZIP_MEMBER
    ) == [gzip_error, None]
    assert read_record_errors(b"") == []


def test_byte_flip_or_truncation_does_not_affect_other_records():
    flipped_members = [
        GZIP_MEMBER[:i] + bytes([GZIP_MEMBER[i] ^ 0x5A]) + GZIP_MEMBER[i + 1 :]
        for i in range(len(GZIP_MEMBER))
    ]
    for corrupt_member in flipped_members + [
        GZIP_MEMBER[:i] for i in range(1, len(GZIP_MEMBER))
    ]:
        first, affected_record, *rest = read_records(
            io.BytesIO(GZIP_MEMBER + corrupt_member + 2 * GZIP_MEMBER), 10**6
        )
        expected_intact = [
            (0, None),
            *[
                (len(corrupt_member) + count * len(GZIP_MEMBER), None)
                for count in (1, 2)
            ],
        ]
        assert [
            (record.offset, record.problem) for record in (first, *rest)
        ] == expected_intact
        assert affected_record.problem or affected_record.payload == b"content"


def test_reads_valid_records_from_corrupt_file(spark, tmp_path):
    (tmp_path / "damaged.warc.gz").write_bytes(
        GZIP_MEMBER + GZIP_MEMBER[:40] + bytes(3 << 20) + GZIP_MEMBER + GZIP_MEMBER[:40]
    )
    records = (
        read_archives(list_archives(spark, str(tmp_path))).orderBy("offset").collect()
    )
    assert [record.problem is None for record in records] == [True, False, True, False]


def test_reads_crawler_archive_with_base32_digests(spark, tmp_path):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"<p>hi").digest()).decode()
    folded_content_type = "application/http;\r\n msgtype=response"
    headers = {
        "WARC-Type": "response",
        "content-type": folded_content_type,
        "WARC-Payload-Digest": digest,
    }
    members = [
        encode_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + payload, 6)
        for payload in (b"<p>hi", b"<p>ho")
    ]
    (tmp_path / "a crawl 100%.warc.gz").write_bytes(b"".join(members))
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    assert to_multiset(records_df.select("payload_bytes", "problem")) == to_multiset(
        [(5, None), (5, "the payload digest does not match")]
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    shuffling_spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    pages = [
        (100 + i, f"http://a.example/é/{i}", html)
        for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        (9, None, at_threshold),
        *[(3, "", at_threshold)] * 2,
        (None, None, at_threshold),
        (None, None, "y" * 200),
    ]
    pages += [(4, "u", below_threshold), (5, "u", below_threshold)]
    pages += [(6, "u", text(1, 900_000)), (7, "u", "\r\n\r\nWARC/1.1\r\n")]
    archive_dir = tmp_path / "my archives"
    pages_df = with_conflicting_columns(make_df(shuffling_spark, PAGE_SCHEMA, pages))
    manifest_df = write_archives(pages_df, str(archive_dir), archive_bytes=2000)
    assert to_multiset(manifest_df.select("n_bytes")) == to_multiset(
        (path.stat().st_size,) for path in archive_dir.glob("*.warc.gz")
    )
    assert manifest_df.count() > 2
    (archive_dir / "left by a lost task.warc.gz").write_bytes(GZIP_MEMBER)

    records_df = read_archives(manifest_df)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected = [
        (page_id, len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}", None)
        for page_id, payload in payloads
    ]
    assert to_multiset(
        records_df.select("page_id", "payload_bytes", "payload_digest", "problem")
    ) == to_multiset(expected)
    revisits_df = records_df.filter("record_type = 'revisit' OR refers_to IS NOT NULL")
    assert to_multiset(
        revisits_df.select("page_id", "refers_to", "payload")
    ) == to_multiset([(9, 3, None), (None, 3, None)])
    assert to_multiset(restore_pages(records_df)) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in pages
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(1, "http://a.example/ x\r\nPage-ID: 2", "")]
    )
    [record] = read_archives(write_archives(pages_df, str(tmp_path))).collect()
    assert (record.page_id, record.url) == (
        1,
        "http://a.example/%20x%0D%0APage-ID:%202",
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    manifest_df = write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert manifest_df.collect() == [] == read_archives(manifest_df).collect()
