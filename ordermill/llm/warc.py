"""Write web pages to WARC archives with payload deduplication, and read them back with digest verification.

Each task streams archives of bounded size to or from a file system that Arrow supports, such as HDFS, S3 or a shared
mount. An archive is committed only once the manifest lists it. Spark itself writes the manifest, so a failed or retried
task can only leave orphaned files that are never read.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    length,
    make_valid_utf8,
    sha2,
    struct,
)

from ordermill.llm.columns import sanitize_text
from ordermill.llm.tasks import ddl_to_arrow_schema, add_library_to_worker_path
from ordermill.llm.warc_format import Record, encode_record, read_records
from ordermill.operators.frames import get_shuffle_partitions
from ordermill.operators.joins import lookup, salted_lookup
from ordermill.sources.files import HadoopFileSystem, join_path
from ordermill.sources.scratch import materialize

_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_RECORDS_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, date string, page_id string, "
    "refers_to string, payload binary, payload_bytes string, payload_digest string, problem string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record for every row of `pages`, and return the manifest: `archive`, `n_records` and `n_bytes`.

    The payload is the UTF-8 encoded `html`, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest `page_id` is stored as a response and the others as revisits of it. Rows
    that tie for the smallest ID are all responses, and null IDs sort last. The header for a null ID or `url` is
    omitted, and spaces and control characters in URLs are percent-encoded. Empty input produces no archives.

    Args:
        pages: Rows with an integer `page_id`, a `url` and `html`.
        output_dir: A directory with no existing manifest. The manifest is written to its `manifest` subdirectory.
        captured_at: The capture timestamp for all records. Defaults to the current time.
        min_revisit_bytes: Smaller payloads are always stored, since a revisit record would not save space.
        archive_bytes: An archive is closed once it reaches this size.
        compression_level: The gzip compression level.
    """
    spark = pages.sparkSession
    output_dir = HadoopFileSystem(spark).qualified(output_dir)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = materialize(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(date, compression_level, **page)
            for batch in batches
            for page in _iter_rows(batch)
        )
        for member in members:
            archive = join_path(output_dir, f"{uuid.uuid4().hex}.warc.gz")
            n_records = 0
            filesystem, path = _open(archive)
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                while member:
                    stream.write(member)
                    n_records, n_bytes = n_records + 1, stream.tell()
                    member = next(members, None) if n_bytes < archive_bytes else None
            yield pa.record_batch(
                {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    add_library_to_worker_path(spark)
    digest_counts = duplicate_digests.select("digest", "copies")
    # Only duplicate payloads are looked up. If there are few, Spark broadcasts the lookup and avoids shuffling pages.
    annotated_pages = salted_lookup(
        payloads,
        duplicate_digests.drop("copies"),
        "digest",
        digest_counts,
        struct("page_id", "url"),
    )
    annotated_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        join_path(output_dir, "manifest")
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of the archives that `write_archives` committed to a directory."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(archive_dir, "manifest")
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list `*.warc.gz` paths as `archive`, for a directory without a manifest, such as crawler output."""
    files = spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def read_archives(archives: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read each `archive` and return one row per record.

    The columns are `archive`, `offset`, `record_type`, `record_id`, `url`, `date`, `page_id`, `refers_to` (the original
    page of a revisit), `payload` (null for a revisit), `payload_bytes` and `payload_digest` (both of the full payload)
    and `problem`. `problem` is null if the record's length and digests are valid. Corruption is always reported in that
    column rather than skipped, and does not affect intact records.
    """
    spark = archives.sparkSession
    schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            filesystem, path = _open(archive)
            rows, buffered_bytes = [], 0
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    add_library_to_worker_path(spark)
    records = (
        archives.select("archive")
        .repartition(get_shuffle_partitions(spark), "archive")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )
    numeric_cols = ("page_id", "refers_to", "payload_bytes")
    return records.withColumns(
        {name: col(name).try_cast("long") for name in numeric_cols}
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Restore `page_id`, `url` and `html` from valid responses and revisits. Unmatched revisits have null `html`."""
    valid_records = materialize(
        records.filter(
            col("problem").isNull() & col("record_type").isin("response", "revisit")
        )
    )
    responses, revisits = (
        valid_records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    payloads = referenced_responses.groupBy("payload_digest").agg(
        first("payload").alias("payload")
    )
    pages = responses.unionByName(
        lookup(revisits.drop("payload"), payloads, "payload_digest")
    )
    return pages.select(
        "page_id", "url", make_valid_utf8(col("payload").cast("string")).alias("html")
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()


def _encode_page_record(
    date: str,
    compression_level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "Refers-To-Page-ID": original,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers,
        http_header.encode() + (b"" if is_revisit else payload),
        compression_level,
    )


def _record_to_row(archive: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = record.payload
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": get_header("page-id"),
        "refers_to": get_header("refers-to-page-id"),
        "payload": payload,
        "payload_bytes": (
            record.http_headers.get("content-length")
            if payload is None
            else str(len(payload))
        ),
        "payload_digest": get_header("warc-payload-digest"),
        "problem": record.problem,
    }


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
