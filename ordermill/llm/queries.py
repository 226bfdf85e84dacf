"""Predefined queries that run each operator on the `documents`, `pages` and `benchmark` tables of a corpus directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    substring_index,
    transform,
)

from ordermill.llm import bpe, pii, secrets
from ordermill.llm.columns import sanitize_text
from ordermill.llm.decontamination import find_contamination
from ordermill.llm.html_extraction import extract_main_text
from ordermill.llm.licenses import find_licenses
from ordermill.llm.near_duplicates import find_near_duplicate_groups
from ordermill.llm.quality import evaluate_quality
from ordermill.llm.sharding import assign_shards
from ordermill.llm.warc import read_archives, write_archives
from ordermill.sources.files import join_path
from ordermill.sources.scratch import new_scratch_path

NUM_SHARDS = 16


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def get_word_tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the word-level BPE tokenizer in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, corpus_dir, "documents"), get_word_tokenizer_path()
    )
    return bpe.decode(encoded, get_word_tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the verified spans, and a list of all spans."""
    docs = read_table(spark, corpus_dir, "documents")
    detections = pii.find_pii(docs, pii.train_tagger(pii.label_by_pattern(docs)))
    return _build_span_report(detections, col("verified"), pii.PATTERN_KINDS)


def leaked_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the pattern matches, and a list of all spans."""
    detections = secrets.find_secrets(read_table(spark, corpus_dir, "documents"))
    pattern_spans = F.filter(
        "spans", lambda span: span.kind.isin(*secrets.PATTERN_KINDS)
    )
    return _build_span_report(detections, pattern_spans, secrets.PATTERN_KINDS)


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and describe each record as it is read back."""
    records = read_archives(
        write_archives(
            read_table(spark, corpus_dir, "pages"), new_scratch_path(spark, "archives")
        )
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    is_verified = col("problem").isNull().alias("verified")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", is_verified
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item that it quotes."""
    return find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def license_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find all license texts and notices in the documents."""
    return find_licenses(read_table(spark, corpus_dir, "documents"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result. `base_failed` flags those too short or too repetitive."""
    results = evaluate_quality(read_table(spark, corpus_dir, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_passages"])
    ).alias("base_failed")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    failure_rate = F.round("host_failure_rate", 6).alias("host_failure_rate")
    return results.select(
        "doc_id", *signal_cols, base_failed, "kept", failed_rules, failure_rate
    )


def mixture_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, returning each document's shard, slot, size and checksum."""
    text_bytes = sanitize_text().cast("binary")
    size = (length(text_bytes).cast("long") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_docs = assign_shards(read_table(spark, corpus_dir, "documents"), NUM_SHARDS)
    return sharded_docs.select(
        "doc_id", size, checksum, strategy, "shard", "slot", grown_shard, "source"
    )


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates, and flag the one to keep."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )
