"""Test the built-in queries on the sample corpus against pure Python reference implementations."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat_ws, lit
from tokenizers import Tokenizer

from ordermill.concurrency import run_concurrently
from ordermill.llm import pii, queries, secrets, sharding
from tests.llm import (
    test_near_duplicates,
    test_pii,
    test_quality,
    test_secrets,
    test_sharding,
)
from tests.support import to_multiset

SCHEMAS = {
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.leaked_secrets: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.benchmark_leaks: "doc_id bigint, item_id bigint, similarity double",
    queries.license_passages: "doc_id bigint, license string, form string, similarity double",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.mixture_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
}


@pytest.fixture(scope="module")
def results(spark, small_extract):
    def run_query(query):
        result_df = query(spark, small_extract)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(SCHEMAS[query])
        return result_df.collect()

    return dict(
        zip(
            SCHEMAS,
            run_concurrently(spark, [partial(run_query, query) for query in SCHEMAS]),
        )
    )


@pytest.fixture(scope="module")
def table(small_extract):
    def read_as_dict(table_name, key_col, value_col):
        return {
            row[key_col]: row[value_col]
            for row in pq.read_table(
                f"{small_extract}/{table_name}.parquet"
            ).to_pylist()
        }

    return read_as_dict


@pytest.fixture(scope="module")
def texts(table):
    return {
        doc_id: text or ""
        for doc_id, text in table("documents", "doc_id", "text").items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(results, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert to_multiset(results[queries.token_digests]) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "kinds", "find"),
    [
        (queries.personal_data, pii.PATTERN_KINDS, test_pii.pattern_spans),
        (queries.leaked_secrets, secrets.PATTERN_KINDS, test_secrets.pattern_spans),
    ],
)
def test_span_reports_include_all_pattern_matches_and_ignore_plain_prose(
    results, texts, query, kinds, find
):
    assert sorted(row.doc_id for row in results[query]) == sorted(texts)
    for doc_id, *counts, digest, spans in results[query]:
        matches = find(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert counts == [sum(match[0] == kind for match in matches) for kind in kinds]
        assert digest == sha256(",".join(expected_spans))
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        assert spans == "" or re.search("[0-9@=]", texts[doc_id])


def test_archived_pages(results, table):
    first_id_by_payload, expected = {}, []
    for page_id, page in sorted(table("pages", "page_id", "html").items()):
        payload_bytes = len((page or "").encode())
        original_id = (
            first_id_by_payload.setdefault(page, page_id)
            if payload_bytes >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, payload_bytes, sha256(page or ""), *record_fields, True)
        )
    assert to_multiset(results[queries.archived_pages]) == to_multiset(expected)


def test_benchmark_leaks(results, texts, table):
    items = table("benchmark", "item_id", "text")
    exact_matches = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert exact_matches and to_multiset(
        row[:2] for row in results[queries.benchmark_leaks]
    ) == to_multiset(exact_matches)


def test_license_passages(results, texts):
    license_by_notice = {
        "the MIT License": "MIT",
        "the Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for notice, name in license_by_notice.items()
        if notice in text
    }
    assert (
        expected and {row[:2] for row in results[queries.license_passages]} == expected
    )


def test_quality_verdicts_match_labels(results, texts, table):
    rows = results[queries.quality_verdicts]
    labels = table("labels", "doc_id", "quality")
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (doc_id, *test_quality.compute_expected_signals(text))
        for doc_id, text in texts.items()
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)
    labeled_rows = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    assert (
        sum(row.kept == labels[row.doc_id] for row in labeled_rows)
        >= 0.99 * len(labeled_rows)
        > 0
    )


def test_mixture_shards(results, texts):
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        row[:4] for row in results[queries.mixture_shards]
    ) == to_multiset(expected)
    test_sharding.assert_balanced_and_contiguous(
        results[queries.mixture_shards], queries.NUM_SHARDS
    )


def test_shard_checksums_are_computed_from_operator_output(
    spark, small_extract, texts, monkeypatch
):
    def assign_shards_and_corrupt_text(df, n_shards):
        # Deliberately corrupt the output text for this test.
        return sharding.assign_shards(df, n_shards).withColumn(
            "text", concat_ws("", "text", lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_corrupt_text)
    corrupted_texts = {doc_id: f"{text}!".encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in corrupted_texts.items()
    ]
    assert to_multiset(
        queries.mixture_shards(spark, small_extract).select(
            "doc_id", "size", "text_crc32"
        )
    ) == to_multiset(expected)


def test_duplicate_groups(results, texts):
    assert to_multiset(results[queries.duplicate_groups]) == to_multiset(
        test_near_duplicates.cluster_brute_force(texts)
    )


def test_main_texts(results, table):
    expected = []
    for page_id, page in table("pages", "page_id", "html").items():
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert to_multiset(
        (row.page_id, row.text, row.n_chars) for row in results[queries.main_texts]
    ) == to_multiset(expected)
