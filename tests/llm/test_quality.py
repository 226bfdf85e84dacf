"""Test quality signals against a Python reference, and document-level and host-level filtering."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ordermill.llm.quality import drop_low_quality, host_failure_rates, evaluate_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, largest_partition_share


def compute_expected_signals(content: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", content)
    lines = [line for line in content.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", content))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", " \n", "#😀\t", "a\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 3)],
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        text(1, 60_000) + " " + text(1, 30_000),
        "x " * 100_000,
    ]
    quality_df = evaluate_quality(make_documents(spark, texts))
    signals_df = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(signals_df) == to_multiset(
        (doc_id, *compute_expected_signals(content or ""))
        for doc_id, content in enumerate(texts)
    )


def test_quality_rules_and_thresholds(spark):
    passage = text(1, 15)
    cases = {
        text(2, 20): [],
        text(2, 19): ["too_short"],
        f"{passage} x {text(2, 68)} y {passage}": [],
        f"{passage} x {text(2, 67)} y {passage}": ["repeated_passages"],
        text(2, 50) + "#" * 10: [],
        text(2, 50) + "#" * 11: ["symbols"],
        text(2, 50) + "\nagain" * 3: [],
        text(2, 50) + "\nagain" * 4: ["duplicate_lines"],
        text(2, 50).upper(): ["shouting"],
        " ".join(f"{word} {word}" for word in generate_words(2, 50)): ["stutter"],
    }
    quality_df = evaluate_quality(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, content, None) for doc_id, content in enumerate(cases)],
        )
    )
    expected = [
        (doc_id, failed_rules, not failed_rules, None)
        for doc_id, failed_rules in enumerate(cases.values())
    ]
    assert to_multiset(
        quality_df.select("doc_id", "failed_rules", "kept", "host_failure_rate")
    ) == to_multiset(expected)


def test_drops_passing_documents_from_low_quality_host_unless_sample_is_small(
    shuffling_spark,
):
    counts_by_host = {f"good{index}": (45, 5) for index in range(20)} | {
        "farm": (6, 54),
        "tiny": (1, 2),
    }
    rows = [
        (None, content, host)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for content in [text(1, 30)] * n_passed + ["x"] * n_failed
    ]
    retained_counts_df = (
        drop_low_quality(make_df(shuffling_spark, DOCUMENT_SCHEMA, rows))
        .groupBy("source")
        .count()
    )
    assert dict(retained_counts_df.collect()) == {
        host: n_passed
        for host, (n_passed, _) in counts_by_host.items()
        if host != "farm"
    }


def test_evaluate_quality_avoids_skew_from_hot_and_null_hosts(rigid_spark):
    rows = [
        (None, "same", ["hot", None, f"host{index}"][index % 3])
        for index in range(3000)
    ]
    assert (
        largest_partition_share(
            evaluate_quality(make_df(rigid_spark, DOCUMENT_SCHEMA, rows))
        )
        < 0.1
    )


def test_drop_low_quality_avoids_skew_from_hot_host(rigid_spark):
    rows = [
        (None, text(1, 20), ["hot", None, f"host{index}"][index % 3])
        for index in range(3000)
    ]
    assert (
        largest_partition_share(
            drop_low_quality(
                make_df(rigid_spark, DOCUMENT_SCHEMA, rows + [(1, "x", "farm")] * 99)
            )
        )
        < 0.1
    )


def test_host_failure_rates_match_posterior_mean_under_true_prior(spark):
    rng = random.Random(0)
    rates = [rng.betavariate(2, 8) for _ in range(1500)]
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in enumerate(rates)
        for _ in range(1 + host % 30)
    ]
    for row in host_failure_rates(
        make_df(spark, "host int, failed boolean", outcomes)
    ).collect():
        assert row.host_failure_rate == pytest.approx(
            (row.n_failed + 2) / (row.n_docs + 10), abs=0.04
        )


def test_preserves_schema_and_retained_rows_with_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(1, text(1, 30), "s")] * 2 + [(2, None, "s")])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
