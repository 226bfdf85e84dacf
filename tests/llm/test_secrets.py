"""Test secret detection against a pure Python reference. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ordermill.llm.secrets import PATTERN_KINDS, AllowList, find_secrets, peak_entropy
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    text,
    with_conflicting_columns,
)
from tests.support import make_df

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(content: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, content, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", content)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", content) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, **options) -> list[list[tuple]]:
    rows = sorted(find_secrets(make_documents(spark, texts), **options).collect())
    return [[tuple(span) for span in row.spans] for row in rows]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += ["ABCDEF", "0123456789abcdef", "1234567", "x", "token=", "secret='"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size)) for size in range(300)],
        "token=token=12345678",
    ]
    texts += [
        f"{text(1, 200_000)} token={'ab' * 16}",
        "😀 passwd:12345678" * 20_000,
        "a" * 500_000,
    ]
    actual = [
        [span for span in spans if span[0] in PATTERN_KINDS]
        for spans in scan(spark, texts)
    ]
    assert actual == [pattern_spans(content or "") for content in texts]


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    candidates = ["".join(rng.choices("aaabbcdef", k=size)) for size in range(60)]
    entropy_df = make_df(spark, "run string", zip(candidates)).withColumn(
        "bits", peak_entropy(col("run"), "abcdef", 8)
    )
    for candidate, bits in entropy_df.collect():
        windows = [candidate[start : start + 8] for start in range(len(candidate) - 7)]
        assert bits == (pytest.approx(max(map(entropy, windows))) if windows else None)


def test_detects_random_strings_with_correct_charset_and_offsets(spark):
    rng = random.Random(2)
    alphabets = {
        "hex": "0123456789ABCDEF",
        "upper": string.ascii_uppercase + string.digits,
        "lower": string.ascii_lowercase + string.digits,
        "base64": string.ascii_letters + string.digits + "+/",
    }
    cases = [
        (name, "".join(rng.choices(alphabet, k=40)))
        for name, alphabet in alphabets.items()
        for _ in range(100)
    ]
    actual = scan(spark, [f"é😀 {secret}, then" for _, secret in cases])
    assert sum(
        spans == [(f"entropy_{name}", 3, 43)] for (name, _), spans in zip(cases, actual)
    ) >= 0.98 * len(cases)


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    allowed_value = "Zq8vN2xLp0Rt5YwKc7HdJ3mB"
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft quickbrownfxjmpsvlazydg",
        "AbstractSingletonProxyFactoryBean2 /usr/lib/python3/site-packages/v2/jumbo",
        "3f2b8c1e-9a4d-4e7f-b6c5-0d1e2f3a4b5c",
        "sha256: 9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",
        "data:image/png;base64,iVBORw0KGgoQ9xNSUhEUgZ3m7Pq",
        "a1" * 15,
        allowed_value,
    ]
    assert scan(spark, benign_texts, allowed=AllowList(values=(allowed_value,))) == [
        []
    ] * len(benign_texts)
    assert scan(spark, [allowed_value, "AKIA" + "EXAMPLE" * 2]) == [
        [("entropy_base64", 0, 24)],
        [("access", 0, 18)],
    ]


def test_scans_edge_case_inputs_without_shuffle_or_python_udfs(spark):
    result_df = find_secrets(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, [(None, "token=12345678", None)] * 2)
        )
    )
    assert [(row.doc_id, len(row.spans)) for row in result_df.collect()] == [
        (None, 1)
    ] * 2
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert scan(spark, []) == []
