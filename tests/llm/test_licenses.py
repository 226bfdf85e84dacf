"""Test license detection on reworded notices, and candidate pruning against a brute-force search."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from ordermill.llm.license_templates import TEMPLATES, Template
from ordermill.llm.licenses import find_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

LICENSE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}


def test_distinguishes_similar_templates_inside_code_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        for template in TEMPLATES
    ]
    matches_df = find_licenses(
        make_documents(
            spark,
            [f"{text(1, 50)}\n/*\n{comment}\n*/ {text(2, 50)}" for comment in comments],
        )
    )
    expected = [
        (doc_id, template.license, template.form, 1, 50)
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert to_multiset(matches_df.drop("n_words")) == to_multiset(expected)


def test_finds_reworded_and_repeated_licenses_but_ignores_mentions(spark):
    reworded = LICENSE_TEXTS["BSD-3-Clause", "text"].replace(
        "the copyright holder nor", "Made-Up Gardens Ltd. nor"
    )
    texts = [
        f"Copyright 2020. All rights reserved.\n{reworded}",
        f"Released under the MIT License.\n{text(1, 200_000)}\nReleased under the MIT License.",
        "The licence is in the drawer, under the MIT brochure, and all of the rights are reserved for the owner.",
        "all rights",
        "reserved",
        *EDGE_CASE_TEXTS,
    ]
    matches_df = find_licenses(make_documents(spark, texts).coalesce(1)).select(
        "doc_id", "license", "first_word"
    )
    expected = [
        (0, "LicenseRef-All-Rights-Reserved", 2),
        (0, "BSD-3-Clause", 5),
        (1, "MIT", 0),
        (1, "MIT", 200_005),
    ]
    assert to_multiset(matches_df) == to_multiset(expected)


@pytest.mark.parametrize("limit", [0.6, 0.85])
def test_pruning_has_no_false_negatives(spark, limit):
    def dice_similarity(passage: list[str], template: str) -> float:
        passage_bigrams = Counter(pairwise(passage))
        template_bigrams = Counter(pairwise(template.split()))
        return (
            2
            * (passage_bigrams & template_bigrams).total()
            / (passage_bigrams.total() + template_bigrams.total())
        )

    rng = random.Random(0)
    template_texts = ["a b c", "c a a a d", "d e a b b c e d a"]
    texts = [rng.choices("aabcdexy", k=size % 30) for size in range(200)]
    templates = [
        Template(template_text, "notice", template_text)
        for template_text in template_texts
    ]
    matches = find_licenses(
        make_documents(spark, map(" ".join, texts)), templates, limit
    ).collect()
    for row in matches:
        passage = texts[row.doc_id][row.first_word :][: row.n_words]
        assert (
            limit
            <= row.similarity
            == pytest.approx(dice_similarity(passage, row.license))
        )
    covered = {
        (row.doc_id, row.first_word + offset)
        for row in matches
        for offset in range(row.n_words - 1)
    }
    for doc_id, words in enumerate(texts):
        for start, end in combinations(range(len(words) + 1), 2):
            if any(
                dice_similarity(words[start:end], template_text) >= limit
                for template_text in template_texts
            ):
                assert any(
                    (doc_id, position) in covered for position in range(start, end - 1)
                )


def test_handles_edge_case_inputs_and_tied_templates(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(None, "free to use", None)] * 2)
    )
    tied_templates = [
        Template(name, "notice", "Free to use") for name in ("first", "second")
    ]
    assert to_multiset(find_licenses(docs, tied_templates)) == to_multiset(
        [(None, "first", "notice", 1, 0, 3)] * 2
    )
    assert find_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_licenses(docs, [Template("short", "notice", "free")])
