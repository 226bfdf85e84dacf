"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from ordermill.llm import near_duplicates
from ordermill.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def cluster_brute_force(
    texts: dict[int, str | None], min_percent: int = 85
) -> list[tuple]:
    shingles = {}
    for doc_id, content in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (content or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            n_shared
            and labels[a] != labels[b]
            and 100 * n_shared
            >= min_percent * (len(shingles[a]) + len(shingles[b]) - n_shared)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_edge_case_texts() -> list[str | None]:
    chain_words = generate_words(3, 900)
    boilerplate = text(4, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A\tb\nc  D",
        "a b c",
        "É é",
        "é é",
        "a " * 5,
        "a " * 99,
    ]
    # Copies near the similarity threshold, a star graph linked only via its centre, a chain, and shared boilerplate.
    texts += [
        replace_words(generate_words(1, 400), seed % 9, seed) for seed in range(70)
    ]
    texts += [
        text(2, 400),
        *[replace_words(generate_words(2, 400), 5, seed) for seed in range(100, 140)],
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 12)]
    texts += [f"{boilerplate} {text(seed, seed % 40)}" for seed in range(200, 260)]
    # The first pair shares exactly 85 of 100 shingles; the second pair shares 84.
    texts += [text(5, 104), text(5, 89), text(6, 104), text(6, 88)]
    texts += [
        text(7, 30_000),
        replace_words(generate_words(7, 30_000), 300, 0),
        *[text(8, 50)] * 100,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "minhash",
    [
        MinHashConfig(),
        MinHashConfig(block_texts=8),
        MinHashConfig(80, block_shingles=5000),
    ],
)
def test_groups_match_brute_force_regardless_of_block_size(shuffling_spark, minhash):
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        make_documents(shuffling_spark, texts), minhash
    )
    assert to_multiset(groups_df) == to_multiset(
        cluster_brute_force(dict(enumerate(texts)), minhash.min_percent)
    )


def test_large_groups_of_duplicate_or_similar_texts_take_linear_work(
    spark, monkeypatch
):
    above_threshold = [
        replace_words(generate_words(1, 300), 1, seed) for seed in range(1000)
    ]
    below_threshold = [
        replace_words(generate_words(2, 300), 8, seed) for seed in range(1000, 2000)
    ]
    same_boilerplate = [
        f"{text(3, 200)} {text(seed, 50)}" for seed in range(2000, 3000)
    ]
    tile_row_counts = []
    original_verified_links = near_duplicates._verified_links

    def verified_links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verified_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, above_threshold + below_threshold + same_boilerplate),
        MinHashConfig(block_texts=20),
    )
    assert to_multiset(groups_df.filter("kept").select("doc_id")) == to_multiset(
        zip([0, *range(1000, 3000)])
    )
    assert sum(tile_row_counts) < 6 * 3000


def test_min_estimate_increases_with_sketch_size():
    thresholds = [
        MinHashConfig(sketch_size=size).min_estimate for size in (32, 64, 256)
    ]
    assert 0.4 < thresholds[0] < thresholds[1] < thresholds[2] < 0.85


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, text(1, 99), "s"),
        (7, text(1, 100), "s"),
        *[(5, text(1, 100), None), (None, "alone", "s")] * 3,
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, (5, "other", "s"), (8, None, "s"), (9, "", "s")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(5, text(1, 100)), (None, "alone"), (5, "other"), (8, None), (9, "")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
