"""Test fingerprints and the Hamming index against brute force, and contamination detection on synthetic text."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.decontamination import (
    WindowSearchConfig,
    drop_contaminated,
    find_contamination,
)
from ordermill.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, window_fingerprints
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    get_physical_plan,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

ITEM_SCHEMA = "item_id bigint, text string"


def test_fingerprint_bits_match_window_majority_vote():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    hashes[100:170], hashes[170:240] = 2**64 - 1, 0
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in window_fingerprints(hashes, 200, MAX_WINDOW_SIZE):
        votes = np.array(
            [bits[start : start + size].sum(axis=0) for start in range(200)]
        )
        assert (fingerprints == np.packbits(2 * votes > size).view(np.uint64)).all()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = np.append(
        rng.integers(0, 2**64, 40, np.uint64), np.array([0, 0, 2**64 - 1], np.uint64)
    )
    flip_masks = np.packbits(rng.random((5000, 64)) < rng.random((5000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(indexed, 5000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).within_radius(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "search", [WindowSearchConfig(), WindowSearchConfig(block_passages=6)]
)
def test_finds_contamination_across_item_lengths_and_offsets(spark, search):
    items = {size: text(size, size) for size in (5, 14, 37, 68, 69, 200)}
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        [
            *items.items(),
            (14, items[14]),
            (1, None),
            (2, ""),
            (3, "too short to match"),
        ],
    )
    contaminated = [
        items[5],
        f"{text(1, 100)} “{items[14].upper().replace(' ', ', ')}”\n{text(2, 100)} {items[14]}",
        f"{text(3, 120_000)} {items[37]}",
        f"{items[68]} {items[69]} {text(4, 9)}",
        " ".join(generate_words(200, 200)[30:110]),
    ]
    halves = [
        " ".join(generate_words(37, 37)[:20]),
        " ".join(generate_words(37, 37)[20:]),
    ]
    clean = [
        *halves,
        *EDGE_CASE_TEXTS,
        "too short to match",
        " ".join(reversed(generate_words(37, 37))),
        text(6, 5000),
    ]
    docs = make_documents(spark, contaminated + clean).coalesce(1)
    expected = [
        (0, 5, 1, 0),
        (1, 14, 1, 100),
        (2, 37, 1, 120_000),
        (3, 68, 1, 0),
        (3, 69, 1, 68),
        (4, 200, 1, 2),
    ]
    assert to_multiset(find_contamination(docs, benchmark, search)) == to_multiset(
        expected
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark, search).select("text")
    ) == to_multiset(zip(clean))


def test_finds_most_edited_items_with_accurate_similarity(spark):
    def max_window_jaccard(item: list[str], content: str) -> float:
        item_shingles = set(zip(*[item[start:] for start in range(5)]))
        words = content.split()
        doc_shingles = list(zip(*[words[start:] for start in range(5)]))
        windows = [
            set(doc_shingles[start : start + len(item_shingles)])
            for start in range(len(doc_shingles))
        ]
        return max(
            len(item_shingles & window) / len(item_shingles | window)
            for window in windows
        )

    items = [generate_words(seed, 66) for seed in range(100)]
    texts = [
        f"{text(200, 30)} {replace_words(item, 1, seed)} {text(201, 30)}"
        for seed, item in enumerate(items[:90])
    ]
    texts += [" ".join(item[:-2]) for item in items[90:]]
    matches = find_contamination(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
    ).collect()
    assert len(matches) >= 85 and {row.doc_id for row in matches} >= set(range(90, 100))
    for row in matches:
        assert row.similarity == pytest.approx(
            max_window_jaccard(items[row.item_id], texts[row.doc_id]), abs=0.04
        )
        assert (
            row.similarity
            <= max_window_jaccard(items[row.item_id], texts[row.doc_id]) + 1e-9
        )


def test_prompt_shared_by_all_items_is_not_contamination(spark):
    prompt = text(1, 60)
    search = WindowSearchConfig(radius=20)
    docs = make_documents(spark, [f"{prompt} and something else entirely"])
    items = [(seed, f"{prompt} question{seed} of many") for seed in range(30)]
    assert (
        find_contamination(docs, make_df(spark, ITEM_SCHEMA, items[:1]), search).count()
        == 1
    )
    assert (
        find_contamination(docs, make_df(spark, ITEM_SCHEMA, items), search).count()
        == 0
    )


def test_searches_edge_case_inputs_without_shuffle(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, [(None, text(1, 20), None)] * 2 + [(1, None, "s")]
        )
    )
    benchmark = make_df(spark, ITEM_SCHEMA, [(None, text(1, 20))])
    matches_df = find_contamination(docs, benchmark)
    assert to_multiset(matches_df) == to_multiset([(None, None, 1, 0)] * 2)
    assert "Exchange" not in get_physical_plan(matches_df)
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 1").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def find_overlaps_brute_force(
    texts: list[str], items: list[list[str]], min_similarity: float
) -> dict:
    def make_shingles(words: list[str]) -> list[tuple]:
        return list(zip(*[words[start:] for start in range(5)]))

    shingles_by_item = [Counter(make_shingles(item)) for item in items]
    matches = {}
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    for doc_id, doc_shingles in enumerate(
        make_shingles(content.split()) for content in texts
    ):
        for item_id, item_shingles in enumerate(shingles_by_item):
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            weights = {
                shingle: 1 / (1 + math.log(item_frequency[shingle]))
                for shingle in item_shingles
            }
            scores = []
            for start in range(len(doc_shingles)):
                window = Counter(doc_shingles[start : start + item_shingles.total()])
                intersection_weight = math.fsum(
                    weights[shingle] for shingle in (item_shingles & window).elements()
                )
                scores.append(
                    intersection_weight
                    / math.fsum(
                        weights.get(shingle, 1)
                        for shingle in (item_shingles | window).elements()
                    )
                )
            if max(scores) >= min_similarity:
                matches[doc_id, item_id] = pytest.approx(max(scores)), scores.index(
                    max(scores)
                )
    return matches


@pytest.mark.parametrize(
    "search",
    [WindowSearchConfig(), WindowSearchConfig(min_similarity=0.5, block_passages=30)],
)
def test_edited_item_detection_matches_brute_force(spark, search):
    items = [generate_words(size, size) for size in range(15, 60)]
    items += [
        generate_words(1, 30) + generate_words(100 + size, size)
        for size in range(1, 30, 4)
    ] + [generate_words(2, 6) * 8]
    texts = [text(1, 30), " ".join(generate_words(2, 6) * 30)]
    for seed, item in enumerate(items):
        texts += [
            f"{text(200, 9)} {replace_words(item, 1 + variant // 4, 9 * seed + variant)} {text(201, 9)}"
            for variant in range(5)
        ]
        texts += map(
            " ".join,
            [item[:-3], item[16:], item[:9] + item[10:], [*item[:9], "x", *item[9:]]],
        )
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    docs = make_documents(spark, texts)
    expected = find_overlaps_brute_force(texts, items, search.min_similarity)
    actual = {
        row[:2]: row[2:]
        for row in find_contamination(docs, benchmark, search).collect()
    }
    assert len(actual) == len(expected) and actual == expected
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs, benchmark, search).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}
