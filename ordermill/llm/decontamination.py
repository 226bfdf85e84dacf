"""Detect and remove documents contaminated with benchmark items.

A window the size of an item slides over each document one word at a time and is scored by the exact weighted Jaccard
similarity of the shingles. Windows are pruned only if they cannot reach the threshold, because they contain none of the
item's highest-weight shingles or too little of its total weight. The benchmark is broadcast one size-limited block at
a time, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.columns import sanitize_text
from ordermill.llm.hashing import (
    Hashes,
    hash_normalised_words,
    concat_ranges,
    hash_shingles,
)
from ordermill.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, window_fingerprints
from ordermill.llm.tasks import map_texts
from ordermill.operators.frames import union_all
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialize

# Number of windows fingerprinted per batch, sized to keep their counters in the CPU cache.
_WINDOWS_AT_A_TIME = 32_768
# Tolerance on upper bounds, so that floating-point error never prunes a window exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class WindowSearchConfig:
    """Match criteria and search settings for contamination detection.

    Attributes:
        min_similarity: Minimum weighted Jaccard similarity between a window and an item.
        shingle_words: Number of words per shingle. Items with fewer words never match.
        radius: Maximum Hamming distance between the SimHash fingerprints of a candidate window and an item. Setting it
            enables approximate search, which can miss edited copies. By default the search is exact.
        block_passages: Approximate maximum number of benchmark passages broadcast per pass over the documents.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int | None = None
    block_passages: int = 20_000


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, the best `similarity` and its `first_word`.

    Matching ignores case, punctuation and whitespace. Shingles that occur in many items are down-weighted, so a shared
    prompt contributes little. Items longer than 64 shingles are split into overlapping passages, and matching any one
    passage is enough.

    Null and empty texts never match, on either side. Ties go to the earliest window. IDs may be null. Duplicate
    documents are reported separately, and benchmark rows with the same `item_id` count as one item. The result is empty
    if either input is empty.
    """
    return union_all(
        docs.select("doc_id", inline(matches))
        for matches in _iter_block_matches(benchmark_df, config)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    for block_idx, matches in enumerate(_iter_block_matches(benchmark_df, config)):
        # Truncate the lineage between blocks, otherwise a single task would hold every block's indexes.
        docs = (materialize(docs) if block_idx else docs).filter(F.size(matches) == 0)
    return docs


def _iter_block_matches(
    benchmark_df: DataFrame, config: WindowSearchConfig
) -> Iterator[Column]:
    passages_df = _build_passages(benchmark_df, config)
    n_blocks = max(math.ceil(passages_df.count() / config.block_passages), 1)
    for block_idx in range(n_blocks):
        block_df = passages_df.filter(
            pmod(xxhash64("item_id", "hashes"), lit(n_blocks)) == block_idx
        )
        matcher = benchmark_df.sparkSession.sparkContext.broadcast(
            _PassageMatcher(block_df.toArrow(), config)
        )
        return_type = f"array<struct<item_id:{dict(block_df.dtypes)['item_id']},similarity:double,first_word:bigint>>"
        yield map_texts(
            sanitize_text(),
            lambda texts, matcher=matcher: matcher.value.matches(texts),
            return_type,
        )


def _build_passages(benchmark_df: DataFrame, config: WindowSearchConfig) -> DataFrame:
    """Return one row per benchmark passage with its `item_id`, shingle `hashes` and their `weights`."""

    def split_into_passages(texts: pa.Array) -> list[list[np.ndarray]]:
        hashes = hash_shingles(hash_normalised_words(texts), config.shingle_words)
        return [
            _split_with_overlap(hashes.of(item_idx).view(np.int64))
            for item_idx in range(len(texts))
        ]

    passages = map_texts(sanitize_text(), split_into_passages, "array<array<bigint>>")
    shingles_df = materialize(
        benchmark_df.select("item_id", explode(passages).alias("hashes"))
        .distinct()
        .withColumn("passage", monotonically_increasing_id())
        .select("item_id", "passage", explode("hashes").alias("hash"))
    )
    weights_df = shingles_df.groupBy("hash").agg(
        (1 / (1 + log(count_distinct(struct("item_id"))))).alias("weight")
    )
    return materialize(
        lookup(shingles_df, weights_df, "hash", "inner")
        .groupBy("item_id", "passage")
        .agg(sort_array(collect_list(struct("hash", "weight"))).alias("shingles"))
        .select(
            "item_id",
            col("shingles.hash").alias("hashes"),
            col("shingles.weight").alias("weights"),
        )
    )


def _split_with_overlap(hashes: np.ndarray) -> list[np.ndarray]:
    last_start = max(len(hashes) - MAX_WINDOW_SIZE, 0)
    return [
        hashes[start : start + MAX_WINDOW_SIZE]
        for start in [*range(0, last_start, MAX_WINDOW_SIZE // 2), last_start]
    ]


def _expand_positions(
    positions: np.ndarray, max_distance: int, length: int
) -> np.ndarray:
    """Return the sorted, distinct indices below `length` within `max_distance` of any of the sorted `positions`."""
    ends = np.minimum(positions + max_distance + 1, length)
    starts = np.maximum(positions - max_distance, np.concatenate([[0], ends[:-1]]))
    return concat_ranges(starts, ends - starts)


class _PassageMatcher:
    """Match texts against one block of passages. Indexes are larger than the block, so workers build them lazily."""

    def __init__(self, passages: pa.Table, config: WindowSearchConfig):
        hashes, weights = (
            passages[name].combine_chunks() for name in ("hashes", "weights")
        )
        self._search = config
        self._items = passages["item_id"].to_pylist()
        self._sizes = hashes.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(self._sizes)])
        self._hashes = Hashes(hashes.flatten().to_numpy().view(np.uint64), offsets)
        self._weights = weights.flatten().to_numpy()

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best `(item_id, similarity, first_word)` for every item it matches."""
        hashes = hash_shingles(hash_normalised_words(texts), self._search.shingle_words)
        best_matches = [{} for _ in range(len(texts))]
        find_candidates = (
            self._possible_windows
            if self._search.radius is None
            else self._windows_within_radius
        )
        for text_idx, start, passage_idx in find_candidates(hashes):
            item_id = self._items[passage_idx]
            similarity = self._similarity(
                hashes.of(text_idx)[start : start + self._sizes[passage_idx]],
                passage_idx,
            )
            if similarity >= self._search.min_similarity:
                best_matches[text_idx][item_id] = max(
                    best_matches[text_idx].get(item_id, ()), (similarity, -start)
                )
        return [
            [
                (item_id, similarity, -start)
                for item_id, (similarity, start) in text_matches.items()
            ]
            for text_matches in best_matches
        ]

    @cached_property
    def _anchors(self) -> Hashes:
        """Return enough of each passage's highest-weight shingles that the rest alone cannot reach the threshold."""
        anchors = []
        for passage_idx, (start, end) in enumerate(pairwise(self._hashes.bounds)):
            weights = self._weights[start:end]
            sort_order = np.argsort(weights)
            is_anchor = (
                np.cumsum(weights[sort_order]) / weights.sum()
                >= self._search.min_similarity - _ROUNDING_TOLERANCE
            )
            anchors.append(
                np.unique(self._hashes.of(passage_idx)[sort_order[is_anchor]])
            )
        return Hashes(
            np.concatenate([np.empty(0, np.uint64), *anchors]),
            np.cumsum([0, *map(len, anchors)]),
        )

    def _possible_windows(self, hashes: Hashes) -> Iterator[tuple[int, int, int]]:
        """Yield `(text_idx, start, passage_idx)` for every window that could reach the similarity threshold."""
        anchors = self._anchors
        sort_order = np.argsort(hashes.values)
        sorted_hashes = hashes.values[sort_order]
        match_starts = np.searchsorted(sorted_hashes, anchors.values)
        match_counts = (
            np.searchsorted(sorted_hashes, anchors.values, side="right") - match_starts
        )
        for passage_idx in np.unique(
            anchors.owners(np.flatnonzero(match_counts))
        ).tolist():
            anchor_slice = slice(*anchors.bounds[passage_idx : passage_idx + 2])
            size = int(self._sizes[passage_idx])
            starts = _expand_positions(
                np.sort(
                    sort_order[
                        concat_ranges(
                            match_starts[anchor_slice], match_counts[anchor_slice]
                        )
                    ]
                ),
                size - 1,
                len(sort_order),
            )
            text_indices = hashes.owners(starts)
            ends = np.minimum(starts + size, hashes.bounds[text_indices + 1])
            upper_bounds = self._upper_bounds(
                hashes.values[starts], starts, ends, passage_idx
            )
            for window_idx in np.flatnonzero(
                upper_bounds >= self._search.min_similarity - _ROUNDING_TOLERANCE
            ):
                yield text_indices[window_idx], starts[window_idx] - hashes.bounds[
                    text_indices[window_idx]
                ], passage_idx

    def _upper_bounds(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        passage_idx: int,
    ) -> np.ndarray:
        """Return an upper bound on `_similarity` for each window, regardless of shingle counts in the passage.

        `shingles` holds the hashes at the sorted `starts`. Shingles at other positions are treated as non-matching.
        """
        passage_hashes, first_indices = np.unique(
            self._hashes.of(passage_idx), return_index=True
        )
        weights = self._weights[
            slice(*self._hashes.bounds[passage_idx : passage_idx + 2])
        ]
        lookup_indices = np.searchsorted(passage_hashes, shingles) % len(passage_hashes)
        is_match = passage_hashes[lookup_indices] == shingles
        prefix_sums = np.pad(
            np.cumsum(
                [is_match, is_match * weights[first_indices[lookup_indices]]], axis=1
            ),
            [(0, 0), (1, 0)],
        )
        n_matched, matched_weight = (
            prefix_sums[:, np.searchsorted(starts, ends)] - prefix_sums[:, :-1]
        )
        return np.minimum(matched_weight, weights.sum()) / (
            np.maximum(matched_weight, weights.sum()) + (ends - starts - n_matched)
        )

    @cached_property
    def _indexes(self) -> dict[int, tuple[np.ndarray, HammingIndex]]:
        indexes = {}
        hashes, offsets = self._hashes
        for size, fingerprints in window_fingerprints(
            hashes, len(hashes), self._sizes.max(initial=0)
        ):
            if len(passage_indices := np.flatnonzero(self._sizes == size)):
                indexes[size] = passage_indices, HammingIndex(
                    fingerprints[offsets[passage_indices]], self._search.radius
                )
        return indexes

    def _windows_within_radius(self, hashes: Hashes) -> Iterator[tuple[int, int, int]]:
        """Yield `(text_idx, start, passage_idx)` for every window within the Hamming radius of a passage's SimHash."""
        # Pad each text with hashes that cancel out, so that a text slightly shorter than an item still has a window.
        pad_length = math.ceil((1 - self._search.min_similarity) * MAX_WINDOW_SIZE)
        padding = np.resize(np.array([0, 2**64 - 1], np.uint64), pad_length)
        n_texts = len(hashes.bounds) - 1
        padded = Hashes(
            np.insert(
                hashes.values,
                np.repeat(hashes.bounds[1:], pad_length),
                np.tile(padding, n_texts),
            ),
            hashes.bounds + pad_length * np.arange(n_texts + 1),
        )
        for batch_start in range(0, len(padded.values), _WINDOWS_AT_A_TIME):
            batch_size = min(_WINDOWS_AT_A_TIME, len(padded.values) - batch_start)
            for size, fingerprints in window_fingerprints(
                padded.values[batch_start:], batch_size, max(self._indexes, default=0)
            ):
                if size in self._indexes:
                    passage_indices, hamming_index = self._indexes[size]
                    window_indices, match_indices = hamming_index.within_radius(
                        fingerprints
                    )
                    for start, passage_idx in set(
                        zip(
                            (batch_start + window_indices).tolist(),
                            passage_indices[match_indices].tolist(),
                        )
                    ):
                        text_idx = padded.owners(start)
                        if start + size <= padded.bounds[text_idx + 1]:
                            yield text_idx, start - padded.bounds[text_idx], passage_idx

    def _similarity(self, window: np.ndarray, passage_idx: int) -> float:
        """Compute the weighted Jaccard similarity of two multisets. Shingles absent from the passage have weight 1."""
        passage_hashes = self._hashes.of(passage_idx).tolist()
        weights = self._weights[self._hashes.bounds[passage_idx] :][
            : len(passage_hashes)
        ].tolist()
        weight_by_hash = dict(zip(passage_hashes, weights))
        unmatched_counts = Counter(passage_hashes)
        matched_weights, extra_weights = [], []
        for shingle in window.tolist():
            (
                matched_weights if unmatched_counts[shingle] > 0 else extra_weights
            ).append(weight_by_hash.get(shingle, 1.0))
            unmatched_counts[shingle] -= 1
        return math.fsum(matched_weights) / math.fsum(weights + extra_weights)
