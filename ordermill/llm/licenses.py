"""Detect licence texts and notices anywhere in a document using the Dice coefficient of word bigrams.

A passage with `a` bigrams and a template with `b` bigrams that share `s` have a coefficient of `2s / (a + b)`. To reach
a threshold `t`, `s` must be at least `t / (2 - t)` of both `a` and `b`. This bound prunes nearly all start positions,
and most templates at the remaining ones, with no false negatives. The templates are broadcast to avoid a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ordermill.llm.columns import sanitize_text
from ordermill.llm.hashing import Hashes, hash_normalised_words, hash_shingles
from ordermill.llm.license_templates import TEMPLATES, Template
from ordermill.llm.tasks import map_texts

_MATCHES_SCHEMA = "array<struct<license:string,form:string,similarity:double,first_word:bigint,n_words:bigint>>"
_MAX_TABLE_BYTES = 256 << 20


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return one row per matching passage: `doc_id`, `license`, `form`, `similarity`, `first_word`, `n_words`.

    Case, punctuation, line breaks and comment markers are ignored, and every occurrence of a bigram is counted.
    Overlapping passages are resolved by the highest score (shared minus unmatched bigrams), so a full licence text
    takes precedence over a notice inside it. Ties are broken by earliest position, then by template order.

    Documents with no licence, or with null or empty text, produce no rows. IDs are passed through unchanged, so they
    may be null or duplicated. Empty input produces no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    table_bc = docs.sparkSession.sparkContext.broadcast(
        _TemplateTable(templates, min_similarity)
    )
    return docs.select(
        "doc_id",
        inline(
            map_texts(
                sanitize_text(),
                lambda texts: table_bc.value.matches(texts),
                _MATCHES_SCHEMA,
            )
        ),
    )


class _TemplateMatch(NamedTuple):
    evidence: int
    similarity: float
    n_bigrams: int
    template: Template


class _TemplateTable:
    """Bigram-by-template count matrix. The last row represents all out-of-vocabulary bigrams."""

    def __init__(self, templates: Sequence[Template], min_similarity: float):
        self._templates = list(templates)
        self._min_similarity = min_similarity
        self._min_share = min_similarity / (2 - min_similarity) - 1e-6
        bigrams = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = np.diff(bigrams.bounds)
        if not len(templates) or not self._sizes.all():
            raise ValueError("templates of at least two words are needed")
        self._known, bigram_ids = np.unique(bigrams.values, return_inverse=True)
        if 2 * len(self._known) * len(templates) > _MAX_TABLE_BYTES:
            raise ValueError(
                "too many templates to broadcast; scan for a part of them at a time"
            )
        self._counts = np.zeros((len(self._known) + 1, len(templates)), np.uint16)
        np.add.at(
            self._counts, (bigram_ids, bigrams.owners(np.arange(len(bigram_ids)))), 1
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the non-overlapping matches for each text, sorted by position."""
        bigrams = _hash_bigrams(texts)
        bigram_ids = np.searchsorted(self._known, bigrams.values)
        bigram_ids[self._known.take(bigram_ids, mode="clip") != bigrams.values] = len(
            self._known
        )

        match_cache, heap = {}, []

        def push_candidate(start: int, end: int) -> None:
            if (cache_key := bigram_ids[start:end].tobytes()) not in match_cache:
                match_cache[cache_key] = self._best_fit(bigram_ids[start:end])
            if match := match_cache[cache_key]:
                heapq.heappush(heap, (-match.evidence, start, match))

        for span in self._stretches(bigrams, bigram_ids < len(self._known)):
            push_candidate(*span)
        results = [[] for _ in range(len(texts))]
        matched_mask = np.zeros(len(bigram_ids), bool)
        while heap:
            _, start, match = heapq.heappop(heap)
            span_mask = matched_mask[start : start + match.n_bigrams]
            text_index = bigrams.owners(start)
            if span_mask.any():
                push_candidate(start, start + span_mask.argmax())
            else:
                span_mask[:] = True
                results[text_index].append(
                    (
                        *match.template[:2],
                        match.similarity,
                        start - bigrams.bounds[text_index],
                        match.n_bigrams + 1,
                    )
                )
        return [sorted(matches, key=lambda row: row[3]) for matches in results]

    def _stretches(
        self, bigrams: Hashes, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate `(start, end)` spans, each extended as far as the minimum in-vocabulary ratio allows."""
        surplus = np.concatenate(
            [[0], np.cumsum(in_vocab)]
        ) - self._min_share * np.arange(len(in_vocab) + 1)
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        starts = np.flatnonzero(in_vocab)
        ends = np.searchsorted(-suffix_max, -surplus[starts], side="right") - 1
        max_length = int(self._sizes.max() / self._min_share)
        ends = np.minimum.reduce(
            [ends, starts + max_length, bigrams.bounds[bigrams.owners(starts) + 1]]
        )
        long_enough = ends - starts >= self._min_share * self._sizes.min()
        return zip(starts[long_enough].tolist(), ends[long_enough].tolist())

    def _best_fit(self, bigram_ids: np.ndarray) -> _TemplateMatch | None:
        """Return the best template match over all prefixes of `bigram_ids`, or None if none meets the threshold."""
        candidates = np.flatnonzero(
            self._min_share * self._sizes
            <= np.count_nonzero(bigram_ids < len(self._known))
        )
        if not len(candidates):
            return None
        sizes = self._sizes[candidates]
        bigram_ids = bigram_ids[: int(sizes.max() / self._min_share)]
        order = np.argsort(bigram_ids, kind="stable")
        prior_occurrences = np.empty_like(bigram_ids)
        prior_occurrences[order] = np.arange(len(bigram_ids)) - np.searchsorted(
            bigram_ids[order], bigram_ids[order]
        )
        n_shared = np.cumsum(
            prior_occurrences[:, None] < self._counts[bigram_ids][:, candidates], axis=0
        )
        n_total = np.arange(1, len(bigram_ids) + 1)[:, None] + sizes
        similarity = 2 * n_shared / n_total
        scores = np.where(
            similarity >= self._min_similarity,
            n_shared - (n_total - 2 * n_shared),
            -np.inf,
        )
        last_index, best_candidate = np.unravel_index(scores.argmax(), scores.shape)
        if similarity[last_index, best_candidate] < self._min_similarity:
            return None
        return _TemplateMatch(
            int(scores[last_index, best_candidate]),
            similarity[last_index, best_candidate],
            last_index + 1,
            self._templates[candidates[best_candidate]],
        )


def _hash_bigrams(texts: pa.Array) -> Hashes:
    return hash_shingles(hash_normalised_words(texts), 2)
