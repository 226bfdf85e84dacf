"""Detect and redact PII with validated regex patterns and a trained character-level tagger.

The patterns cover PII that can be verified: email and IP addresses, card numbers that pass the Luhn check and international
phone numbers. The tagger scans every character of every text and adds spans that resemble its training data. That data can
be labelled by hand or by `label_by_pattern`, whose labels also cover mistyped numbers and unusual formats.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_instr,
    xxhash64,
)

from ordermill.llm.columns import sanitize_text
from ordermill.llm.tagger import PADDING, WINDOW, Tagger, TrainingConfig, fit, symbols
from ordermill.llm.tasks import map_texts
from ordermill.sources.scratch import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]

# The lookbehinds do not change the matches. They avoid rescanning a long run of characters from every position.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Minimum length of a predicted span, as a fraction of the shortest training example of its kind.
_MIN_LENGTH_RATIO = 0.7


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII, returning `doc_id`, the `verified` pattern spans and all `spans` for each input row.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by start, then in
    `PATTERN_KINDS` order. Tagger spans are added only if they overlap no verified span. Null or empty texts have no spans.
    Ids are passed through unchanged and may be null or duplicated. Empty input returns no rows.
    """
    return_type = f"struct<verified:{SPANS_SCHEMA},spans:{SPANS_SCHEMA}>"
    detections = map_texts(
        sanitize_text(),
        lambda texts: _detect_spans(texts.to_pylist(), tagger),
        return_type,
    )
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without PII and all other
    columns are left unchanged.
    """

    def redact_batch(batch: pa.Array) -> list[str | None]:
        texts = batch.to_pylist()
        return [
            _mask_spans(text, spans) if spans else None
            for text, (_, spans) in zip(texts, _detect_spans(texts, tagger))
        ]

    return docs.withColumn(
        "text", coalesce(map_texts(sanitize_text(), redact_batch, "string"), "text")
    )


def label_by_pattern(
    docs: DataFrame, sample_size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Label a random sample of about `sample_size` documents, returning `text` and `spans` for `train_tagger`.

    Every standalone pattern match is labelled, even if it fails checksum or range validation.
    """
    fraction = sample_size / max(docs.count(), 1)
    normalized_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 40)) / (1 << 40)
    sample = (
        docs.filter(normalized_hash < fraction)
        .select(sanitize_text().alias("text"))
        .distinct()
    )
    spans = map_texts(
        col("text"),
        lambda texts: [_find_standalone_spans(text) for text in texts.to_pylist()],
        SPANS_SCHEMA,
    )
    return materialize(sample.withColumn("spans", spans))


def train_tagger(
    labelled: DataFrame,
    max_windows: int = 6_000,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Fit a tagger to rows of `text` and `spans`, using a random sample of at most `max_windows` windows.

    The sample is stratified, with up to a third of the windows each drawn around labelled spans, around digits and symbols
    (where errors are likely) and at random positions. If there are no labelled spans, the tagger detects nothing.
    """
    examples = labelled.select(
        sanitize_text().alias("text"), coalesce("spans", array()).alias("spans")
    )

    def seeded_hash(*cols: Column | str) -> Column:
        return xxhash64(lit(training.seed), *cols)

    def sample_windows(centres: Column) -> list:
        start = (
            col("centre")
            - pmod(seeded_hash("digest", "centre"), lit(WINDOW - 50)).cast("int")
            - 10
        )
        windows = examples.select(
            "*", seeded_hash("text").alias("digest"), explode(centres).alias("centre")
        ).select(
            start.alias("start"),
            col("text")
            .substr(greatest(start, lit(0)) + 1, least(start, lit(0)) + WINDOW)
            .alias("text"),
            F.filter(
                "spans",
                lambda span: (span.end > start)
                & (span.start < start + WINDOW)
                & span.kind.isNotNull(),
            ),
        )
        return (
            windows.orderBy(seeded_hash("text", "start"))
            .limit(max_windows // 3)
            .collect()
        )

    hard_offsets = [
        regexp_instr("text", lit(pattern)) - 1
        for pattern in ("[0-9]", r"[0-9][^0-9]*+\z", r"[^\p{L}\s.,0-9]")
    ]
    random_offsets = [
        pmod(seeded_hash("text", lit(draw)), F.length("text") + 1).cast("int")
        for draw in range(2)
    ]
    centres = [
        col("spans.start"),
        array_remove(array_distinct(array(*hard_offsets)), -1),
        array(*random_offsets),
    ]
    strata = [sample_windows(stratum_centres) for stratum_centres in centres]
    # Oversample the smaller strata so that training batches are roughly balanced.
    sample = [
        window
        for stratum in strata
        if stratum
        for window in stratum * (max(map(len, strata)) // len(stratum))
    ]

    lengths = sorted(
        {
            (span.end - span.start, span.kind)
            for _, _, spans in sample
            for span in spans
        },
        reverse=True,
    )
    min_lengths = {kind: _MIN_LENGTH_RATIO * length for length, kind in lengths}
    kinds = sorted(min_lengths)
    windows = np.full((len(sample), WINDOW), PADDING, np.uint8)
    tags = np.zeros((len(sample), WINDOW), np.uint8)
    for window, window_tags, (start, text, spans) in zip(windows, tags, sample):
        window[max(-start, 0) :][: len(text)] = symbols(text)
        for span in spans:
            window_tags[max(span.start - start, 0) : span.end - start] = (
                kinds.index(span.kind) + 1
            )
    return replace(fit(windows, tags, kinds, training), shortest=min_lengths)


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> list[tuple[list[Span], list[Span]]]:
    detections = []
    for text, predicted in zip(texts, tagger.spans(texts)):
        verified = _sort_by_start(
            (kind, *match.span())
            for kind, match, is_valid in _iter_pattern_matches(text)
            if is_valid
        )
        merged_verified = _merge_spans(verified)
        non_overlapping = [
            span for span in predicted if not _overlaps_any(span, merged_verified)
        ]
        detections.append((verified, _sort_by_start(verified + non_overlapping)))
    return detections


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match, bool]]:
    """Yield `(kind, match, is_valid)` for each kind's leftmost non-overlapping matches of plausible length."""
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign and (
        match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position)
    ):
        yield "email", match, True
        position = match.end()
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        yield "ip", match, all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        )
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _DIGIT.findall(match[0])) <= 19:
            yield "card", match, _passes_luhn(digits)
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield "phone", match, True


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_standalone_spans(text: str) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, match, _ in _iter_pattern_matches(text)
        if not text[match.start() - 1 : match.start()].isalnum()
        and not text[match.end() : match.end() + 1].isalnum()
    ]
    return _merge_spans(_sort_by_start(spans))


def _sort_by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])


def _merge_spans(sorted_spans: list[Span]) -> list[Span]:
    merged = []
    for kind, start, end in sorted_spans:
        if merged and start < merged[-1][2]:
            kind, start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((kind, start, end))
    return merged


def _overlaps_any(span: Span, merged_spans: list[Span]) -> bool:
    index = bisect_left(merged_spans, span[2], key=lambda other: other[1])
    return index > 0 and merged_spans[index - 1][2] > span[1]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in _merge_spans(spans):
        parts += [text[position:start], f"[{kind.upper()}]"]
        position = end
    return "".join(parts) + text[position:]
