"""Pattern-based and entropy-based secret scanning, using only built-in Spark functions and no shuffle.

Every long run of token characters is a candidate. Candidates that are not on the allow list are scanned with a sliding
window whose character counts are updated incrementally. A candidate is a secret if the Shannon entropy of any window
reaches the threshold for its character class.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from ordermill.llm.columns import let, sanitize_text
from ordermill.operators.frames import any_of

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX_RUN = "[0-9a-f]{32,}"

_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_CONTEXT_CHARACTERS = 24
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class CharacterClass:
    """Flags candidates made only of `alphabet` if any `window` has an entropy of at least `min_bits` per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Known false positives: exact `values`, candidate `patterns`, and `contexts` that match the preceding text."""

    values: tuple[str, ...] = ()
    patterns: tuple[str, ...] = (
        # Single-case words and paths, numbers, UUIDs, and placeholders.
        "^[A-Z]?[a-z/_-]+$",
        "^[A-Z/_-]+$",
        "^[0-9/_-]+$",
        "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        "(?i)example|placeholder|changeme|xxxxx|abcdefgh|12345678",
        # Multi-word identifiers, in camel case or with separators.
        "^[a-z]*([A-Z][a-z]{2,}[0-9]{0,2}){3,12}$",
        "^/?(([A-Z]?[a-z]{2,}[0-9]{0,2}|v?[0-9]{1,4})[/_-]){2,24}[A-Za-z]*[0-9]{0,4}$",
        "^sha(256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(sha-?[0-9]+|md5|checksum|digest|commit)\W{1,4}\z",
        r";base64,\z",
    )

    def excuses(self, candidate: Column, preceding_text: Column) -> Column:
        """Return whether the candidate or its preceding text matches the allow list."""
        context = right(preceding_text, lit(_CONTEXT_CHARACTERS))
        matches = [
            *map(candidate.rlike, self.patterns),
            *map(context.rlike, self.contexts),
        ]
        return candidate.isin(*self.values) | any_of(matches)


# Ordered from narrowest to widest alphabet. A random string of 32+ characters nearly always reaches its threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "upper", string.ascii_uppercase + string.digits, window=20, min_bits=3.6
    ),
    CharacterClass(
        "lower", string.ascii_lowercase + string.digits, window=20, min_bits=3.6
    ),
    CharacterClass("base64", _TOKEN_CHARACTERS, window=20, min_bits=3.8),
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Return the `doc_id` and secret `spans` of each input row. See `secret_spans` for the span format.

    Null or empty text has no spans. IDs are passed through, so they may be null or duplicated. Empty input returns no
    rows. The cost per text is O(n log m), where n is its length and m is its number of matches.
    """
    return docs.select(
        "doc_id", secret_spans(sanitize_text(), classes, allowed).alias("spans")
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> Column:
    """Return the secrets in a non-null text as structs of `kind`, `start` and `end`.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by kind in this order:

    - `assign`: a name such as `password` or `api_key` together with an assigned value of 8 or more characters
    - `access`: a cloud access key ID
    - `hex`: 32 or more lowercase hex digits
    - `entropy_<class>`: a high-entropy candidate. The allow list applies only to these.

    Spans of the same kind never overlap, but spans of different kinds may.
    """

    def classify_assignment(match: Column, _: Column) -> Column:
        return when(
            F.length(regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_VALUE_LENGTH,
            "assign",
        )

    def classify_by_entropy(candidate: Column, preceding_text: Column) -> Column:
        kind = when(allowed.excuses(candidate, preceding_text), None)
        for char_class in classes:
            is_high_entropy = (
                peak_entropy(candidate, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )
            kind = kind.when(
                translate(candidate, char_class.alphabet, "") == "",
                when(is_high_entropy, f"entropy_{char_class.name}"),
            )
        return kind

    detectors = [
        (_ASSIGNMENT, classify_assignment),
        (_ACCESS_KEY, lambda *_: lit("access")),
        (_HEX_RUN, lambda *_: lit("hex")),
    ]
    if classes:
        detectors.append(
            (
                f"[A-Za-z0-9+/_-]{{{min(char_class.window for char_class in classes)},}}",
                classify_by_entropy,
            )
        )
    spans = let(
        text,
        lambda text: concat(
            *[
                _find_pattern_spans(text, rank, *detector)
                for rank, detector in enumerate(detectors)
            ]
        ),
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            *[span[field].alias(field) for field in ("kind", "start", "end")]
        ),
    )


def peak_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window entropy of a string over `alphabet`, in bits per character.

    The result is null if the string is shorter than the window. The entropy is `log2(window_size) - S / window_size`,
    where S is the sum of `c * log2(c)` over the character counts `c`. Each step updates only the counts of the incoming
    and outgoing characters and their two terms in S.
    """
    term_deltas = lit(
        [
            (count + 1) * math.log2(count + 1) - count * math.log2(max(count, 1))
            for count in range(window_size)
        ]
    )

    def build_state(
        counts: Column, total: Column, n_seen: Column, min_total: Column
    ) -> Column:
        return struct(
            counts.alias("counts"),
            total.alias("total"),
            n_seen.alias("seen"),
            min_total.alias("lowest"),
        )

    def scan(symbols: Column) -> Column:
        def update_state(acc: Column, incoming: Column) -> Column:
            def slide_window(outgoing: Column) -> Column:
                counts = transform(
                    acc.counts,
                    lambda count, i: count
                    + (i == incoming).cast("int")
                    - (i == outgoing).cast("int"),
                )
                decrement = when(outgoing < 0, 0.0).otherwise(
                    term_deltas[acc.counts[outgoing] - 1]
                )
                total = acc.total + when(incoming == outgoing, 0.0).otherwise(
                    term_deltas[acc.counts[incoming]] - decrement
                )
                return build_state(
                    counts,
                    total,
                    acc.seen + 1,
                    least(acc.lowest, when(acc.seen + 1 >= window_size, total)),
                )

            return let(
                coalesce(get(symbols, acc.seen - window_size), lit(-1)), slide_window
            )

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0.0),
            lit(0),
            lit(None).cast("double"),
        )
        return aggregate(
            symbols,
            initial_state,
            update_state,
            lambda acc: math.log2(window_size) - acc.lowest / window_size,
        )

    characters = regexp_extract_all(candidate, lit("."), 0)
    return let(
        transform(characters, lambda character: position(character, lit(alphabet)) - 1),
        scan,
    )


def _find_pattern_spans(
    text: Column, rank: int, pattern: str, classify: Callable[[Column, Column], Column]
) -> Column:
    """Return the spans of the matches for which `classify(match, text since the previous match)` is not null.

    Spark does not report match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_segment(match: Column, gap: Column) -> Column:
        length = F.length(match)
        step = F.length(gap) + F.length(match)
        return struct(
            classify(match, gap).alias("kind"),
            length.alias("length"),
            step.alias("step"),
        )

    def build_span(segment: Column, end: Column) -> Column:
        return struct(end - segment.length, lit(rank), end, segment.kind)

    def locate_matches(matches: Column) -> Column:
        segments = zip_with(
            matches, F.slice(split(text, pattern), 1, size(matches)), build_segment
        )
        spans = let(
            segments,
            lambda segments: zip_with(
                segments, _prefix_sums(segments.step), build_span
            ),
        ).cast(_SPANS_SCHEMA)
        classified_spans = F.filter(spans, lambda span: span.kind.isNotNull())
        return when(size(matches) > 0, classified_spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array by adding shifted copies at doubling offsets (Hillis-Steele)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(lit(2), level).cast("int")), sums)
        return zip_with(sums, F.slice(shifted, 1, size(sums)), lambda x, y: x + y)

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, add_shifted
    )
