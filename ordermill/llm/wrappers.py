"""Wrapper induction with union-free regular expressions over tags and text (Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page starts as an expression that matches only that page. Aligning two expressions produces one that matches both.
A text mismatch turns a literal into a slot. A tag mismatch makes the unmatched term optional, or part of a repeated
group if a sibling has the same label. Alignment follows the element tree, so it only compares lists of siblings.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

TEXT = "#text"
SKETCH_SIZE = 16
# For these tags, two matching siblings count as a repeat. Others need a mismatch or `_REPEAT_COUNT_THRESHOLD` occurrences.
_REPEATING_TAGS = frozenset(
    [
        TEXT,
        "p",
        "li",
        "dt",
        "dd",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "blockquote",
        "pre",
        "figure",
    ]
)
_REPEAT_COUNT_THRESHOLD = 6


class Slot(NamedTuple):
    """Statistics for the texts seen at one position: their count and a k-minimum-values sketch of their hashes.

    `blocks` holds the text block indices for the page being extracted.
    """

    n_texts: int = 0
    hashes: Sequence[int] = ()
    blocks: Sequence[int] = ()

    @property
    def n_distinct(self) -> float:
        """The distinct text count: exact below `SKETCH_SIZE`, otherwise estimated from the 32-bit hashes."""
        if len(self.hashes) < SKETCH_SIZE:
            return len(self.hashes)
        return min((SKETCH_SIZE - 1) * 2**32 / self.hashes[-1], self.n_texts)

    @property
    def novelty(self) -> float:
        """The ratio of distinct texts to total texts, or 1 if the slot is empty."""
        return self.n_distinct / self.n_texts if self.n_texts else 1.0


class Term(NamedTuple):
    """An element node with `children` or a text node with a `slot`. Adjacent `repeated` terms form one repeated group."""

    label: str
    children: Sequence[Term] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False

    @property
    def tag(self) -> str:
        """The tag name, which is the first word of the label."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            term = stack.pop()
            stack += reversed(term.children)
            yield term


def generalise(terms: Sequence[Term]) -> Term:
    """Merge terms that share a label into one term that matches anything any of them matches."""
    if len(terms) == 1:
        return terms[0]
    labels, children, slots, optional, repeated = zip(*terms)
    if labels[0] == TEXT:
        n_texts, hashes, blocks = zip(*slots)
        slot = Slot(
            sum(n_texts),
            sorted(set().union(*hashes))[:SKETCH_SIZE],
            list(chain(*blocks)),
        )
        return Term(TEXT, (), slot, any(optional), any(repeated))
    siblings_by_labels = defaultdict(list)
    for siblings in children:
        siblings_by_labels[tuple([term.label for term in siblings])].append(siblings)
    variants = [
        [generalise(column) for column in zip(*rows)]
        for rows in siblings_by_labels.values()
    ]
    return Term(
        labels[0], reduce(_align_terms, variants), None, any(optional), any(repeated)
    )


def collapse_repeats(siblings: Sequence[Term]) -> Sequence[Term]:
    """Collapse the span from a repeating term's first to last occurrence into a repeated group, merging duplicates."""
    indices_by_label = defaultdict(list)
    for index, term in enumerate(siblings):
        indices_by_label[term.label].append(index)
    if len(indices_by_label) == len(siblings):
        return siblings
    repeating_labels = {
        label
        for label, indices in indices_by_label.items()
        if len(indices) > 1 and _is_repeating([siblings[i] for i in indices])
    }
    collapsed, group_end = [], -1
    for index, term in enumerate(siblings):
        if term.label in repeating_labels:
            if index != indices_by_label[term.label][0]:
                continue
            occurrences = [siblings[i] for i in indices_by_label[term.label]]
            term = generalise(occurrences)._replace(
                optional=all(occurrence.optional for occurrence in occurrences)
            )
            group_end = max(group_end, indices_by_label[term.label][-1])
        collapsed.append(term._replace(repeated=True) if index <= group_end else term)
    return collapsed


def to_regex(term: Term, literals: bool = True) -> str:
    """Render the term as a regex over `<label>`, `</>` and `#text`. With `literals`, constant text becomes `#literal`."""
    if term.slot:
        return "#literal" if literals and term.slot.n_distinct == 1 else TEXT
    parts = []
    for repeated, group in groupby(term.children, key=lambda child: child.repeated):
        group = list(group)
        is_mixed_group = repeated and len(group) > 1
        body = "".join(
            ("({})?" if child.optional or is_mixed_group else "{}").format(
                to_regex(child, literals)
            )
            for child in group
        )
        parts.append(f"({body})+" if repeated else body)
    return f"<{term.label}>{''.join(parts)}</>"


def iter_path_stats(
    term: Term, path: str = ""
) -> Iterator[tuple[str, Slot, bool, int]]:
    """Yield each descendant's path, slot, `repeated` flag and the number of siblings with its label.

    A path is a hash of the labels leading to the term, so it identifies the same position in any wrapper.
    """
    label_counts = Counter(child.label for child in term.children)
    for child, child_path in _child_paths(term, path):
        yield child_path, child.slot or Slot(), child.repeated, label_counts[
            child.label
        ]
        yield from iter_path_stats(child, child_path)


def with_path_stats(
    term: Term, stats_by_path: Mapping[str, tuple[Slot, bool]], path: str = ""
) -> Term:
    """Return a copy of the term with each descendant's slot and `repeated` flag taken from `stats_by_path`."""
    children = []
    for child, child_path in _child_paths(term, path):
        slot, repeated = stats_by_path[child_path]
        children.append(
            with_path_stats(child, stats_by_path, child_path)._replace(
                slot=child.slot and slot, repeated=repeated
            )
        )
    return term._replace(children=collapse_repeats(children))


def to_json(term: Term) -> str:
    """Serialise the term as nested JSON arrays."""
    return json.dumps(term, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise a term written by `to_json`."""

    def build_term(
        label: str, children: list, slot: list | None, optional: bool, repeated: bool
    ) -> Term:
        return Term(
            label,
            [build_term(*child) for child in children],
            slot and Slot(*slot),
            optional,
            repeated,
        )

    return build_term(*json.loads(text))


def _child_paths(term: Term, path: str) -> Iterator[tuple[Term, str]]:
    label_counts = Counter()
    for child in term.children:
        label_counts[child.label] += 1
        yield child, hashlib.blake2b(
            f"{path}/{label_counts[child.label]}/{child.label}".encode(), digest_size=12
        ).hexdigest()


def _is_repeating(occurrences: Sequence[Term]) -> bool:
    has_variable_count = any(term.optional or term.repeated for term in occurrences)
    return (
        has_variable_count
        or len(occurrences) >= _REPEAT_COUNT_THRESHOLD
        or occurrences[0].tag in _REPEATING_TAGS
    )


def _align_terms(left: Sequence[Term], right: Sequence[Term]) -> Sequence[Term]:
    pairs = []
    matcher = SequenceMatcher(
        None,
        [term.label for term in left],
        [term.label for term in right],
        autojunk=False,
    )
    for opcode, a, a_end, b, b_end in matcher.get_opcodes():
        if opcode == "equal":
            pairs += zip(left[a:a_end], right[b:b_end])
        else:
            pairs += [(term, None) for term in left[a:a_end]] + [
                (None, term) for term in right[b:b_end]
            ]
    merged = [
        generalise([a, b]) if a and b else (a or b)._replace(optional=True)
        for a, b in pairs
    ]
    # Terms that one side inserts inside the other side's repeated group become part of that group.
    for side in zip(*pairs):
        for start, end in pairwise(index for index, term in enumerate(side) if term):
            if side[start].repeated and side[end].repeated:
                merged[start:end] = [
                    term._replace(repeated=True) for term in merged[start:end]
                ]
    return collapse_repeats(merged)
