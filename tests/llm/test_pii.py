"""Test PII patterns against a Python reference and the tagger on held-out texts. All names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from ordermill.llm import tagger as network
from ordermill.llm.pii import (
    SPANS_SCHEMA,
    find_pii,
    label_by_pattern,
    redact_pii,
    train_tagger,
)
from ordermill.llm.tagger import (
    TrainingConfig,
    Weights,
    viterbi_decode,
    fit,
    loss_and_gradients,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import make_df


def pattern_spans(content: str) -> list[tuple]:
    def is_luhn_valid(digits):
        return (
            sum(
                int(d)
                for index, digit in enumerate(digits[::-1])
                for d in str(int(digit) << index % 2)
            )
            % 10
            == 0
        )

    checks = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in checks.items()
        for match in re.finditer(pattern, content)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def labelled(seed: int) -> tuple[str, list[tuple]]:
    """Return text and spans for a badge number and a name signalled only by its title, amid unlabelled numbers."""
    rng = random.Random(seed)
    badge = (
        f"{rng.randrange(100, 999)}-{rng.randrange(10, 99)}-{rng.randrange(1000, 9999)}"
    )
    name = "".join(generate_words(-seed, 2))
    before_badge = f"{text(seed, rng.randrange(60))} {rng.randrange(3000)} {text(seed + 1, 9).title()} "
    before_name = f"{before_badge}{badge} {text(seed + 2, rng.randrange(1, 60))} Dr. "
    spans = [
        ("badge", len(before_badge), len(before_badge) + len(badge)),
        ("name", len(before_name), len(before_name) + len(name)),
    ]
    return f"{before_name}{name.title()} {text(seed + 3, rng.randrange(30))}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        make_df(
            spark,
            f"text string, spans {SPANS_SCHEMA}",
            [*map(labelled, range(400)), (None, None)],
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(5, 9, (7, 3))
    tags = rng.integers(0, 3, (7, 3))
    initial_weights = fit(
        windows.T, tags.T, ["a", "b"], TrainingConfig(hidden=3, embedding=2, steps=1)
    ).weights
    weights = Weights(*(rng.normal(0, 0.5, param.shape) for param in initial_weights))
    loss, gradients = loss_and_gradients(weights, windows, tags)
    for name, gradient in gradients._asdict().items():
        direction = rng.normal(0, 1, gradient.shape)
        perturbed_weights = weights._replace(
            **{name: getattr(weights, name) + 1e-7 * direction}
        )
        loss_delta = loss_and_gradients(perturbed_weights, windows, tags)[0] - loss
        assert loss_delta / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    segments = [[0], [2, 3, 4, 5, 6], [9, 10], [12, 13, 14, 15, 16]]
    scores = rng.normal(0, 1, (17, 3))
    transitions = rng.normal(0, 1, (3, 3))

    def find_best_path(segment):
        paths = product(range(3), repeat=len(segment))
        return max(
            paths,
            key=lambda tags: scores[segment, tags].sum()
            + sum(transitions[tag_pair] for tag_pair in pairwise((0, *tags, 0))),
        )

    positions = np.concatenate(segments)
    assert viterbi_decode(positions, scores[positions], transitions).tolist() == [
        tag for segment in segments for tag in find_best_path(segment)
    ]


def test_predicts_exact_held_out_spans_across_window_boundaries(tagger):
    texts, expected = zip(*map(labelled, range(1000, 1300)))
    labels_and_predictions = expected, tagger.spans(texts)
    true_spans, predicted_spans = (
        {(doc_id, span) for doc_id, spans in enumerate(spans_by_doc) for span in spans}
        for spans_by_doc in labels_and_predictions
    )
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_spans_are_independent_of_adjacent_texts_and_batch_size(tagger, monkeypatch):
    texts = ["", *[labelled(seed)[0] for seed in range(2000, 2020)], "1"]
    batched_spans = tagger.spans(texts)
    monkeypatch.setattr(network, "_WINDOWS_AT_A_TIME", 2)
    assert [tagger.spans([content])[0] for content in texts] == batched_spans


def test_verified_spans_match_regex_reference_and_are_all_retained(spark, tagger):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "x@y.z",
        "😀",
        "\n",
        "٣",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999", "000000"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size)) for size in range(400)],
        "a@b.c_d@e.f",
    ]
    texts.append(f"{text(1, 200_000)} 10.0.0.1")
    for row in find_pii(make_documents(spark, texts), tagger).collect():
        assert [tuple(span) for span in row.verified] == pattern_spans(
            texts[row.doc_id] or ""
        )
        assert [span for span in row.spans if span in row.verified] == row.verified


def test_long_character_runs_take_linear_time(spark):
    untrained_tagger = train_tagger(label_by_pattern(make_documents(spark, [])))
    texts = [
        "a" * 10**6 + " @",
        "7" * 10**6,
        "0" * 10**6 + ".1.2.3",
        "+1" + " " * 10**6,
    ]
    rows = sorted(find_pii(make_documents(spark, texts), untrained_tagger).collect())
    assert [[span.kind for span in row.spans] for row in rows] == [[], [], ["ip"], []]


def test_pattern_trained_tagger_redacts_mistyped_cards_and_preserves_clean_text(spark):
    rng = random.Random(3)
    card_texts = [
        f"{text(seed, 40)} {rng.randrange(10**15, 10**16)} {text(-seed, 40)} version 2.0"
        for seed in range(200)
    ]
    tagger = train_tagger(
        label_by_pattern(make_documents(spark, card_texts)),
        training=TrainingConfig(steps=120),
    )
    clean = f"{text(500, 20_000)} version 3.1"
    mistyped = f"{text(501, 9)} 4111731190851112 {text(502, 9)}"
    rows = sorted(
        redact_pii(make_documents(spark, [clean, mistyped]), tagger).collect()
    )
    assert pattern_spans(mistyped) == []
    assert [row.text for row in rows] == [
        clean,
        f"{text(501, 9)} [CARD] {text(502, 9)}",
    ]


def test_redaction_only_modifies_pii_spans(spark, tagger):
    rows = [(None, "😀 4111111111111111@b.cd lo 10.0.0.1 mi", None)] * 2 + [
        (1, None, "s"),
        (2, "", "s"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    redacted_df = redact_pii(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    assert [row.text for row in redacted_df.collect()] == [
        "😀 [EMAIL] lo [IP] mi"
    ] * 2 + [None, ""]
    assert find_pii(docs.limit(0), tagger).collect() == []
