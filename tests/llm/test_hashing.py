"""Test that word and shingle hashes are equal if and only if the words are equal."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import tasks
from ordermill.llm.hashing import (
    hash_normalised_words,
    hash_shingles,
    hash_whitespace_tokens,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaAb\x00É \n\x0b ", max_size=60), min_size=2, max_size=6),
    st.integers(1, 3),
)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes, pairs = (
        hash_shingles(hash_whitespace_tokens(pa.array(texts).slice(1)), width),
        set(),
    )
    for index, text in enumerate(texts[1:]):
        words = re.findall(r"[^ \t-\r]+", text.replace("A", "a"))
        pairs |= set(
            zip(
                zip(*[words[start:] for start in range(width)]),
                hashes.of(index),
                strict=True,
            )
        )
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_long_word_hashes_depend_on_chunk_order():
    assert (
        len(
            set(
                hash_whitespace_tokens(
                    pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa"])
                ).values
            )
        )
        == 3
    )


def test_normalisation_ignores_unicode_case_and_punctuation():
    word_hashes = hash_normalised_words(
        pa.array(["“ÉTÉ”—it’s 2.0 ©x 日本。", "été it s 2 0 x 日 本", "..."])
    )
    assert word_hashes.of(0).tolist() == word_hashes.of(1).tolist()
    assert word_hashes.bounds.tolist() == [0, 8, 16, 16]


def test_slices_preserve_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["", "abc", "x" * 50, "", "defgh", "ijklm", "n"]
    slices = [
        text_slice.to_pylist() for text_slice in tasks.iter_text_slices(pa.array(texts))
    ]
    assert len(slices) > 2 and sum(slices, []) == texts
    assert list(tasks.iter_text_slices(pa.array([], pa.string()))) == []
