"""Test BPE encoding and decoding against the reference tokenizer applied to whole documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ordermill.llm import bpe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.mark.parametrize("table_words", [0, 200, bpe.MAX_LOOKUP_WORDS])
def test_encode_and_decode_match_tokenizer_for_any_lookup_size(
    spark, tokenizer, tokenizer_file, table_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 300_000),
        *[text(seed, 40) for seed in range(30)],
        "x" * 30_000,
        "last",
    ]
    encoded_df = bpe.encode(
        make_documents(spark, texts).coalesce(2),
        tokenizer_file,
        table_words=table_words,
    )
    rows = bpe.decode(encoded_df, tokenizer_file).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        expected_ids = tokenizer.encode(
            texts[row["doc_id"]] or "", add_special_tokens=False
        ).ids
        assert row["ids"] == expected_ids
        assert row["text"] == tokenizer.decode(expected_ids, skip_special_tokens=False)


@pytest.mark.parametrize("control", ["", "\x01"])
def test_batched_words_are_encoded_independently(
    spark, tokenizer, tokenizer_file, control
):
    rng = random.Random(0)
    fragments = [
        *"aeΣİ1'.<|>\u0301\u00a0\u1100\u1161\t\0😀",
        "'s",
        "<|endoftext|>",
        control,
        *" " * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    encoded_df = bpe.encode(
        make_documents(spark, texts).coalesce(1), tokenizer_file, table_words=0
    )
    assert to_multiset(encoded_df) == to_multiset(
        enumerate(
            tokenizer.encode(doc_text, add_special_tokens=False).ids
            for doc_text in texts
        )
    )


def test_preserves_null_ids_duplicates_and_conflicting_columns_without_shuffle(
    spark, tokenizer_file
):
    docs = with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, [(None, "a", None), (1, "a", "s"), (1, "a", "s")]
        )
    )
    passthrough_cols = ["doc_id", "position", "a.b"]
    decoded_df = bpe.decode(
        bpe.encode(docs, tokenizer_file, passthrough_cols),
        tokenizer_file,
        passthrough_cols,
    )
    assert decoded_df.columns == [*passthrough_cols, "ids", "text"]
    actual_df = decoded_df.select("doc_id", "text", col("position")["position"])
    assert to_multiset(actual_df) == to_multiset(
        [(None, "a</w>", 1), (1, "a</w>", 1), (1, "a</w>", 1)]
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(decoded_df)


def test_decode_skips_unknown_and_null_token_ids(spark, tokenizer, tokenizer_file):
    encoded_df = make_df(
        spark,
        "doc_id int, ids array<int>",
        [(0, None), (1, []), (2, [10**6, 320, None, 49407])],
    )
    expected = [
        (0, [], ""),
        (1, [], ""),
        (2, [10**6, 320, None, 49407], "a</w> <|endoftext|>"),
    ]
    assert to_multiset(bpe.decode(encoded_df, tokenizer_file)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_preserves_whitespace(spark, tokenizer_file):
    with pytest.raises(ValueError, match="must drop white space"):
        bpe.encode(
            make_documents(spark, []), tokenizer_file.with_name("byte_bpe_50k.json")
        )
