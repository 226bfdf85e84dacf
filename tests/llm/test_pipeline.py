"""Test the corpus pipeline on documents with injected defects. All PII in them is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_words,
    get_physical_plan,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, run_cases_concurrently

BENCHMARK_TEXT = text(99, 30)
STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", None),
    (None, text(3, 40), None),
    *[(4, text(4, 40), "s")] * 2,
    (5, text(5, 50_000), "s"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_TEXT)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_result(request, spark, corpus_dir):
    def run_stage(stage, table):
        docs = with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS if table == "odd" else [])
        )
        return docs, materialize(STAGES[stage](spark, docs, corpus_dir))

    yield from run_cases_concurrently(request, run_stage)


def test_pipeline_removes_injected_defects_and_tokenizes_clean_documents(
    spark, corpus_dir, tokenizer_file, monkeypatch, tmp_path
):
    clean = {doc_id: text(doc_id, 300) for doc_id in range(10, 40)}
    defective = {
        # This low-quality copy has its group's smallest id, so the original survives only if filtering precedes dedup.
        1: text(10, 300).upper(),
        2: "too short",
        50: text(11, 300),
        51: replace_words(generate_words(12, 300), 5, seed=0),
        52: f"{text(52, 200)} {BENCHMARK_TEXT} {text(53, 200)}",
        54: f"{text(54, 50)} kim@mail.example.com {text(55, 50)}",
    }
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, content, "s") for doc_id, content in (clean | defective).items()],
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    for doc_id, content in (
        clean | {54: f"{text(54, 50)} [EMAIL] {text(55, 50)}"}
    ).items():
        encoding = tokenizer.encode(content)
        expected.append(
            (doc_id, "s", encoding.ids, " ".join(encoding.tokens), len(encoding.ids))
        )
    monkeypatch.setattr(
        "ordermill.sources.scratch.shared_root", lambda _: str(tmp_path)
    )
    assert to_multiset(corpus_pipeline.run_pipeline(spark, corpus_dir)) == to_multiset(
        expected
    )
    assert (
        len(list(tmp_path.glob("*/*"))) == 1
    ), "only the last stage's result stays in the shared folder"
    assert Path(corpus_dir, "documents.parquet").exists()


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("stage", STAGES)
def test_each_stage_handles_edge_case_and_empty_inputs(stage_result, stage, table):
    docs, result_df = stage_result(stage=stage, table=table)
    expected_ids = {
        "quality_rules": [None, 4, 4, 5],
        "near_duplicates": [1, 2, None, 4, 5],
    }.get(stage, [1, 2, None, 4, 4, 5])
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        zip(expected_ids if table == "odd" else [])
    )
    if stage == "bpe":
        assert result_df.columns == ["doc_id", "source", "ids", "decoded", "n_tokens"]
    else:
        assert result_df.dtypes == docs.dtypes
        assert to_multiset(result_df.select("doc_id", "text", "source")) <= to_multiset(
            EDGE_CASE_ROWS
        )


def test_tokenize_stage_uses_one_python_worker_per_task(spark, corpus_dir):
    tokens_df = corpus_pipeline.tokenize(
        spark, make_df(spark, DOCUMENT_SCHEMA, [(1, "a", "s")]), corpus_dir
    )
    assert get_physical_plan(tokens_df).count("MapInArrow") == 1
    assert to_multiset(
        tokens_df.select("doc_id", "decoded", "n_tokens")
    ) == to_multiset([(1, "a</w>", 1)])
