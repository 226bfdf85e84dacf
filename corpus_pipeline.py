"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage reads the full output of the previous stage and is materialized as Parquet in the shared checkpoint
directory, so losing an executor reruns only a few tasks. All stages except the last preserve their input columns,
regardless of column names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from ordermill.llm import bpe
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.near_duplicates import MinHashConfig, drop_near_duplicates
from ordermill.llm.pii import label_by_pattern, redact_pii, train_tagger
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.queries import read_table, get_word_tokenizer_path
from ordermill.sources.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a host where most fail."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest ID in each cluster.

    Duplicate rows are kept once. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHashConfig(min_percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match an item in the `benchmark` table in `sf_dir`. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact_pii(docs, train_tagger(label_by_pattern(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, token `ids`, `decoded` text and `n_tokens` per row. Null text yields no tokens."""
    keep_cols = ("doc_id", "source")
    # Materialize the IDs so that no task chains two Python workers or holds both the encode and decode lookup tables.
    encoded_df = materialize_with_cleanup(
        lambda: bpe.encode(docs, get_word_tokenizer_path(), keep_cols)
    )
    decoded_df = bpe.decode(encoded_df, get_word_tokenizer_path(), keep_cols)
    return decoded_df.withColumnRenamed("text", "decoded").withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. The result is readable until the Spark application ends.

    Once a stage is materialized, its temporary files and the previous stage's output are deleted.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
