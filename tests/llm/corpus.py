"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İstanbul ΟΔΟΣ ǅ ß ẞ é ́a",
    "no break em line\x85next\x1cfile​zero\x00nul",
    "😀 𝒳 👩‍👩‍👧 日本語の文章です。",
    "it's I'LL 'd ''s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 12,345.6",
]

# Column names that the operators use internally, plus some that need quoting.
_INTERNAL_COLUMN_NAMES = "row key digest node host signals kept position word id number one lot found spans a.b `x`".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words from a vocabulary sized so that individual words repeat but long n-grams do not."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo wé zu an el".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(words: list[str], n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens and return the joined text."""
    edit_indices = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and `doc_id` starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, doc_text, "source") for doc_id, doc_text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[create_map(lit(name), lit(1)).alias(name) for name in _INTERNAL_COLUMN_NAMES],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
