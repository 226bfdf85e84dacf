"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from ordermill.operators.frames import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(column(col_name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it repeatedly or inside lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def shift_array(array_col: Column, offset: int) -> Column:
    """Drop the first `offset` elements. Zip the result with the original to pair each element with a later one."""
    return F.slice(array_col, offset + 1, size(array_col))


def pack_columns(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's temporary columns."""
    return struct(*map(column, df.columns))
