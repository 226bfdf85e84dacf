"""Exact column and key statistics for profiling any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    struct,
    trim,
    when,
)

from ordermill.functions.numbers import zero_if_null, total
from ordermill.operators.frames import any_of, column, all_not_null, union_all


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with `row_count`, `distinct_keys` (excluding keys that contain a null) and `null_key_rows`."""
    key_not_null = all_not_null(keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            total("_rows").alias("row_count"),
            count_if(key_not_null).alias("distinct_keys"),
            total(when(~key_not_null, F.col("_rows"))).alias("null_key_rows"),
        )
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based `column_no` and non-null `filled_count`, with the table's `row_count`."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            count("*").alias("row_count"),
            count(column(name)).alias("filled_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, and the frequency of its most common value.

    All columns are counted in their native types with one scan and one shuffle. Counts are partially aggregated before
    the shuffle, so a dominant value causes no skew. Spark limits grouping sets to 64 columns at a time.
    """
    columns = {name: column(name) for name in df.columns}
    string_cols = [
        columns[name] for name, data_type in df.dtypes if data_type == "string"
    ]
    # Columns outside the current grouping set are null, so checking all columns only checks the grouped one.
    frequencies = df.groupingSets(
        [[col] for col in columns.values()], *columns.values()
    ).agg(
        struct(
            coalesce(
                *[when(grouping(col) == 0, name) for name, col in columns.items()]
            ).alias("column_name"),
            count("*").alias("copies"),
            any_of(col.isNotNull() for col in columns.values()).alias("is_filled"),
            any_of(trim(col) == "" for col in string_cols).alias("is_blank"),
        ).alias("_frequency")
    )
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name")
    )

    copies = F.col("copies")
    is_not_null = F.col("is_filled")
    return (
        union_all([frequencies.select("_frequency.*"), column_names_df])
        .groupBy("column_name")
        .agg(
            total(copies).alias("row_count"),
            total(when(~is_not_null, copies)).alias("null_count"),
            total(when(F.col("is_blank"), copies)).alias("blank_count"),
            count_if(is_not_null).alias("distinct_count"),
            zero_if_null(F.max(when(is_not_null, copies))).alias("top_value_rows"),
        )
    )
