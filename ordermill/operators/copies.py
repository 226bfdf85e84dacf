"""Weighted rows: duplicates are stored as one row with a `copies` count, so cost does not grow with their number.

In a DataFrame without that column, every row has a weight of 1. All functions here accept both forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from ordermill.operators.frames import column, quoted, get_shuffle_partitions
from ordermill.operators.joins import lookup

COPIES = "copies"
# Maximum number of copies of a row that a task generates at once.
COPIES_PER_SLICE = 10_000


def count_copies(df: DataFrame, *col_names: str) -> DataFrame:
    """Group by `col_names` (all columns by default) and return each group's weighted row count as `copies`."""
    col_names = col_names or [name for name in df.columns if name != COPIES]
    return df.groupBy(*map(quoted, col_names)).agg(weighted_count(df).alias(COPIES))


def weighted_count(df: DataFrame, col_name: str | None = None) -> Column:
    """Build an aggregate that counts rows, or non-null values of `col_name` if given, weighted by `copies`."""
    if COPIES not in df.columns:
        return count("*" if col_name is None else column(col_name))
    copies = col(COPIES)
    return F.sum(
        copies
        if col_name is None
        else when(column(col_name).isNotNull(), copies).otherwise(0)
    )


def weighted_sum(df: DataFrame, col_name: str) -> Column:
    """Build an aggregate that sums `col_name`, weighted by `copies`. The sum is null if there are no values."""
    return F.sum(
        column(col_name) * col(COPIES) if COPIES in df.columns else column(col_name)
    )


def weighted_lookup(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `left` or `inner` lookup in which duplicate dimension rows multiply `copies` instead of fanning out facts.

    Adaptive execution cannot split the dimension side of a left join, so its duplicates are counted before the shuffle.
    """
    joined = lookup(
        facts, count_copies(dimension).withColumnRenamed(COPIES, "_matches"), keys, how
    )
    matches = coalesce("_matches", lit(1))
    return joined.withColumn(
        COPIES, col(COPIES) * matches if COPIES in facts.columns else matches
    ).drop("_matches")


def explode_copies(df: DataFrame) -> DataFrame:
    """Expand to one row per copy. Only rows above `COPIES_PER_SLICE` are shuffled, in slices spread across tasks."""
    if COPIES not in df.columns:
        return df
    copies = col(COPIES)
    slices = (
        df.filter(copies > COPIES_PER_SLICE)
        .withColumn(
            "_before", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_SLICE)))
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), "_before", *map(quoted, df.columns)
        )
        .withColumn(COPIES, least(copies - col("_before"), lit(COPIES_PER_SLICE)))
        .drop("_before")
    )
    # Spark preserves the output aliases of a union's first branch. Re-aliasing with `toDF` lets both branches be
    # optimized identically below that projection, so their shuffles are reused.
    bounded = (
        df.filter(copies <= COPIES_PER_SLICE).toDF(*df.columns).unionByName(slices)
    )
    return bounded.withColumn(
        COPIES, explode(array_repeat(lit(True), copies.cast("int")))
    ).drop(COPIES)
