"""Reproducible random samples of an exact size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from ordermill.operators.frames import column
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import top_k


def stratified_sample(
    df: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group without replacement, adding a 1-based `sample_no` and the exact `group_rows`.

    Each row gets an exponentially distributed sort key from a hash of its content, and the smallest keys are selected.
    The sample therefore depends on the seed and the data, not on row order or partitioning, and is stable across task
    retries. Duplicate rows are counted first. Only their smallest `size` keys can be selected, so just those are
    generated, as cumulative sums of exponential spacings. Any number of duplicates thus costs no more than `size`
    rows, while each duplicate keeps its chance of being sampled.
    """
    columns = [column(name) for name in df.columns]
    distinct_rows = df.groupBy(*columns).agg(count("*").alias("_copies"))
    group_sizes = distinct_rows.groupBy(*by).agg(F.sum("_copies").alias("group_rows"))

    def add_spacing(acc: Column, copy_no: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "_content", copy_no), 11) + 0.5
        ) / 2**53
        return acc - log(uniform) / (F.col("_copies") - copy_no + 1)

    candidates = (
        distinct_rows.withColumn(
            "_content", xxhash64(*columns, *[col.isNull() for col in columns])
        )
        .withColumn("_copy_no", explode(sequence(lit(1), least("_copies", lit(size)))))
        .withColumn(
            "_wait", aggregate(sequence(lit(1), "_copy_no"), lit(0.0), add_spacing)
        )
    )
    sampled = top_k(candidates, ["_wait", "_content"], size, "sample_no", by).select(
        *columns, "sample_no"
    )
    return lookup(sampled, group_sizes, by, nulls_match=True)
