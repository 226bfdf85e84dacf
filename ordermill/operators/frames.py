"""Small helpers for combining DataFrames and conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to `repartition` stops Spark from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames as in `union_all`, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(col_names: Sequence[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or spaces."""
    return col(quoted(name))
