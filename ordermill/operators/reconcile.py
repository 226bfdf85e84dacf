"""Reconcile a target table with its source, by row count and by content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from ordermill.operators.frames import all_not_null, quoted

# Row count reconciliation statuses, as written to the audit log.
STATUS_MATCH = "SUCCESS (100% Match)"
STATUS_DATA_LOSS = "WARNING (Data Loss)"
STATUS_DATA_DUPLICATION = "WARNING (Data Duplication)"


def compare_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with `source_count`, `target_count`, their `difference` and the reconciliation `status`."""
    counts = _union_with_source_flag(source.select(), target.select()).agg(
        count_if("_in_source").alias("source_count"),
        count_if(~col("_in_source")).alias("target_count"),
    )
    difference = col("source_count") - col("target_count")
    status = (
        when(difference > 0, STATUS_DATA_LOSS)
        .when(difference < 0, STATUS_DATA_DUPLICATION)
        .otherwise(STATUS_MATCH)
    )
    return counts.withColumns({"difference": difference, "status": status})


def compare_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys whose rows differ in the target's columns, which matching row counts can hide.

    `finding` is `missing` if the target lacks the key, `stale` if a version of the row exists on only one side, and
    `copies` if only the duplicate counts differ. `source_rows` and `target_rows` are the key's row counts.
    """
    source_count = col("_source_rows")
    target_count = col("_target_rows")
    columns = [quoted(name) for name in target.columns]
    version_counts = (
        _union_with_source_flag(source.select(*columns), target)
        .filter(all_not_null(keys))
        .groupBy(*columns)
        .agg(
            count_if("_in_source").alias("_source_rows"),
            count_if(~col("_in_source")).alias("_target_rows"),
        )
    )
    finding = (
        when(F.sum(target_count) == 0, "missing")
        .when(bool_or((source_count == 0) | (target_count == 0)), "stale")
        .when(bool_or(source_count != target_count), "copies")
    )
    findings_by_key = version_counts.groupBy(*keys).agg(
        finding.alias("finding"),
        F.sum(source_count).alias("source_rows"),
        F.sum(target_count).alias("target_rows"),
    )
    return findings_by_key.filter(col("finding").isNotNull())


def _union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.withColumn("_in_source", lit(True)).unionByName(
        target.withColumn("_in_source", lit(False))
    )
