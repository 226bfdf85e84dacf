"""Exact streaming deduplication, regardless of how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

IS_NEW = "is_new"


def deduplicate_with_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """In update mode, emit one row per key in each micro-batch, with its running aggregates and an `is_new` flag.

    Unlike an aggregation, streaming `dropDuplicates` has no map-side combine and shuffles all duplicates to one task.
    Each micro-batch has its own timestamp, so a key is new if its first-seen and last-seen timestamps are equal.
    """
    timestamped_df = df.withColumn("_seen", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_seen") == F.max("_seen")).alias(IS_NEW), *agg_exprs
    )
