"""Transforms for catalog items and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from ordermill.functions.numbers import PRICE
from ordermill.operators.conform import conform

LINES_PER_TASK = 500_000
_SAMPLES_PER_TASK = 200


def conform_items(raw_df: DataFrame) -> DataFrame:
    """Map each raw row to the silver schema. The price is cast to decimal, or null if non-numeric or out of range."""
    columns = {
        "id": col("id").try_cast("bigint"),
        "item_name": col("Descriptions"),
        "description": col("Codes"),
        "price": col("price").try_cast(PRICE),
    }
    return conform(raw_df, columns, replaces=["Descriptions", "Codes"])


def conform_lines(raw_df: DataFrame) -> DataFrame:
    """Rename and cast raw order line columns to the silver schema, without aggregating."""
    return raw_df.select(
        col("OrderId").try_cast("bigint").alias("order_id"),
        col("ItemId").try_cast("bigint").alias("item_id"),
        col("Quantity").try_cast("bigint").alias("quantity"),
    )


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Compute the net quantity per order and item, since lines can be repeated or reversed."""
    return lines.groupBy("order_id", "item_id").agg(F.sum("quantity").alias("quantity"))


def consolidate_by_order(lines: DataFrame) -> DataFrame:
    """Apply `consolidate_lines` and cluster by order. The input is scanned repeatedly, so materialize it first.

    This layout compresses well, and a downstream sum per order shuffles one row per order instead of one per line.
    Skewed orders (over half of `LINES_PER_TASK`) are partitioned by order and item instead. They are detected by
    sampling, which affects only the layout.
    """
    num_partitions = (
        lines.count() // LINES_PER_TASK
        + lines.sparkSession.sparkContext.defaultParallelism
    )
    order_hash = xxhash64("order_id")
    sample_counts = (
        lines.sample(_SAMPLES_PER_TASK / LINES_PER_TASK, seed=0)
        .groupBy(order_hash)
        .count()
    )
    hot_keys = [
        key
        for key, _ in sample_counts.filter(
            col("count") > _SAMPLES_PER_TASK / 2
        ).collect()
    ]
    clustered_df = consolidate_lines(
        lines.filter(~order_hash.isin(hot_keys)).repartition(num_partitions, "order_id")
    )
    skewed_df = consolidate_lines(lines.filter(order_hash.isin(hot_keys)))
    return clustered_df.unionByName(skewed_df).sortWithinPartitions(
        "order_id", "item_id"
    )


def with_line_ids(order_details: DataFrame) -> DataFrame:
    """Add a surrogate `id` that is unique within one write. It is neither consecutive nor stable across runs."""
    return order_details.withColumn("id", monotonically_increasing_id())


def purchases(order_details: DataFrame) -> DataFrame:
    """Return the non-null `order_id` and `item_id` pairs of consolidated lines with a positive net quantity."""
    return (
        order_details.filter(col("quantity") > 0).select("order_id", "item_id").dropna()
    )
