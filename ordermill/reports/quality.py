"""Data quality reports: referential integrity, rejection trends and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from ordermill.functions.dates import month_number_to_label, month_number
from ordermill.functions.numbers import sum_money, safe_divide, total
from ordermill.operators.copies import COPIES, count_copies
from ordermill.operators.frames import union_with_label, union_all
from ordermill.operators.validation import ValidationRules


def orphan_references(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return orphaned foreign keys and their row counts for five relations. Null keys count as orphans.

    Expects all conformed rows, including invalid ones. `order_lines` is the reverse check: orders with no lines.
    """
    order_key_counts = _count_rows_by_key(lines.select("order_id"), orders.select("id"))
    orphans_by_relation = {
        "order_customer": _find_orphan_keys(
            _count_rows_by_key(orders.select("customer_id"), customers.select("id"))
        ),
        "order_address": _find_orphan_keys(
            _count_rows_by_key(orders.select("address_id"), addresses.select("id"))
        ),
        "line_order": _find_orphan_keys(order_key_counts),
        "line_item": _find_orphan_keys(
            _count_rows_by_key(lines.select("item_id"), items.select("id"))
        ),
        "order_lines": _find_orphan_keys(
            order_key_counts, referring="right_rows", referred="left_rows"
        ),
    }
    return union_with_label(orphans_by_relation, "relation")


def rejection_trends(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Compute the rejected row count and rejection rate by `created_on` month and validation rule."""
    violation_counts = [
        count_if(violation).alias(reason)
        for reason, violation in rules.faults().items()
    ]
    monthly_counts = df.groupBy(month_number("created_on").alias("month")).agg(
        count("*").alias("month_rows"), *violation_counts
    )
    by_reason = monthly_counts.unpivot(
        ["month", "month_rows"], list(rules.conditions), "reason", "rejected_rows"
    )
    return by_reason.filter(col("rejected_rows") > 0).select(
        month_number_to_label(col("month")).alias("created_month"),
        "reason",
        "rejected_rows",
        "month_rows",
        safe_divide("rejected_rows", "month_rows").alias("reject_rate"),
    )


def revenue_reconciliation(
    priced_lines: DataFrame, silver_orders: DataFrame, all_orders: DataFrame
) -> DataFrame:
    """Split revenue into four buckets that reconcile the product and monthly KPIs.

    Product revenue is `counted` + `quarantined` + `unknown_order`. Monthly revenue is `counted` + `counted_again`,
    where `counted_again` is the revenue overcounted for orders with multiple silver rows.
    """
    order_records = union_all(
        [
            priced_lines.select(
                col("order_id").alias("id"), "line_revenue", lit(True).alias("is_line")
            ),
            count_copies(silver_orders, "id").dropna(),
            all_orders.select("id", lit(True).alias("is_raw")).dropna(),
        ]
    )
    per_order = order_records.groupBy("id").agg(
        F.sum("line_revenue").alias("revenue"),
        count_if("is_line").alias("lines"),
        total(COPIES).alias("silver_rows"),
        count_if("is_raw").alias("raw_rows"),
    )
    silver_rows = col("silver_rows")
    raw_rows = col("raw_rows")

    def aggregate_bucket(
        name: str, condition: Column, multiplier: Column | int = 1
    ) -> Column:
        return struct(
            lit(name).alias("bucket"),
            count_if(condition).alias("order_count"),
            sum_money(when(condition, col("revenue") * multiplier)).alias("revenue"),
        )

    buckets = array(
        aggregate_bucket("counted", silver_rows > 0),
        aggregate_bucket("quarantined", (silver_rows == 0) & (raw_rows > 0)),
        aggregate_bucket("unknown_order", raw_rows == 0),
        aggregate_bucket("counted_again", silver_rows > 1, multiplier=silver_rows - 1),
    )
    return (
        per_order.filter(col("lines") > 0)
        .agg(buckets.alias("buckets"))
        .select(inline("buckets"))
    )


def _count_rows_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count rows per key on each side. Partial aggregation before the shuffle avoids the skew of a join on hot keys."""
    unioned = union_all(
        df.toDF("key").withColumn("is_left", lit(df is left)) for df in (left, right)
    )
    return unioned.groupBy("key").agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def _find_orphan_keys(
    counts: DataFrame, referring: str = "left_rows", referred: str = "right_rows"
) -> DataFrame:
    is_orphan = (col(referring) > 0) & (col("key").isNull() | (col(referred) == 0))
    return counts.filter(is_orphan).select(
        col("key").alias("missing_key"), col(referring).alias("row_count")
    )
