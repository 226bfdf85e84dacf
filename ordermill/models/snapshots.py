"""Point-in-time customer snapshots that provide features and labels for the customer models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
    year,
)

from ordermill.functions.numbers import log_scale, sum_money
from ordermill.sources.scratch import materialize


def build_customer_snapshots(priced_orders: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per customer and `years_back`, where 0 is as of the cutoff and 1 is as of a year earlier.

    Demand is seasonal, so snapshots are taken on the same date each year since the customer's first order.

    Features: `days_silent`, `tenure_days`, `order_days` (also `_last_year` and `_last_quarter`), `revenue` and
    `revenue_last_year`. Labels: `days_to_next_order` and `revenue_next_year`. Orders on or after the cutoff are used
    only for the labels of the cutoff snapshot. Each snapshot excludes customers with no earlier orders.
    """
    max_years_back = greatest(
        cutoff.year - year(F.min("order_date").over(Window.partitionBy("customer_id"))),
        lit(0),
    )
    daily_revenue = (
        priced_orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("order_revenue").alias("amount"))
        .withColumn("years", max_years_back)
        .withColumn("years_back", explode(sequence(lit(0), "years")))
        .filter((col("years_back") == 0) | (col("order_date") < cutoff))
    )
    order_date = col("order_date")
    as_of_date = add_months(lit(cutoff), -12 * col("years_back"))
    days_since_order = when(order_date < as_of_date, datediff(as_of_date, order_date))

    def is_in_window(from_month: int, to_month: int) -> Column:
        return (order_date >= add_months(as_of_date, from_month)) & (
            order_date < add_months(as_of_date, to_month)
        )

    snapshots = daily_revenue.groupBy("customer_id", "years_back").agg(
        F.min(days_since_order).alias("days_silent"),
        F.max(days_since_order).alias("tenure_days"),
        count(days_since_order).alias("order_days"),
        count_if(is_in_window(-12, 0)).alias("order_days_last_year"),
        count_if(is_in_window(-3, 0)).alias("order_days_last_quarter"),
        sum_money(when(order_date < as_of_date, col("amount"))).alias("revenue"),
        sum_money(when(is_in_window(-12, 0), col("amount"))).alias("revenue_last_year"),
        F.min(when(order_date >= as_of_date, datediff(order_date, as_of_date))).alias(
            "days_to_next_order"
        ),
        sum_money(when(is_in_window(0, 12), col("amount"))).alias("revenue_next_year"),
    )
    return materialize(snapshots.filter(col("order_days") > 0))


def order_history_features() -> list[Column]:
    """Return snapshot features for recency, frequency, tenure, and recency relative to the average order interval."""
    avg_order_interval = (col("tenure_days") + 30) / col("order_days")
    count_cols = (
        "days_silent",
        "tenure_days",
        "order_days",
        "order_days_last_year",
        "order_days_last_quarter",
    )
    return [
        col("days_silent") / 365,
        log_scale(col("days_silent") / avg_order_interval),
        *map(log_scale, count_cols),
    ]
