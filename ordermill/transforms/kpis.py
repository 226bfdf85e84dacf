"""Compute order revenue and the four gold KPI tables.

Revenue is quantity times the current catalog price, before coupons. Sums ignore nulls and return null if every value
is null. Duplicate rows all count, but are tracked as a `copies` weight to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from ordermill.functions import business
from ordermill.functions.dates import month_number_to_label, month_number
from ordermill.functions.numbers import MONEY
from ordermill.operators.copies import (
    COPIES,
    weighted_count,
    count_copies,
    weighted_lookup,
    weighted_sum,
)
from ordermill.operators.joins import lookup
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy


def price_lines(lines: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Add `line_revenue` and `line_units`. A duplicated catalog item counts once per entry, at that entry's price."""
    return with_line_totals(lookup(lines, build_price_lookup(items), "item_id", how))


def build_price_lookup(items: DataFrame) -> DataFrame:
    """Return one row per `item_id`, with its catalog row count (`entries`) and sum of prices (`unit_revenue`)."""
    return items.groupBy(col("id").alias("item_id")).agg(*_catalog_aggregates())


def with_line_totals(priced_lines: DataFrame) -> DataFrame:
    """Replace the columns joined from `build_price_lookup` with `line_revenue` and `line_units`."""
    quantity = col("quantity")
    line_totals = {
        "line_revenue": quantity * col("unit_revenue"),
        "line_units": quantity * col("entries"),
    }
    return priced_lines.withColumns(line_totals).drop("unit_revenue", "entries")


def order_revenue(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue for each order with at least one item in the catalog. The lines need not be consolidated."""
    return (
        price_lines(lines, items)
        .groupBy("order_id")
        .agg(F.sum("line_revenue").cast(MONEY).alias("order_revenue"))
    )


def with_revenue(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Add each order's `order_revenue`; null if it has no priced line."""
    return lookup(orders, revenue.withColumnRenamed("order_id", "id"), "id")


def customer_kpis(
    priced_orders: DataFrame, policy: BusinessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute lifetime orders, value, coupons and value tier per customer from silver orders with `order_revenue`."""
    totals = priced_orders.groupBy("customer_id").agg(
        weighted_count(priced_orders, "id").alias("total_lifetime_orders"),
        weighted_sum(priced_orders, "order_revenue").alias("total_lifetime_value"),
        weighted_sum(priced_orders, "coupon_amount").alias("total_coupons_received"),
    )
    return with_value_tier(totals, policy)


def with_value_tier(
    totals: DataFrame, policy: BusinessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive `value_tier` from `total_lifetime_value`."""
    return totals.withColumn(
        "value_tier", business.value_tier(col("total_lifetime_value"), policy)
    )


def monthly_kpis(priced_orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and coupons per month from silver orders with `order_revenue`."""
    totals = priced_orders.groupBy(month_number("order_date").alias("order_month")).agg(
        weighted_count(priced_orders, "id").alias("total_monthly_orders"),
        weighted_sum(priced_orders, "order_revenue").alias("total_monthly_revenue"),
        weighted_sum(priced_orders, "coupon_amount").alias(
            "total_monthly_coupons_issued"
        ),
    )
    return totals.withColumn("order_month", month_number_to_label(col("order_month")))


def product_kpis(order_details: DataFrame, items: DataFrame) -> DataFrame:
    """Compute units, revenue and distinct orders per item id and name, including lines from invalid orders.

    `order_details` must be consolidated: with one row per order and item, a plain count is the exact distinct count.
    """
    sales = order_details.groupBy("item_id").agg(
        F.sum("quantity").alias("units"), count("order_id").alias("orders")
    )
    return price_item_sales(sales, items)


def price_item_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Compute product KPIs from `units` and `orders` per `item_id`, applying prices per item rather than per line."""
    catalog = items.groupBy("id", "item_name").agg(*_catalog_aggregates())
    return lookup(
        catalog, sales.withColumnRenamed("item_id", "id"), "id", "inner"
    ).select(
        "id",
        "item_name",
        (col("units") * col("entries")).alias("total_units_sold"),
        (col("units") * col("unit_revenue")).cast(MONEY).alias("total_item_revenue"),
        col("orders").alias("unique_orders_containing_item"),
    )


def shipments(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join silver orders to silver addresses, adding `state` and `delivery_days`.

    Each matching address row counts as one shipment, tracked in `copies`. `delivery_days` is the number of calendar
    days between dispatch and delivery.
    """
    address_states = addresses.select(col("id").alias("address_id"), "state")
    # Compute delivery days first so both timestamp columns can be pruned before the join.
    return weighted_lookup(
        _with_delivery_days(orders), address_states, "address_id", "inner"
    )


def shipments_of_valid_orders(
    orders: DataFrame, addresses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute `shipments` for valid orders as if they had been enriched first, joining to addresses only once.

    Enrichment would fan out each order by its matching customer and address rows. The address fan-out factor is
    precomputed as a weight and joined together with the state.
    """
    address_states = count_copies(
        addresses.select(col("id").alias("address_id"), "state")
    )
    weighted_states = address_states.withColumn(
        "_weight", col(COPIES) * F.sum(COPIES).over(Window.partitionBy("address_id"))
    )
    weighted_orders = weighted_lookup(
        orders, customers.select(col("id").alias("customer_id")), "customer_id"
    )
    shipments_df = lookup(
        weighted_orders, weighted_states.drop(COPIES), "address_id", "inner"
    )
    return _with_delivery_days(
        shipments_df.withColumn(COPIES, col(COPIES) * col("_weight")).drop("_weight")
    )


def regional_kpis(shipments_df: DataFrame) -> DataFrame:
    """Compute orders shipped and mean delivery days per state from the output of `shipments`."""
    return shipments_df.groupBy("state").agg(
        weighted_count(shipments_df, "id").alias("total_orders_shipped"),
        F.round(
            weighted_sum(shipments_df, "delivery_days") / weighted_count(shipments_df),
            1,
        ).alias("avg_delivery_time_days"),
    )


def _with_delivery_days(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "delivery_days", datediff("delivery_time", "dispatch_time")
    )


def _catalog_aggregates() -> list[Column]:
    return [count("*").alias("entries"), F.sum("price").alias("unit_revenue")]
