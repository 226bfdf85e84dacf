"""Sales reports: growth metrics, the order line fact table and dashboard aggregates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, lag, when

from ordermill.functions import text
from ordermill.functions.dates import month_number_to_label, month_label, month_number
from ordermill.functions.numbers import (
    MONEY,
    money_or_zero,
    sum_money,
    zero_if_null,
    safe_divide,
    total,
)
from ordermill.operators.copies import count_copies, explode_copies, weighted_sum
from ordermill.operators.frames import union_all
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import top_k
from ordermill.operators.series import fill_gaps
from ordermill.sources.scratch import materialize
from ordermill.transforms.kpis import price_lines

DASHBOARD_DIMENSIONS = ("order_month", "state", "order_type")
ALL_VALUES = "(all)"


def monthly_growth(monthly_kpis: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth, filling in missing months.

    The unpartitioned window processes only one row per month.
    """
    monthly_totals = monthly_kpis.select(
        month_number(col("order_month").cast("date")).alias("month"),
        col("total_monthly_orders").alias("order_count"),
        col("total_monthly_revenue").alias("revenue"),
    )
    window = Window.orderBy("month")

    def compute_growth_rate(measure: str, lag_months: int) -> Column:
        previous_value = lag(measure, lag_months).over(window)
        return safe_divide(col(measure) - previous_value, previous_value)

    return fill_gaps(monthly_totals, "month").select(
        month_number_to_label(col("month")).alias("order_month"),
        "order_count",
        "revenue",
        F.sum("revenue").over(window).alias("cumulative_revenue"),
        compute_growth_rate("order_count", 1).alias("order_growth"),
        compute_growth_rate("revenue", 1).alias("revenue_growth"),
        compute_growth_rate("revenue", 12).alias("revenue_growth_yoy"),
    )


def order_line_facts(
    orders: DataFrame, order_details: DataFrame, items: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build one denormalized row per silver order, line and catalog entry, with month, state and `line_revenue`."""
    header_cols = (
        "order_month",
        "order_date",
        "order_id",
        "customer_id",
        "order_type",
        "state",
    )
    order_headers = explode_copies(_with_month_and_state(orders, addresses)).select(
        *header_cols
    )
    catalog = items.select(col("id").alias("item_id"), "item_name", "price")
    lines = lookup(
        order_details.select("order_id", "item_id", "quantity"),
        order_headers,
        "order_id",
        "inner",
    )
    return lookup(lines, catalog, "item_id", "inner").select(
        *header_cols,
        "item_id",
        "item_name",
        "quantity",
        "price",
        (col("quantity") * col("price")).cast(MONEY).alias("line_revenue"),
    )


def top_items_by_state(
    orders: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    addresses: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return each state's top items by `order_line_facts` revenue, with their share of the state's revenue.

    Units are aggregated by state and item before pricing, which avoids building the fact table.
    """
    order_states = count_copies(
        _with_month_and_state(orders, addresses).filter(text.has_text("state")),
        "order_id",
        "state",
    )
    lines_with_state = lookup(lines, order_states, "order_id", "inner")
    units_sold = lines_with_state.groupBy("state", "item_id").agg(
        weighted_sum(lines_with_state, "quantity").alias("quantity")
    )
    sales = materialize(
        price_lines(units_sold, items).select(
            "state",
            "item_id",
            money_or_zero("line_revenue").alias("revenue"),
            zero_if_null("line_units").alias("units"),
        )
    )
    state_totals = sales.groupBy("state").agg(F.sum("revenue").alias("state_revenue"))
    top_items = top_k(
        sales, [desc("revenue"), "item_id"], count, "item_rank", ["state"]
    ).join(state_totals, "state")
    return top_items.select(
        "state",
        "item_rank",
        "item_id",
        "revenue",
        "units",
        safe_divide("revenue", "state_revenue").alias("revenue_share"),
    )


def dashboard_totals(
    orders: DataFrame, lines: DataFrame, items: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compute `order_line_facts` totals and exact distinct orders and customers for every subset of the dimensions.

    A plain cube would expand each line 8x, and another 3x for the two distinct counts. Instead, additive measures are
    pre-aggregated by order and then at the cube's finest grain. Nearly all orders fall in a single cell, so their
    counts are additive too. Only customers and orders split across cells or customers enter the cube by id.
    """
    dimensions = DASHBOARD_DIMENSIONS
    order_totals = (
        price_lines(lines, items)
        .groupBy("order_id")
        .agg(F.sum("line_revenue").alias("revenue"), F.sum("line_units").alias("units"))
    )
    priced_orders = lookup(
        _with_month_and_state(orders, addresses), order_totals, "order_id", "inner"
    )
    sales = materialize(
        priced_orders.groupBy(*dimensions, "order_id", "customer_id").agg(
            weighted_sum(priced_orders, "revenue").alias("revenue"),
            weighted_sum(priced_orders, "units").alias("units"),
        )
    )
    split_order_ids = (
        sales.groupBy("order_id")
        .agg((F.count("*") > 1).alias("scattered"))
        .filter("scattered")
    )
    flagged_sales = lookup(sales, split_order_ids, "order_id")
    cube_input = union_all(
        [
            flagged_sales.groupBy(
                *dimensions,
                when(col("scattered"), col("order_id")).alias("scattered_id"),
            ).agg(
                F.sum("revenue").alias("revenue"),
                F.sum("units").alias("units"),
                F.count(when(col("scattered").isNull(), col("order_id"))).alias(
                    "plain_orders"
                ),
            ),
            sales.select(*dimensions, "customer_id").distinct(),
        ]
    )

    id_cols = ("scattered_id", "customer_id")
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    per_id = cube_input.groupingSets(
        [[*subset, *id_cols] for subset in subsets], *dimensions, *id_cols
    ).agg(
        *[(grouping(name) == 1).alias(f"any_{name}") for name in dimensions],
        *[F.sum(name).alias(name) for name in ("revenue", "units", "plain_orders")],
    )
    totals = per_id.groupBy(*dimensions, *[f"any_{name}" for name in dimensions]).agg(
        sum_money("revenue").alias("revenue"),
        total("units").alias("units"),
        (F.sum("plain_orders") + F.count("scattered_id")).alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )
    labels = [
        when(col(f"any_{name}"), ALL_VALUES).otherwise(col(name)).alias(name)
        for name in dimensions
    ]
    return totals.select(*labels, "revenue", "units", "order_count", "customer_count")


def _with_month_and_state(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `order_month` and the minimum `state` per address id to silver orders, renaming `id` to `order_id`."""
    address_states = addresses.groupBy(col("id").alias("address_id")).agg(
        F.min("state").alias("state")
    )
    orders_with_state = lookup(
        orders.withColumnRenamed("id", "order_id"), address_states, "address_id"
    )
    return orders_with_state.withColumn("order_month", month_label("order_date"))
