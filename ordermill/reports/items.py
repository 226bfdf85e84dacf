"""Inventory reports: item sales, demand, reorder points and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    create_map,
    datediff,
    desc,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from ordermill.functions.dates import month_number_to_label, month_number
from ordermill.functions.numbers import MONEY, zero_if_null, safe_divide, total
from ordermill.operators.baskets import (
    Baskets,
    frequent_items,
    frequent_itemsets,
    frequent_pairs,
)
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import running_total, top_k
from ordermill.operators.series import fill_gaps
from ordermill.sources.scratch import materialize
from ordermill.transforms.items import purchases


def best_selling_items(product_kpis: DataFrame, count: int = 20) -> DataFrame:
    """Return the top items by revenue and the top items by units. Ties are broken by ascending id, then name."""
    measures = create_map(
        lit("revenue"), "total_item_revenue", lit("units"), "total_units_sold"
    )
    unpivoted = product_kpis.select(
        "*", explode(measures).alias("ranked_by", "measure")
    ).dropna(subset="measure")
    sort_order = [desc("measure"), "id", asc_nulls_last("item_name")]
    ranked = top_k(unpivoted, sort_order, count, "item_rank", by=["ranked_by"])
    return ranked.select(
        "ranked_by",
        "item_rank",
        "id",
        "item_name",
        "total_units_sold",
        "total_item_revenue",
    )


def abc_classes(
    product_kpis: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to items with positive revenue, by the cumulative revenue share of higher-ranked items."""
    revenues = product_kpis.groupBy(col("id").alias("item_id")).agg(
        F.sum("total_item_revenue").alias("revenue")
    )
    cumulative = running_total(
        revenues.filter(col("revenue") > 0), [desc("revenue"), "item_id"], "revenue"
    )
    prior_total_x100 = (col("running_total") - col("revenue")) * 100
    grand_total = col("grand_total")
    abc_class = (
        when(prior_total_x100 < grand_total * a_percent, "A")
        .when(prior_total_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return cumulative.select(
        "item_id",
        "revenue",
        safe_divide("running_total", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def slow_moving_items(
    items: DataFrame, order_details: DataFrame, orders: DataFrame, idle_days: int = 180
) -> DataFrame:
    """Return catalog items with no valid orders, or last sold more than `idle_days` before the latest order date."""
    order_dates = orders.groupBy(col("id").alias("order_id")).agg(
        F.max("order_date").alias("sold_on")
    )
    sales = (
        lookup(purchases(order_details), order_dates, "order_id", "inner")
        .groupBy("item_id")
        .agg(F.max("sold_on").alias("last_sold_on"), F.count("*").alias("order_count"))
    )
    catalog = items.select(col("id").alias("item_id")).dropna().distinct()
    item_activity = catalog.join(sales, "item_id", "left").select(
        "item_id",
        "last_sold_on",
        datediff(orders.agg(F.max("order_date")).scalar(), "last_sold_on").alias(
            "days_idle"
        ),
        zero_if_null("order_count").alias("order_count"),
    )
    return item_activity.filter(
        col("last_sold_on").isNull() | (col("days_idle") > idle_days)
    )


def monthly_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum `units` by `item_id` and `month` number, omitting months with no lines. Uses each order's earliest month."""
    order_months = orders.groupBy(col("id").alias("order_id")).agg(
        month_number(F.min("order_date")).alias("month")
    )
    lines_with_month = lookup(
        lines.filter(col("item_id").isNotNull()), order_months, "order_id", "inner"
    )
    return materialize(
        lines_with_month.groupBy("item_id", "month").agg(
            total("quantity").alias("units")
        )
    )


def monthly_demand(units: DataFrame) -> DataFrame:
    """Fill missing months in `monthly_units`, then add a three-month rolling sum and a 12-month lag."""
    series = fill_gaps(
        units, "month", by=["item_id"], until=units.agg(F.max("month")).scalar()
    )
    window = Window.partitionBy("item_id").orderBy("month")
    return series.select(
        "item_id",
        month_number_to_label(col("month")).alias("order_month"),
        "units",
        F.sum("units").over(window.rowsBetween(-2, 0)).alias("units_3m"),
        lag("units", 12).over(window).alias("units_year_ago"),
    )


def reorder_points(
    lines: DataFrame,
    orders: DataFrame,
    lead_days: int = 14,
    periods: int = 26,
    service_percent: int = 90,
) -> DataFrame:
    """Compute reorder points for items sold in the last `periods` lead-time periods up to the latest order date.

    The reorder point is the minimum stock that would have met net demand in `service_percent` of those periods. Unlike
    a mean plus standard deviations, this is robust to an outlier such as a mistyped quantity. Uses each order's
    earliest date.
    """
    order_dates = orders.groupBy(col("id").alias("order_id")).agg(
        F.min("order_date").alias("order_date")
    )
    age_days = datediff(orders.agg(F.max("order_date")).scalar(), "order_date")
    recent_orders = order_dates.select(
        "order_id", floor(age_days / lead_days).alias("period")
    ).filter(col("period") < periods)
    period_demand = (
        lookup(
            lines.filter(col("item_id").isNotNull()), recent_orders, "order_id", "inner"
        )
        .groupBy("item_id", "period")
        .agg(F.sum("quantity").alias("units"))
    )
    stockouts_allowed = periods * (100 - service_percent) // 100
    return (
        period_demand.filter(col("units") > 0)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("selling_periods"),
            F.sum("units").alias("total_units"),
            F.max("units").alias("peak_units"),
            zero_if_null(
                get(sort_array(collect_list("units"), asc=False), stockouts_allowed)
            ).alias("reorder_point"),
        )
    )


def price_change_impact(
    old_items: DataFrame, new_items: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the change in historical revenue for each item whose price differs between two catalogs."""
    old_prices, new_prices = (
        items.filter(col("id").isNotNull())
        .groupBy(col("id").alias("item_id"))
        .agg(F.max("price").alias(name))
        for items, name in ((old_items, "old_price"), (new_items, "new_price"))
    )
    price_changes = old_prices.join(new_prices, "item_id", "full").filter(
        ~col("old_price").eqNullSafe(col("new_price"))
    )
    units_sold = lines.groupBy("item_id").agg(F.sum("quantity").alias("units"))
    return price_changes.join(units_sold, "item_id", "left").withColumns(
        {
            "units": zero_if_null("units"),
            "revenue_change": (
                zero_if_null("units")
                * (zero_if_null("new_price") - zero_if_null("old_price"))
            ).cast(MONEY),
        }
    )


def product_reach(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each item's exact line count and HyperLogLog estimates of its distinct orders and customers.

    The standard error is 1.6%. Nearly every order id has one customer, so its lines are joined to just that customer
    id. Only order ids with multiple customers also get a customer sketch, which avoids join fan-out.
    """
    orders = orders.select(col("id").alias("order_id"), "customer_id").dropna()
    order_customers = materialize(
        orders.groupBy("order_id").agg(
            F.min("customer_id").alias("customer_id"),
            (F.min("customer_id") < F.max("customer_id")).alias("is_shared"),
        )
    )
    multi_customer_orders = lookup(
        orders,
        order_customers.filter("is_shared").select("order_id"),
        "order_id",
        "left_semi",
    )
    sketches = multi_customer_orders.groupBy("order_id").agg(
        hll_sketch_agg("customer_id").alias("customers")
    )
    customer_sketch = hll_union(
        hll_sketch_agg("customer_id"), hll_union_agg("customers")
    )
    return (
        lookup(
            lines.filter(col("item_id").isNotNull()),
            order_customers.join(sketches, "order_id", "left"),
            "order_id",
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("line_count"),
            hll_sketch_estimate(hll_sketch_agg("order_id")).alias("approx_orders"),
            hll_sketch_estimate(customer_sketch).alias("approx_customers"),
        )
    )


def bought_together(order_details: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return item pairs found in at least `min_orders` orders, with their `lift` (observed / expected frequency)."""
    baskets = Baskets.of(purchases(order_details))
    item_counts = materialize(frequent_items(baskets, min_orders))
    pairs = frequent_pairs(baskets, item_counts, min_orders).withColumnRenamed(
        "basket_count", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift",
        safe_divide(
            col("pair_orders").cast("double") * baskets.sizes.count(), lift_denominator
        ),
    )


def frequent_item_sets(
    order_details: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return itemsets of any size that appear in at least `min_orders` orders and `min_support` of all orders."""
    baskets = Baskets.of(purchases(order_details))
    total_baskets = baskets.sizes.count()
    return frequent_itemsets(
        baskets, max(min_orders, math.ceil(total_baskets * min_support))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("item_ids"),
        size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", lit(total_baskets)).alias("support"),
    )
