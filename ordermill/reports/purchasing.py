"""Purchasing reports: start-of-year order quantities and supplier selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, greatest, lit, struct, when, year

from ordermill.functions.numbers import zero_if_null, total
from ordermill.operators.joins import lookup


def purchase_plan(
    offers: DataFrame,
    stock: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    review_days: int = 14,
) -> DataFrame:
    """Build the 1 January purchase plan for each item with a valid supplier offer.

    The planning horizon is the lead time plus the `review_days` until the next plan. `needed_units` is the peak demand
    over that horizon at the start of any year, and `order_units` is the shortfall after on-hand and on-order stock.
    `runs_out_day` is the earliest day of the year on which cumulative sales in any year exceeded current on-hand stock.
    """
    inventory = (
        _select_fastest_offers(offers)
        .join(_stock_totals(stock), "item_id", "left")
        .fillna(0, ["on_hand", "on_order"])
    )
    day = col("day")
    horizon = col("lead_time_days").cast("bigint") + review_days
    cumulative_units = F.sum("units").over(
        Window.partitionBy("item_id", "year").orderBy("day")
    )
    demand_by_year = (
        inventory.join(
            _daily_units(lines, orders).withColumn("so_far", cumulative_units),
            "item_id",
            "left",
        )
        .groupBy(*inventory.columns, "year")
        .agg(
            F.sum(when(day <= horizon, col("units"))).alias("units"),
            F.min(when(col("so_far") > col("on_hand"), day)).alias("runs_out_day"),
        )
    )
    needed_units = greatest(zero_if_null(F.max("units")), lit(0))
    return demand_by_year.groupBy(*inventory.columns).agg(
        needed_units.alias("needed_units"),
        greatest(needed_units - col("on_hand") - col("on_order"), lit(0)).alias(
            "order_units"
        ),
        when(col("on_hand") < 0, 1)
        .otherwise(F.min("runs_out_day"))
        .alias("runs_out_day"),
    )


def _select_fastest_offers(offers: DataFrame) -> DataFrame:
    """Select each item's offer with the shortest positive lead time. Break ties by lowest supplier id, nulls last."""
    supplier_id = col("supplierId")
    offer = struct(
        col("leadTimeDays").alias("lead_time_days"),
        supplier_id.isNull(),
        supplier_id.alias("supplier_id"),
    )
    valid_offers = offers.filter(col("ItemId").isNotNull() & (col("leadTimeDays") > 0))
    fastest_offers = valid_offers.groupBy(col("ItemId").alias("item_id")).agg(
        F.min(offer).alias("offer")
    )
    return fastest_offers.select("item_id", "offer.supplier_id", "offer.lead_time_days")


def _stock_totals(stock: DataFrame) -> DataFrame:
    """Deduplicate the stock export and sum each item's on-hand and on-order units across warehouses."""
    by_item = stock.distinct().groupBy(col("ItemId").alias("item_id"))
    return by_item.agg(
        F.sum("onHand").alias("on_hand"), F.sum("onOrder").alias("on_order")
    )


def _daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum `units` by item, `year` and `day` of the year. Uses each order's earliest date."""
    order_dates = orders.groupBy(col("id").alias("order_id")).agg(
        F.min("order_date").alias("date")
    )
    lines_with_date = lookup(
        lines.filter(col("item_id").isNotNull()), order_dates, "order_id", "inner"
    )
    by_day = lines_with_date.groupBy(
        "item_id", year("date").alias("year"), dayofyear("date").alias("day")
    )
    return by_day.agg(total("quantity").alias("units"))
