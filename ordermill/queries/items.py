"""Item reports for inventory planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.loads import LoadHistory
from ordermill.reports import items, purchasing
from ordermill.sources.extract import ITEMS, ORDERS, Extract
from ordermill.transforms.items import conform_items
from ordermill.transforms.orders import conform_orders
from ordermill.transforms.views import SalesViews


def best_selling_items(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top 20 items by revenue and the top 20 by units sold."""
    return items.best_selling_items(
        SalesViews.of_extract(spark, extract_dir).product_sales
    )


def item_abc_classes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Classify items as A, B or C by cumulative revenue share."""
    return items.abc_classes(SalesViews.of_extract(spark, extract_dir).product_sales)


def slow_moving_items(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return catalog items that have never sold or have not sold for half a year."""
    views = SalesViews.of_extract(spark, extract_dir)
    return items.slow_moving_items(views.items, views.order_details, views.valid_orders)


def item_monthly_demand(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return gap-filled monthly units per item, with a rolling three-month sum and prior-year units."""
    views = SalesViews.of_extract(spark, extract_dir)
    return items.monthly_demand(items.monthly_units(views.lines, views.valid_orders))


def reorder_points(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each item's reorder point: the 90th percentile of 14-day demand over the last year."""
    views = SalesViews.of_extract(spark, extract_dir)
    return items.reorder_points(views.lines, views.valid_orders)


def purchase_plan(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Recommend what to order now and from which supplier, based on stock levels, lead times and seasonal demand."""
    extract = Extract(spark, extract_dir)
    views = SalesViews(extract.first)
    return purchasing.purchase_plan(
        extract.supplier_offers(),
        extract.stock_levels(),
        views.lines,
        views.valid_orders,
    )


def price_change_impact(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Measure how price updates in incremental loads restate past revenue, since orders use current prices."""
    extract = Extract(spark, extract_dir)
    views = SalesViews(extract.first)
    updated_items = conform_items(
        LoadHistory(extract.deliveries(ITEMS), ITEMS.key).final_rows()
    )
    return items.price_change_impact(views.items, updated_items, views.lines)


def approx_product_reach(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return approximate distinct order and customer counts per item."""
    views = SalesViews.of_extract(spark, extract_dir)
    return items.product_reach(views.lines, conform_orders(views.raw(ORDERS)))


def items_bought_together(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return pairs of items that are ordered together, with their lift."""
    return items.bought_together(
        SalesViews.of_extract(spark, extract_dir).order_details
    )


def frequent_item_sets(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return frequent itemsets of any size as bundle candidates."""
    return items.frequent_item_sets(
        SalesViews.of_extract(spark, extract_dir).order_details
    )
