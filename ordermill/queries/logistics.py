"""Shipping and market reports for logistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import logistics
from ordermill.sources.extract import Extract
from ordermill.transforms.views import SalesViews


def shipping_bottlenecks(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return delivery days per state and month, flagging months well above the state's baseline."""
    views = SalesViews.of_extract(spark, extract_dir)
    return logistics.shipping_bottlenecks(views.orders, views.addresses)


def approx_delivery_percentiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate median and tail delivery hours per state, which the mean in the regional KPIs does not capture."""
    views = SalesViews.of_extract(spark, extract_dir)
    return logistics.delivery_percentiles(views.orders, views.addresses)


def state_market_penetration(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rank states by purchasing customers per capita, in ascending order."""
    extract = Extract(spark, extract_dir)
    views = SalesViews(extract.first)
    return logistics.market_penetration(
        views.valid_orders, views.addresses, extract.zips()
    )


def daily_order_backlog(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return daily counts of orders awaiting dispatch and orders in transit."""
    return logistics.daily_backlog(
        SalesViews.of_extract(spark, extract_dir).valid_orders
    )
