"""Sales reports for executives and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries.locations import write_and_read_back
from ordermill.reports import sales
from ordermill.transforms.views import SalesViews


def monthly_growth(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth in orders and revenue, with missing months filled in."""
    return sales.monthly_growth(SalesViews.of_extract(spark, extract_dir).monthly_kpis)


def order_line_facts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write and return the denormalized fact table of priced order lines, partitioned by month."""
    views = SalesViews.of_extract(spark, extract_dir)
    facts = sales.order_line_facts(
        views.orders, views.order_details, views.items, views.addresses
    )
    return write_and_read_back(facts, "order_line_facts", partition_by=["order_month"])


def dashboard_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate revenue, units, orders and customers by month, state and order type, with subtotals."""
    views = SalesViews.of_extract(spark, extract_dir)
    return sales.dashboard_totals(
        views.orders, views.lines, views.items, views.addresses
    )


def top_items_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top five items by revenue in each state."""
    views = SalesViews.of_extract(spark, extract_dir)
    return sales.top_items_by_state(
        views.orders, views.lines, views.items, views.addresses
    )
