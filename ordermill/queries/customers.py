"""Customer reports for marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.concurrency import run_concurrently
from ordermill.operators.loads import LoadHistory
from ordermill.plans.bronze import ingest_incrementally
from ordermill.plans.status_history import update_status_history
from ordermill.queries.locations import new_warehouse, write_and_read_back
from ordermill.reports import customers
from ordermill.sources.extract import (
    CUSTOMERS,
    DAYS_BETWEEN_LOADS,
    FIRST_LOAD_DATE,
    ORDERS,
    Extract,
)
from ordermill.transforms.orders import conform_orders
from ordermill.transforms.views import SalesViews


def top_vip_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top 100 VIP customers by lifetime value."""
    views = SalesViews.of_extract(spark, extract_dir)
    return customers.top_vip_customers(views.customer_kpis, views.customers)


def value_tier_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the customer count and share of sales for each value tier."""
    return customers.value_tier_summary(
        SalesViews.of_extract(spark, extract_dir).customer_kpis
    )


def tier_upgrade_dates(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the date each customer first reached each value tier."""
    return customers.tier_upgrade_dates(
        SalesViews.of_extract(spark, extract_dir).priced_orders
    )


def coupon_effect(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return order value and coupon cost by year, VIP status and order type (capital city or other)."""
    views = SalesViews.of_extract(spark, extract_dir)
    return customers.coupon_effect(views.priced_orders, views.customers)


def customer_status_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer type and status, with validity ranges in load numbers."""
    warehouse = new_warehouse(spark)
    history = warehouse.silver.tables["customer_status_history"]

    def update_history(load_no: int) -> None:
        update_status_history(history, warehouse.bronze.read(CUSTOMERS), load_no)

    ingest_incrementally(
        spark, extract_dir, warehouse.bronze.root, update_history, [CUSTOMERS]
    )
    return history.read()


def coupons_as_of_order(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Apply all loads and compute each valid order's coupon from both order-date and current customer status."""
    extract = Extract(spark, extract_dir)
    views = SalesViews(
        lambda dataset: LoadHistory(
            extract.deliveries(dataset), dataset.key
        ).final_rows()
    )
    tasks = [
        lambda: views.valid_orders,
        lambda: views.addresses,
        lambda: customer_status_history(spark, extract_dir),
    ]
    return customers.coupons_as_of_order(
        *run_concurrently(spark, tasks), FIRST_LOAD_DATE, DAYS_BETWEEN_LOADS
    )


def customer_rfm(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        customers.rfm_measures(
            SalesViews.of_extract(spark, extract_dir).priced_valid_orders
        )
    )


def cohort_retention(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by first order month."""
    return customers.cohort_retention(
        SalesViews.of_extract(spark, extract_dir).valid_orders
    )


def lapsing_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return repeat customers whose current inactivity exceeds their longest gap between orders."""
    return customers.lapsing_customers(
        SalesViews.of_extract(spark, extract_dir).valid_orders
    )


def linked_accounts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared addresses, directly or transitively."""
    return customers.linked_accounts(
        conform_orders(Extract(spark, extract_dir).first(ORDERS))
    )


def approx_active_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 365-day active customer counts for each day from stored daily sketches."""
    sketches = customers.daily_customer_sketches(
        SalesViews.of_extract(spark, extract_dir).valid_orders
    )
    return customers.active_customers(
        write_and_read_back(sketches, "daily_customer_sketches")
    )
