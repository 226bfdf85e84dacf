"""Cleansing, enrichment and validation queries: silver tables, quarantine tables and individual transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.bronze import ingest
from ordermill.plans.silver import Silver
from ordermill.queries.locations import export_zip_csv, new_warehouse
from ordermill.sources.extract import (
    ADDRESSES,
    CUSTOMERS,
    ITEMS,
    ORDER_DETAILS,
    ORDERS,
    Extract,
)
from ordermill.transforms import addresses, orders
from ordermill.transforms.views import SalesViews


def parse_address_lines(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Parse each address line into a house number and a normalized street name."""
    cleaned = addresses.clean_addresses(Extract(spark, extract_dir).first(ADDRESSES))
    return cleaned.select("id", "addressline", "house_number", "street")


def clean_address_places(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Standardize the city, state and country of each address."""
    cleaned = addresses.clean_addresses(Extract(spark, extract_dir).first(ADDRESSES))
    return cleaned.select("id", "city", "state", "country")


def zip_lookup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Deduplicate the ZIP directory to one ZIP per city and state."""
    return addresses.zip_lookup(Extract(spark, extract_dir).zips())


def conform_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Conform orders to the silver schema and annotate each with any chronology rule violations."""
    conformed = orders.conform_orders(Extract(spark, extract_dir).first(ORDERS))
    return orders.ORDER_RULES.judged(conformed)


def classify_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Classify all orders, including invalid ones, as Metropolitan or Regional by shipping city."""
    views = SalesViews.of_extract(spark, extract_dir)
    classified = orders.classify_orders(
        orders.conform_orders(views.raw(ORDERS)), views.addresses
    )
    return classified.select("id", "city", "order_type")


def silver_addresses(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the address job and return the valid addresses."""
    return _run_address_job(spark, extract_dir).read(ADDRESSES)


def dlq_addresses(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the address job and return the quarantined addresses with their original line and reject reasons."""
    return _run_address_job(spark, extract_dir).read_quarantine(ADDRESSES)


def silver_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the customer job and return the conformed customers."""
    silver = new_warehouse(spark).silver
    silver.store_customers(Extract(spark, extract_dir).first(CUSTOMERS))
    return silver.read(CUSTOMERS)


def silver_items(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the item job and return the catalog with exact prices."""
    silver = new_warehouse(spark).silver
    silver.store_items(Extract(spark, extract_dir).first(ITEMS))
    return silver.read(ITEMS)


def silver_order_details(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the order line job and return one row per order and item."""
    silver = new_warehouse(spark).silver
    silver.store_order_details(Extract(spark, extract_dir).first(ORDER_DETAILS))
    return silver.read(ORDER_DETAILS)


def silver_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the order job and return the valid orders with their order type and coupon."""
    return _run_order_job(spark, extract_dir).read(ORDERS)


def dlq_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the order job and return the orders quarantined for missing or invalid timestamps."""
    return _run_order_job(spark, extract_dir).read_quarantine(ORDERS)


def silver_build(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load bronze, run the full silver job, and return processed, accepted and quarantined row counts."""
    warehouse = new_warehouse(spark)
    ingest(spark, extract_dir, warehouse.bronze.root)
    return warehouse.build_silver(export_zip_csv(spark, extract_dir)).routing_counts(
        warehouse.bronze
    )


def _run_address_job(spark: SparkSession, extract_dir: str) -> Silver:
    silver = new_warehouse(spark).silver
    silver.store_addresses(
        Extract(spark, extract_dir).first(ADDRESSES), export_zip_csv(spark, extract_dir)
    )
    return silver


def _run_order_job(spark: SparkSession, extract_dir: str) -> Silver:
    silver = new_warehouse(spark).silver
    views = SalesViews.of_extract(spark, extract_dir)
    silver.store_orders(views.raw(ORDERS), views.addresses, views.customers)
    return silver
