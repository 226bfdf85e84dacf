"""Queries for individual gold tables and end-to-end pipeline runs from raw extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.loads import FIRST_LOAD
from ordermill.plans.bronze import ingest, ingest_incrementally
from ordermill.plans.gold import (
    CUSTOMER_KPIS,
    MONTHLY_KPIS,
    PRODUCT_KPIS,
    REGIONAL_KPIS,
)
from ordermill.plans.kpi_changes import update_customer_kpis
from ordermill.plans.warehouse import refresh_warehouse
from ordermill.queries.locations import (
    export_zip_csv,
    new_namespace,
    new_warehouse,
    write_and_read_back,
)
from ordermill.transforms.views import SalesViews


def order_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return revenue per order at current prices, which feeds the customer and monthly KPIs."""
    return SalesViews.of_extract(spark, extract_dir).order_revenue


def customer_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write and return each customer's lifetime orders, value, coupons and value tier."""
    return write_and_read_back(
        SalesViews.of_extract(spark, extract_dir).customer_kpis, CUSTOMER_KPIS
    )


def regional_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write and return each state's shipped order count and mean days from dispatch to delivery."""
    return write_and_read_back(
        SalesViews.of_extract(spark, extract_dir).regional_kpis, REGIONAL_KPIS
    )


def product_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write and return each item's units sold, revenue and order count."""
    return write_and_read_back(
        SalesViews.of_extract(spark, extract_dir).product_kpis, PRODUCT_KPIS
    )


def monthly_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write and return each month's order count, revenue and coupons issued."""
    return write_and_read_back(
        SalesViews.of_extract(spark, extract_dir).monthly_kpis, MONTHLY_KPIS
    )


def gold_build(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build bronze and silver, run the full gold job, and return the control totals of its four tables."""
    warehouse = new_warehouse(spark)
    ingest(spark, extract_dir, warehouse.bronze.root)
    warehouse.build_silver(export_zip_csv(spark, extract_dir))
    return warehouse.build_gold().control_totals()


def raw_to_gold_run(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the initial load through all layers and return all rows of the four KPI tables."""
    return _make_refresh_job(spark, extract_dir)(
        through_load=FIRST_LOAD
    ).gold.all_kpis()


def raw_to_gold_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build all layers from the initial load, refresh them with the incremental loads, and return all KPI rows.

    The refresh stops after silver. A final run resumes at gold, using only the stored tables to detect pending work.
    """
    refresh = _make_refresh_job(spark, extract_dir)
    refresh(through_load=FIRST_LOAD)
    refresh(through_layer="silver")
    return refresh().gold.all_kpis()


def customer_kpi_changes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the customer KPI table's change log: the inserts, updates and deletes from each incremental load."""
    warehouse = new_warehouse(spark)
    kpi_table = warehouse.gold[CUSTOMER_KPIS]
    change_log = warehouse.gold.appended("customer_kpi_changes")
    update_kpis = partial(
        update_customer_kpis,
        spark,
        warehouse.bronze.root,
        kpi_table.location,
        change_log.location,
    )
    ingest_incrementally(
        spark, extract_dir, warehouse.bronze.root, after_each=update_kpis
    )
    return change_log.read()


def _make_refresh_job(spark: SparkSession, extract_dir: str) -> partial:
    zip_csv_path = export_zip_csv(spark, extract_dir)
    return partial(
        refresh_warehouse,
        spark,
        extract_dir,
        zip_csv_path,
        new_warehouse(spark).root,
        new_namespace(),
    )
