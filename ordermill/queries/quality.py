"""Data quality queries: column profiling, referential integrity, quarantine analysis and address review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.frames import union_with_label
from ordermill.operators.loads import LoadHistory
from ordermill.operators.profiling import profile_columns
from ordermill.operators.sampling import stratified_sample
from ordermill.operators.validation import REJECT_REASONS
from ordermill.plans.revalidation import OrderQuarantine
from ordermill.reports import addresses, quality
from ordermill.sources.extract import ADDRESSES, DATASETS, ORDERS, Extract
from ordermill.sources.scratch import new_scratch_path
from ordermill.transforms.addresses import ADDRESS_RULES, clean_addresses, zip_lookup
from ordermill.transforms.kpis import price_lines
from ordermill.transforms.orders import ORDER_RULES, conform_orders
from ordermill.transforms.views import SalesViews


def raw_column_profile(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every column of the five raw datasets."""
    extract = Extract(spark, extract_dir)
    return union_with_label(
        {
            f"raw_{dataset.name}": profile_columns(extract.first(dataset))
            for dataset in DATASETS
        },
        "table_name",
    )


def orphan_references(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find orphaned customer, address, order and item foreign keys in the raw data, and orders without lines."""
    views = SalesViews.of_extract(spark, extract_dir)
    orders = conform_orders(views.raw(ORDERS))
    return quality.orphan_references(
        orders, views.lines, views.customers, views.raw(ADDRESSES), views.items
    )


def revenue_reconciliation(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Reconcile product revenue with monthly revenue, accounting for quarantined, unknown and duplicated orders."""
    views = SalesViews.of_extract(spark, extract_dir)
    priced_lines = price_lines(views.lines, views.items)
    return quality.revenue_reconciliation(
        priced_lines, views.orders, conform_orders(views.raw(ORDERS))
    )


def dlq_reason_trends(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return monthly address and order rejections by validation rule."""
    extract = Extract(spark, extract_dir)
    trends = {
        ADDRESSES.name: quality.rejection_trends(
            clean_addresses(extract.first(ADDRESSES)), ADDRESS_RULES
        ),
        ORDERS.name: quality.rejection_trends(
            conform_orders(extract.first(ORDERS)), ORDER_RULES
        ),
    }
    return union_with_label(trends, "dataset")


def dlq_review_sample(
    spark: SparkSession, extract_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of quarantined addresses for manual review, stratified by reject reasons."""
    rejected = ADDRESS_RULES.rejected(
        clean_addresses(Extract(spark, extract_dir).first(ADDRESSES))
    )
    sample = stratified_sample(
        rejected.select(REJECT_REASONS, "id", "addressline"),
        [REJECT_REASONS],
        size,
        seed,
    )
    return sample.select(REJECT_REASONS, "sample_no", "group_rows", "id", "addressline")


def dlq_address_impact(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return affected orders, revenue and withheld coupons per quarantined address to help prioritize fixes."""
    views = SalesViews.of_extract(spark, extract_dir)
    cleaned = clean_addresses(views.raw(ADDRESSES))
    return addresses.quarantine_impact(
        cleaned, views.valid_orders, views.order_revenue, views.customers
    )


def dlq_address_repairs(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each quarantined address with a suggested normalized line, if that line would pass validation."""
    cleaned = clean_addresses(Extract(spark, extract_dir).first(ADDRESSES))
    return addresses.suggest_repairs(ADDRESS_RULES.rejected(cleaned))


def dlq_replay(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Revalidate orders after the incremental loads and return those released, still quarantined or newly quarantined."""
    extract = Extract(spark, extract_dir)
    tables = OrderQuarantine(
        spark,
        new_scratch_path(spark, "valid-orders"),
        new_scratch_path(spark, "quarantined-orders"),
    )
    tables.store(extract.first(ORDERS), batch=0)
    previously_quarantined = tables.quarantine.read()
    tables.revalidate(
        LoadHistory(extract.deliveries(ORDERS), ORDERS.key).changed_rows(), batch=1
    )
    return tables.movements(previously_quarantined)


def zip_match_coverage(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count valid addresses per state with no ZIP match, a unique match or an ambiguous match."""
    extract = Extract(spark, extract_dir)
    return addresses.zip_match_coverage(
        SalesViews(extract.first).addresses, zip_lookup(extract.zips())
    )


def zip_fuzzy_match(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Use fuzzy matching to suggest a correction for each city name with no ZIP match."""
    extract = Extract(spark, extract_dir)
    return addresses.suggest_cities(
        SalesViews(extract.first).addresses, zip_lookup(extract.zips())
    )


def duplicate_addresses(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find addresses stored under multiple ids and assign each a master id."""
    return addresses.duplicate_addresses(
        SalesViews.of_extract(spark, extract_dir).addresses
    )


def address_clusters(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Assign each address id to a cluster of ids for the same physical address, allowing for typos."""
    return addresses.address_clusters(
        SalesViews.of_extract(spark, extract_dir).addresses
    )
