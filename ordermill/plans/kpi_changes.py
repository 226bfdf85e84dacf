"""Update the customer KPI table by merging only the customers changed by a load, and record them in a change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.concurrency import run_concurrently
from ordermill.operators.changes import apply_changes, diff
from ordermill.operators.loads import LOAD_NO
from ordermill.plans.bronze import Bronze
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import ADDRESSES, ITEMS, ORDER_DETAILS, Dataset
from ordermill.sources.table import BATCH, AppendTable, Layer, Table
from ordermill.transforms.kpis import customer_kpis, with_revenue
from ordermill.transforms.orders import enrich_orders
from ordermill.transforms.views import SalesViews

_KEY_COLUMNS = ["customer_id"]


def update_customer_kpis(
    spark: SparkSession,
    bronze_root: str,
    kpi_location: str,
    log_location: str,
    load_no: int,
    policy: BusinessPolicy = DEFAULT_POLICY,
) -> None:
    """Update the customer KPI table after bronze has ingested `load_no`. The first run writes the full table.

    A customer's KPIs can change without a new order: a price change restates all history, and order lines are fully
    overwritten. The KPIs are therefore recomputed and diffed against the existing table. Changes are written to the
    log first and merged from there, so a run that fails between the two steps can be completed by rerunning it.
    """
    kpi_table = Table(spark, kpi_location)
    change_log = AppendTable(spark, log_location)
    if kpi_table.has_batch(load_no):
        return
    current_df = _compute_current_kpis(
        Bronze(spark, bronze_root), Layer(spark, kpi_location), policy
    )
    is_first_run = not kpi_table.exists()
    before_df, after_df = (
        (current_df.limit(0),) * 2 if is_first_run else (kpi_table.read(), current_df)
    )
    change_log.append(
        diff(before_df, after_df, _KEY_COLUMNS).select(
            lit(load_no).alias(LOAD_NO), "*"
        ),
        load_no,
    )
    changes_df = change_log.read(with_batch=True).filter(col(BATCH) == load_no)
    kpi_table.overwrite(
        (
            current_df
            if is_first_run
            else apply_changes(before_df, changes_df, _KEY_COLUMNS)
        ),
        load_no,
    )


def _compute_current_kpis(
    bronze: Bronze, cache_layer: Layer, policy: BusinessPolicy
) -> DataFrame:
    """Compute customer KPIs from bronze, caching two expensive intermediate tables until their inputs change."""
    views = SalesViews(bronze.read, policy)

    def get_or_materialize(
        name: str, df: DataFrame, *input_datasets: Dataset, dense: bool = False
    ) -> DataFrame:
        input_versions = [bronze.version(dataset) for dataset in input_datasets]
        if cache_layer[name].note() != input_versions:
            cache_layer[name].overwrite(df, note=input_versions, dense=dense)
        return cache_layer[name].read()

    addresses_df, revenue_df = run_concurrently(
        bronze.spark,
        [
            partial(
                get_or_materialize,
                "address_cities",
                views.addresses.select("id", "city"),
                ADDRESSES,
            ),
            partial(
                get_or_materialize,
                "order_revenue",
                views.order_revenue,
                ORDER_DETAILS,
                ITEMS,
                dense=True,
            ),
        ],
    )
    orders_df = enrich_orders(views.valid_orders, addresses_df, views.customers, policy)
    # Force a sort-merge join: revenue has one row per order and must not be broadcast, however small its files are.
    return customer_kpis(with_revenue(orders_df, revenue_df.hint("merge")), policy)
