"""Gold job: precompute the four KPI tables from silver, so that dashboards only need to read them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import union_with_label
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import ADDRESSES, ITEMS, ORDER_DETAILS, ORDERS
from ordermill.sources.scratch import materialized
from ordermill.sources.table import Layer
from ordermill.transforms import kpis

CUSTOMER_KPIS = "customer_kpis"
REGIONAL_KPIS = "regional_kpis"
PRODUCT_KPIS = "product_kpis"
MONTHLY_KPIS = "monthly_kpis"

_INPUT_DATASETS = {
    CUSTOMER_KPIS: (ORDERS, ORDER_DETAILS, ITEMS),
    REGIONAL_KPIS: (ORDERS, ADDRESSES),
    PRODUCT_KPIS: (ORDER_DETAILS, ITEMS),
    MONTHLY_KPIS: (ORDERS, ORDER_DETAILS, ITEMS),
}

# Common schema for the views that span all four tables, and each table's column mapping to it.
_COMMON_COLUMNS = (
    "group_key",
    "label",
    "order_count",
    "revenue",
    "coupons",
    "units",
    "avg_delivery_days",
)
_SOURCE_COLUMNS = {
    CUSTOMER_KPIS: {
        "group_key": "customer_id",
        "label": "value_tier",
        "order_count": "total_lifetime_orders",
        "revenue": "total_lifetime_value",
        "coupons": "total_coupons_received",
    },
    REGIONAL_KPIS: {
        "group_key": "state",
        "order_count": "total_orders_shipped",
        "avg_delivery_days": "avg_delivery_time_days",
    },
    PRODUCT_KPIS: {
        "group_key": "id",
        "label": "item_name",
        "order_count": "unique_orders_containing_item",
        "revenue": "total_item_revenue",
        "units": "total_units_sold",
    },
    MONTHLY_KPIS: {
        "group_key": "order_month",
        "order_count": "total_monthly_orders",
        "revenue": "total_monthly_revenue",
        "coupons": "total_monthly_coupons_issued",
    },
}


class Gold(Layer):
    """The KPI tables under a root directory."""

    def all_kpis(self) -> DataFrame:
        """Union the four tables in a common schema, with null for metrics that a table does not have."""
        return union_with_label(self._in_common_shape(), "kpi_table").select(
            "kpi_table", *_COMMON_COLUMNS
        )

    def control_totals(self) -> DataFrame:
        """Return each table's row count and order, revenue and coupon totals. Customer and monthly totals must match."""
        aggregations = [
            count("*").alias("row_count"),
            F.sum("order_count").alias("order_total"),
        ]
        optional_metrics = {"revenue": "revenue_total", "coupons": "coupon_total"}
        totals_by_table = {
            name: df.agg(
                *aggregations,
                *[
                    F.sum(column).alias(alias)
                    for column, alias in optional_metrics.items()
                    if column in df.columns
                ],
            )
            for name, df in self._in_common_shape().items()
        }
        return union_with_label(totals_by_table, "kpi_table")

    def _in_common_shape(self) -> dict[str, DataFrame]:
        conformed_dfs = {}
        for name, column_mapping in _SOURCE_COLUMNS.items():
            renamed_df = (
                self[name]
                .read()
                .select(
                    *[
                        col(source).alias(target)
                        for target, source in column_mapping.items()
                    ]
                )
            )
            conformed_dfs[name] = renamed_df.withColumn(
                "group_key", col("group_key").cast("string")
            )
        return conformed_dfs


def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    policy: BusinessPolicy = DEFAULT_POLICY,
    only_outdated: bool = False,
) -> Gold:
    """Rebuild the customer, monthly, product and regional KPIs from the silver tables.

    With `only_outdated`, skip tables whose inputs have not changed since their last build.
    """
    silver = Layer(spark, silver_root)
    gold = Gold(spark, gold_root)
    input_versions = {
        name: [repr(policy), *(silver[d.name].version() for d in datasets)]
        for name, datasets in _INPUT_DATASETS.items()
    }
    tables_to_build = {
        name
        for name in input_versions
        if not only_outdated or gold[name].note() != input_versions[name]
    }
    addresses_df, items_df, order_details_df, orders_df = (
        silver[dataset.name].read()
        for dataset in (ADDRESSES, ITEMS, ORDER_DETAILS, ORDERS)
    )

    def write_if_needed(name: str, df: DataFrame) -> None:
        if name in tables_to_build:
            gold[name].overwrite(df, note=input_versions[name])

    def build_customer_and_monthly_kpis() -> None:
        if not tables_to_build & {CUSTOMER_KPIS, MONTHLY_KPIS}:
            return
        # Adding revenue to orders shuffles the two largest tables, so materialize it once for both KPI tables.
        orders_with_revenue_df = kpis.with_revenue(
            orders_df, kpis.order_revenue(order_details_df, items_df)
        )
        projected_df = orders_with_revenue_df.select(
            "id", "customer_id", "order_date", "coupon_amount", "order_revenue"
        )
        with materialized(projected_df, dense=True) as df:
            tables = {
                CUSTOMER_KPIS: kpis.customer_kpis(df, policy),
                MONTHLY_KPIS: kpis.monthly_kpis(df),
            }
            run_concurrently(
                spark, [partial(write_if_needed, *table) for table in tables.items()]
            )

    run_concurrently(
        spark,
        [
            build_customer_and_monthly_kpis,
            lambda: write_if_needed(
                PRODUCT_KPIS, kpis.product_kpis(order_details_df, items_df)
            ),
            lambda: write_if_needed(
                REGIONAL_KPIS,
                kpis.regional_kpis(kpis.shipments(orders_df, addresses_df)),
            ),
        ],
    )
    return gold
