"""Incrementally update gold tables from orders and order lines. They match the batch results after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ordermill.functions.dates import month_label
from ordermill.operators.copies import COPIES, weighted_count, weighted_sum
from ordermill.operators.frames import union_all
from ordermill.sources.extract import ORDER_DETAILS, ORDERS
from ordermill.sources.scratch import materialized
from ordermill.sources.table import Table
from ordermill.streaming.bronze import BronzeUpsert
from ordermill.streaming.dedup import IS_NEW, deduplicate_with_totals
from ordermill.streaming.job import AggregateJob, StreamJob
from ordermill.streaming.lookups import OrderLookups
from ordermill.transforms import kpis
from ordermill.transforms.items import conform_lines


class CustomerKpis(StreamJob):
    """Appends each micro-batch's per-customer KPI deltas to `increments`, without reading earlier batches.

    The joins run inside `foreachBatch` rather than upstream of a streaming aggregation, because Spark disables
    adaptive query execution (AQE), including skew join handling, in stateful streams.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, lookups: OrderLookups
    ):
        super().__init__(spark, root)
        self.increments = self.tables.appended("customer_kpi_increments")
        self._inbox = inbox
        self._lookups = lookups

    def stream(self) -> DataFrame:
        return self.arrivals(self._inbox, ORDERS.schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.increments.append(
            kpis.customer_kpis(self._lookups.priced_orders(batch)).drop("value_tier"),
            batch_id,
        )

    def current(self) -> DataFrame:
        deltas_df = self.increments.read()
        totals_df = deltas_df.groupBy("customer_id").agg(
            *[F.sum(name).alias(name) for name in deltas_df.columns[1:]]
        )
        return kpis.with_value_tier(totals_df, self._lookups.policy)


class ProductKpis(AggregateJob):
    """Tracks units and exact distinct order counts per item, and writes priced totals to `kpis` after each micro-batch.

    The state holds one row per (item, order) pair, plus one row per item with a null order ID for its total units.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str, items_df: DataFrame):
        super().__init__(spark, root)
        self.kpis = self.tables["product_kpis"]
        self._inbox = inbox
        self._items = items_df

    @property
    def table(self) -> Table:
        return self.tables["item_sales"]

    def stream(self) -> DataFrame:
        lines_df = conform_lines(
            self.arrivals(self._inbox, ORDER_DETAILS.schema)
        ).dropna(subset="item_id")
        units_and_pairs_df = union_all(
            [lines_df.drop("order_id"), lines_df.drop("quantity").dropna()]
        )
        return deduplicate_with_totals(
            units_and_pairs_df,
            ["item_id", "order_id"],
            F.sum("quantity").alias("units"),
        )

    def store_groups(self, updates_df: DataFrame, batch_id: int) -> None:
        has_order_id = col("order_id").isNotNull()
        new_order_flag = (has_order_id & col(IS_NEW)).cast("bigint")
        sales_df = updates_df.select(
            "item_id", col("units").alias("units_now"), new_order_flag.alias("orders")
        )
        existing_df = (
            self.table.read()
            if self.table.exists()
            else updates_df.select("item_id", "units").limit(0)
        )
        totals_df = (
            union_all([sales_df, existing_df])
            .groupBy("item_id")
            .agg(
                coalesce(F.max("units_now"), F.max("units")).alias("units"),
                F.sum("orders").alias("orders"),
            )
        )
        self.table.overwrite(totals_df, batch_id)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        self.kpis.overwrite(
            kpis.price_item_sales(self.table.read(), self._items), batch_id
        )

    def current(self) -> DataFrame:
        return self.kpis.read()


class MonthlyKpis(BronzeUpsert):
    """Upserts order loads and incrementally updates `kpis` by adding new versions and retracting superseded ones.

    Only the orders affected by a load are joined and priced. A separate ledger table also tracks total and priced row
    counts per month, which determine when to drop a month and when to reset its revenue to null.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, lookups: OrderLookups
    ):
        super().__init__(spark, inbox, root, ORDERS)
        self.kpis = self.tables["monthly_kpis"]
        self._ledger = self.tables["monthly_ledger"]
        self._lookups = lookups

    def current(self) -> DataFrame:
        return self.kpis.read()

    def write(self, old_df: DataFrame, new_df: DataFrame, load_no: int) -> None:
        """Update the KPIs before committing the orders, so that a restart can still read the old versions."""
        signed_df = union_all(
            [new_df.withColumn(COPIES, lit(1)), old_df.withColumn(COPIES, lit(-1))]
        )
        # Materialize so that the optimizer knows this DataFrame is small and uses it to filter the lookup tables.
        with materialized(signed_df) as signed_orders_df:
            self._post(self._entries(signed_orders_df), load_no)
        self.kpis.overwrite(self._published(), load_no)
        super().write(old_df, new_df, load_no)

    def _post(self, entries_df: DataFrame, load_no: int) -> None:
        if self._ledger.exists():
            entries_df = entries_df.unionByName(self._ledger.read())
        totals_df = entries_df.groupBy("order_month").agg(
            *[F.sum(name).alias(name) for name in entries_df.columns[1:]]
        )
        self._ledger.overwrite(totals_df.filter(col("rows") > 0), load_no)

    def _entries(self, signed_orders_df: DataFrame) -> DataFrame:
        priced_df = self._lookups.priced_orders(signed_orders_df, COPIES)
        return priced_df.groupBy(month_label("order_date").alias("order_month")).agg(
            weighted_count(priced_df).alias("rows"),
            weighted_count(priced_df, "id").alias("orders"),
            weighted_count(priced_df, "order_revenue").alias("priced_rows"),
            weighted_sum(priced_df, "order_revenue").alias("revenue"),
            weighted_sum(priced_df, "coupon_amount").alias("coupons"),
        )

    def _published(self) -> DataFrame:
        return self._ledger.read().select(
            "order_month",
            col("orders").alias("total_monthly_orders"),
            when(col("priced_rows") > 0, col("revenue")).alias("total_monthly_revenue"),
            col("coupons").alias("total_monthly_coupons_issued"),
        )
