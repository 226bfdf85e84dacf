"""Streaming order aggregations: daily counts, shipping status and revenue. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from ordermill.functions.business import order_status
from ordermill.functions.numbers import MONEY
from ordermill.operators.changes import get_latest_records
from ordermill.operators.frames import union_all
from ordermill.operators.loads import LOAD_NO
from ordermill.sources.extract import ORDER_DETAILS, ORDERS
from ordermill.sources.scratch import materialize
from ordermill.sources.table import BATCH, AppendTable, Table
from ordermill.streaming.dedup import IS_NEW, deduplicate_with_totals
from ordermill.streaming.job import AggregateJob
from ordermill.transforms.items import conform_lines
from ordermill.transforms.kpis import build_price_lookup, with_line_totals
from ordermill.transforms.orders import ORDER_RULES, conform_orders, valid_orders

# Number of salt buckets that each item's order lines are spread across in the price join.
_PRICE_SALT_BUCKETS = 32


class DailyOrders(AggregateJob):
    """Counts total and valid orders by creation date. Duplicate rows count once, however late they arrive."""

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, root)
        self._inbox = inbox

    @property
    def table(self) -> Table:
        return self.tables["daily_orders"]

    def stream(self) -> DataFrame:
        orders_df = conform_orders(self.arrivals(self._inbox, ORDERS.schema)).dropna(
            subset="order_date"
        )
        return deduplicate_with_totals(orders_df, orders_df.columns)

    def store_groups(self, updates_df: DataFrame, batch_id: int) -> None:
        counts = {
            "order_count": lit(1),
            "valid_count": (~ORDER_RULES.is_broken()).cast("int"),
        }
        df = updates_df.filter(IS_NEW).withColumns(counts).select("order_date", *counts)
        if self.table.exists():
            df = df.unionByName(self.table.read())
        self.table.overwrite(
            df.groupBy("order_date").agg(*[F.sum(name).alias(name) for name in counts]),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self.table.read()


class PerOrderJob(AggregateJob):
    """An aggregation with one row per order. Changed rows are appended because the result is too large to rewrite."""

    key: str

    @property
    def table(self) -> AppendTable:
        return self.tables.appended("changes")

    def store_groups(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.append(updates_df, batch_id)

    def current(self) -> DataFrame:
        return get_latest_records(self.table.read(with_batch=True), [self.key], BATCH)


class OrderStatus(PerOrderJob):
    """Tracks each order's shipping status from its latest version, ordered by load number and then by timestamps."""

    key = "id"

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, root)
        self._inbox = inbox

    def stream(self) -> DataFrame:
        versions_df = conform_orders(
            self.arrivals(self._inbox, ORDERS.load_schema), LOAD_NO
        ).dropna(subset="id")
        latest_df = versions_df.groupBy("id").agg(
            F.max(
                struct(LOAD_NO, "delivery_time", "dispatch_time", "created_on")
            ).alias("newest"),
            count("*").alias("versions_seen"),
        )
        timestamp_cols = [
            col(name) for name in ("created_on", "dispatch_time", "delivery_time")
        ]
        return latest_df.select("id", "newest.*", "versions_seen").select(
            "id",
            order_status(*timestamp_cols).alias("order_status"),
            LOAD_NO,
            *timestamp_cols,
            "versions_seen",
        )


class OrderTotals(PerOrderJob):
    """Combines the order and order line streams, and writes totals once an order and at least one line have arrived.

    A stream-stream join would keep every row from both sides in state indefinitely. Aggregating their union instead
    keeps one small state row per order, where lines that arrive early accumulate as a count and a sum.
    """

    key = "order_id"

    def __init__(
        self,
        spark: SparkSession,
        order_inbox: str,
        line_inbox: str,
        root: str,
        items_df: DataFrame,
    ):
        super().__init__(spark, root)
        self._order_inbox = order_inbox
        self._line_inbox = line_inbox
        salts = sequence(lit(0), lit(_PRICE_SALT_BUCKETS - 1))
        self._prices = materialize(
            build_price_lookup(items_df).withColumn("salt", explode(salts))
        )

    def priced(self, lines_df: DataFrame) -> DataFrame:
        """Add revenue to order lines. The join is salted to handle skew, since AQE is disabled in stateful streams."""
        salted_df = lines_df.withColumn(
            "salt",
            pmod(F.hash("order_id", spark_partition_id()), lit(_PRICE_SALT_BUCKETS)),
        )
        return with_line_totals(
            salted_df.join(self._prices, ["item_id", "salt"], "left")
        )

    def stream(self) -> DataFrame:
        orders_df = valid_orders(self.arrivals(self._order_inbox, ORDERS.schema))
        lines_df = self.priced(
            conform_lines(self.arrivals(self._line_inbox, ORDER_DETAILS.schema))
        )
        events_df = union_all(
            [
                orders_df.select(col("id").alias("order_id"), "created_on"),
                lines_df.select("order_id", "line_revenue", lit(True).alias("is_line")),
            ]
        )
        totals_df = (
            events_df.dropna(subset="order_id")
            .groupBy("order_id")
            .agg(
                F.min("created_on").alias("created_on"),
                count("is_line").alias("line_count"),
                F.sum("line_revenue").cast(MONEY).alias("order_revenue"),
            )
        )
        return totals_df.filter(col("created_on").isNotNull() & (col("line_count") > 0))
