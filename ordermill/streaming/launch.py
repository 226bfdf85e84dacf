"""Registry of streaming jobs by name, configured with their input directories and lookup tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.warehouse import Warehouse
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import (
    ADDRESSES,
    CUSTOMERS,
    ITEMS,
    ORDER_DETAILS,
    ORDERS,
    Dataset,
)
from ordermill.sources.files import join_path
from ordermill.sources.scratch import materialize
from ordermill.sources.zip_directory import read_zip_csv
from ordermill.streaming.bronze import BronzeUpsert
from ordermill.streaming.daily_close import DailyClose
from ordermill.streaming.job import StreamJob
from ordermill.streaming.kpis import CustomerKpis, MonthlyKpis, ProductKpis
from ordermill.streaming.lookups import OrderLookups
from ordermill.streaming.orders import DailyOrders, OrderStatus, OrderTotals
from ordermill.streaming.routing import AddressRouting, OrderRouting
from ordermill.transforms.addresses import zip_lookup
from ordermill.transforms.kpis import order_revenue


@dataclass(frozen=True)
class StreamConfig:
    """Input and output configuration for a streaming job. Lookup tables are snapshots taken at job startup.

    Attributes:
        inbox_root: Input directory, with one subdirectory per dataset, such as `orders`.
        root: Directory for the job's output tables and checkpoint.
        warehouse_root: Warehouse location, for jobs that use silver tables as lookups.
        zip_csv: Path to the ZIP code CSV, used for address routing.
    """

    spark: SparkSession
    inbox_root: str
    root: str
    warehouse_root: str | None = None
    zip_csv: str | None = None
    policy: BusinessPolicy = DEFAULT_POLICY

    def locations(self, *datasets: Dataset) -> tuple:
        """Return the leading job arguments: the session, each dataset's input directory, and the job root."""
        return (
            self.spark,
            *(join_path(self.inbox_root, dataset.name) for dataset in datasets),
            self.root,
        )

    def silver(self, dataset: Dataset) -> DataFrame:
        """Read a silver table from the warehouse."""
        if self.warehouse_root is None:
            raise ValueError(
                f"this job needs a warehouse, for the silver {dataset.name}"
            )
        return Warehouse(self.spark, self.warehouse_root).silver.read(dataset)

    def places(self) -> DataFrame:
        """Materialize the ZIP code lookup for reuse across micro-batches."""
        if self.zip_csv is None:
            raise ValueError("this job needs the ZIP directory")
        return materialize(zip_lookup(read_zip_csv(self.spark, self.zip_csv)))

    def revenue(self) -> DataFrame:
        """Materialize revenue per order for reuse across micro-batches."""
        return materialize(
            order_revenue(self.silver(ORDER_DETAILS), self.silver(ITEMS))
        )

    def order_lookups(self) -> OrderLookups:
        """Build the lookups needed to price incoming orders and calculate their coupons."""
        return OrderLookups(
            self.silver(ADDRESSES), self.silver(CUSTOMERS), self.revenue(), self.policy
        )


STREAM_JOBS: dict[str, Callable[[StreamConfig], StreamJob]] = {
    "bronze-customers": lambda config: BronzeUpsert(
        *config.locations(CUSTOMERS), CUSTOMERS
    ),
    "bronze-addresses": lambda config: BronzeUpsert(
        *config.locations(ADDRESSES), ADDRESSES
    ),
    "bronze-items": lambda config: BronzeUpsert(*config.locations(ITEMS), ITEMS),
    "bronze-orders": lambda config: BronzeUpsert(*config.locations(ORDERS), ORDERS),
    "address-routing": lambda config: AddressRouting(
        *config.locations(ADDRESSES), config.places()
    ),
    "order-routing": lambda config: OrderRouting(
        *config.locations(ORDERS),
        config.silver(ADDRESSES),
        config.silver(CUSTOMERS),
        config.policy,
    ),
    "customer-kpis": lambda config: CustomerKpis(
        *config.locations(ORDERS), config.order_lookups()
    ),
    "product-kpis": lambda config: ProductKpis(
        *config.locations(ORDER_DETAILS), config.silver(ITEMS)
    ),
    "monthly-kpis": lambda config: MonthlyKpis(
        *config.locations(ORDERS), config.order_lookups()
    ),
    "daily-orders": lambda config: DailyOrders(*config.locations(ORDERS)),
    "order-status": lambda config: OrderStatus(*config.locations(ORDERS)),
    "order-totals": lambda config: OrderTotals(
        *config.locations(ORDERS, ORDER_DETAILS), config.silver(ITEMS)
    ),
    "daily-close": lambda config: DailyClose(
        *config.locations(ORDERS), config.revenue()
    ),
}
