"""Lazy views for querying the silver and gold tables without materializing those layers first."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import (
    ADDRESSES,
    CUSTOMERS,
    ITEMS,
    ORDER_DETAILS,
    ORDERS,
    Dataset,
    Extract,
)
from ordermill.transforms import kpis
from ordermill.transforms.addresses import ADDRESS_RULES, clean_addresses
from ordermill.transforms.customers import conform_customers
from ordermill.transforms.items import conform_items, conform_lines, consolidate_lines
from ordermill.transforms.orders import enrich_orders, valid_orders


class SalesViews:
    """Cleaned views over raw or bronze rows. A dataset is read only when a view that depends on it is accessed."""

    def __init__(
        self,
        read_dataset: Callable[[Dataset], DataFrame],
        policy: BusinessPolicy = DEFAULT_POLICY,
    ):
        self.raw = read_dataset
        self._policy = policy

    @classmethod
    def of_extract(
        cls,
        spark: SparkSession,
        extract_dir: str,
        policy: BusinessPolicy = DEFAULT_POLICY,
    ) -> SalesViews:
        """Create views over the initial extract in `extract_dir`."""
        return cls(Extract(spark, extract_dir).first, policy)

    @cached_property
    def addresses(self) -> DataFrame:
        """The silver addresses, without their postal code."""
        return ADDRESS_RULES.accepted(clean_addresses(self.raw(ADDRESSES))).drop(
            "addressline"
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The silver customers."""
        return conform_customers(self.raw(CUSTOMERS))

    @cached_property
    def items(self) -> DataFrame:
        """The silver items."""
        return conform_items(self.raw(ITEMS))

    @cached_property
    def lines(self) -> DataFrame:
        """The unconsolidated order lines. Sums match those over `order_details` and need one less shuffle."""
        return conform_lines(self.raw(ORDER_DETAILS))

    @cached_property
    def order_details(self) -> DataFrame:
        """The silver order details, without their surrogate id."""
        return consolidate_lines(self.lines)

    @cached_property
    def valid_orders(self) -> DataFrame:
        """One conformed row per valid raw order, without type and coupon."""
        return valid_orders(self.raw(ORDERS))

    @cached_property
    def orders(self) -> DataFrame:
        """The silver orders, with fan-out from duplicate address or customer ids tracked in `copies`."""
        return enrich_orders(
            self.valid_orders, self.addresses, self.customers, self._policy
        )

    @cached_property
    def order_revenue(self) -> DataFrame:
        """The revenue of each order."""
        return kpis.order_revenue(self.lines, self.items)

    @cached_property
    def priced_orders(self) -> DataFrame:
        """`orders` with their revenue."""
        return kpis.with_revenue(self.orders, self.order_revenue)

    @cached_property
    def priced_valid_orders(self) -> DataFrame:
        """`valid_orders` with their revenue."""
        return kpis.with_revenue(self.valid_orders, self.order_revenue)

    @cached_property
    def customer_kpis(self) -> DataFrame:
        """The gold customer table."""
        return kpis.customer_kpis(self.priced_orders, self._policy)

    @cached_property
    def monthly_kpis(self) -> DataFrame:
        """The gold monthly table."""
        return kpis.monthly_kpis(self.priced_orders)

    @cached_property
    def product_kpis(self) -> DataFrame:
        """The gold product table."""
        return kpis.product_kpis(self.order_details, self.items)

    @cached_property
    def product_sales(self) -> DataFrame:
        """`product_kpis` without the distinct order count, the only metric that requires consolidated lines."""
        return kpis.product_kpis(self.lines, self.items).drop(
            "unique_orders_containing_item"
        )

    @cached_property
    def shipments(self) -> DataFrame:
        """The silver orders inner joined to silver addresses, with duplicate matches tracked in `copies`."""
        return kpis.shipments_of_valid_orders(
            self.valid_orders, self.addresses, self.customers
        )

    @cached_property
    def regional_kpis(self) -> DataFrame:
        """The gold regional table."""
        return kpis.regional_kpis(self.shipments)
