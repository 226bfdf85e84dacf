"""Validate streaming rows with the batch validation rules and append each to the silver or quarantine table."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import union_with_label
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import ADDRESSES, ORDERS, Dataset
from ordermill.sources.scratch import materialized
from ordermill.streaming.job import StreamJob
from ordermill.streaming.lookups import enrich_batch
from ordermill.transforms.addresses import enrich_addresses, route_addresses
from ordermill.transforms.orders import conform_orders, route_orders


class RoutingJob(StreamJob):
    """Base streaming job that appends each input row to either `silver` or `quarantine`."""

    def __init__(self, spark: SparkSession, inbox: str, root: str, dataset: Dataset):
        super().__init__(spark, root)
        self.silver = self.tables.appended("silver")
        self.quarantine = self.tables.appended("dlq")
        self._inbox = inbox
        self._dataset = dataset

    @abstractmethod
    def enrich(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw rows and join them to their lookup tables."""

    @abstractmethod
    def route(self, enriched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split enriched rows into silver rows and quarantine rows."""

    def stream(self) -> DataFrame:
        return self.arrivals(self._inbox, self._dataset.schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(self.enrich(batch)) as enriched_df:
            routes = zip((self.silver, self.quarantine), self.route(enriched_df))
            run_concurrently(
                self.spark,
                [partial(table.append, df, batch_id) for table, df in routes],
            )

    def current(self) -> DataFrame:
        """Return the union of both tables, with a `route` column identifying each row's table."""
        return union_with_label(
            {"silver": self.silver.read(), "dlq": self.quarantine.read()}, "route"
        )


class AddressRouting(RoutingJob):
    """Cleans incoming addresses, adds ZIP codes from a `zip_lookup` table, and routes them."""

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, zip_lookup_df: DataFrame
    ):
        super().__init__(spark, inbox, root, ADDRESSES)
        self._places = zip_lookup_df

    def enrich(self, raw_df: DataFrame) -> DataFrame:
        return enrich_addresses(raw_df, self._places)

    def route(self, enriched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return route_addresses(enriched_df)


class OrderRouting(RoutingJob):
    """Adds order type and coupon to incoming orders using silver addresses and customers, and routes them."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        addresses: DataFrame,
        customers: DataFrame,
        policy: BusinessPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, inbox, root, ORDERS)
        self._addresses = addresses
        self._customers = customers
        self._policy = policy

    def enrich(self, raw_df: DataFrame) -> DataFrame:
        return enrich_batch(
            conform_orders(raw_df), self._addresses, self._customers, self._policy
        )

    def route(self, enriched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return route_orders(enriched_df)
