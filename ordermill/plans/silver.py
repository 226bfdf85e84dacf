"""Silver job: build five conformed tables from bronze and quarantine the rows that fail validation."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ordermill.concurrency import run_concurrently
from ordermill.functions.numbers import total
from ordermill.operators.frames import union_all
from ordermill.plans.bronze import Bronze
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import (
    ADDRESSES,
    CUSTOMERS,
    DATASETS,
    FACT_DATASETS,
    ITEMS,
    ORDER_DETAILS,
    ORDERS,
    Dataset,
)
from ordermill.sources.files import fingerprint_path
from ordermill.sources.scratch import materialized
from ordermill.sources.table import Layer
from ordermill.sources.zip_directory import read_zip_csv
from ordermill.transforms.addresses import enrich_addresses, route_addresses, zip_lookup
from ordermill.transforms.customers import conform_customers
from ordermill.transforms.items import (
    conform_items,
    conform_lines,
    consolidate_by_order,
    with_line_ids,
)
from ordermill.transforms.orders import conform_orders, enrich_orders, route_orders

VALIDATED_DATASETS = (ADDRESSES, ORDERS)


class Silver:
    """The silver and quarantine tables, with one method per dataset to rebuild them from raw rows."""

    def __init__(self, spark: SparkSession, silver_root: str, quarantine_root: str):
        self.spark = spark
        self.tables = Layer(spark, silver_root)
        self.quarantines = Layer(spark, quarantine_root)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's silver table."""
        return self.tables[dataset.name].read()

    def read_quarantine(self, dataset: Dataset) -> DataFrame:
        """Read the quarantine table for addresses or orders."""
        return self.quarantines[dataset.name].read()

    def store_customers(self, raw_df: DataFrame) -> None:
        """Conform customers, apply the affiliate rule and write the result."""
        self._store(CUSTOMERS, conform_customers(raw_df))

    def store_items(self, raw_df: DataFrame) -> None:
        """Conform the item catalog, convert prices to exact values and write the result."""
        self._store(ITEMS, conform_items(raw_df))

    def store_order_details(self, raw_df: DataFrame) -> None:
        """Consolidate lines by order and item, assign line ids and write the result."""
        self._store(
            ORDER_DETAILS, with_line_ids(consolidate_by_order(conform_lines(raw_df)))
        )

    def store_addresses(self, raw_df: DataFrame, zip_csv: str) -> None:
        """Clean addresses, look up their ZIP codes in `zip_csv`, and route them to silver or quarantine."""
        zip_lookup_df = zip_lookup(read_zip_csv(self.spark, zip_csv))
        self._store_routed(
            ADDRESSES, enrich_addresses(raw_df, zip_lookup_df), route_addresses
        )

    def store_orders(
        self,
        raw_df: DataFrame,
        addresses_df: DataFrame,
        customers_df: DataFrame,
        policy: BusinessPolicy = DEFAULT_POLICY,
    ) -> None:
        """Conform orders, enrich them with silver addresses and customers, and route them to silver or quarantine."""
        with ExitStack() as stack:
            enriched_df = enrich_orders(
                conform_orders(raw_df),
                addresses_df,
                customers_df,
                policy,
                lambda df: stack.enter_context(materialized(df)),
            )
            self._store_routed(ORDERS, enriched_df, route_orders)

    def routing_counts(self, bronze: Bronze) -> DataFrame:
        """Return `rows_in` (bronze), `rows_silver` and `rows_quarantined` per dataset, counted from storage."""
        metric_sources = [
            *[(dataset, "rows_in", bronze.read(dataset)) for dataset in DATASETS],
            *[(dataset, "rows_silver", self.read(dataset)) for dataset in DATASETS],
            *[
                (dataset, "rows_quarantined", self.read_quarantine(dataset))
                for dataset in VALIDATED_DATASETS
            ],
        ]
        counts_df = union_all(
            df.select(lit(dataset.name).alias("dataset"), count("*").alias(metric))
            for dataset, metric, df in metric_sources
        )
        return counts_df.groupBy("dataset").agg(
            *[total(metric).alias(metric) for metric in counts_df.columns[1:]]
        )

    def _store(self, dataset: Dataset, df: DataFrame) -> None:
        self.tables[dataset.name].overwrite(df, dense=dataset in FACT_DATASETS)

    def _store_routed(
        self,
        dataset: Dataset,
        enriched_df: DataFrame,
        route: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    ) -> None:
        """Write the silver and quarantine tables, materializing the input so it is scanned, cleaned and joined once."""
        dense = dataset in FACT_DATASETS
        with materialized(enriched_df, dense) as df:
            tables = self.tables[dataset.name], self.quarantines[dataset.name]
            writes = [
                partial(table.overwrite, routed_df, dense=dense)
                for table, routed_df in zip(tables, route(df))
            ]
            run_concurrently(self.spark, writes)


def build_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    quarantine_root: str,
    zip_csv: str,
    policy: BusinessPolicy = DEFAULT_POLICY,
    only_outdated: bool = False,
) -> Silver:
    """Rebuild the five silver tables and both quarantine tables from bronze.

    Orders depend on the addresses and customers built in the same run. Everything else runs concurrently. With
    `only_outdated`, skip tables whose inputs have not changed since their last build.
    """
    bronze = Bronze(spark, bronze_root)
    silver = Silver(spark, silver_root, quarantine_root)

    def build_table(
        dataset: Dataset,
        write_fn: Callable[[DataFrame], None],
        *dependency_versions: str,
    ) -> None:
        table = silver.tables[dataset.name]
        input_versions = [bronze.version(dataset), *dependency_versions]
        if not only_outdated or table.note() != input_versions:
            write_fn(bronze.read(dataset))
            table.annotate(input_versions)

    def store_orders(raw_df: DataFrame) -> None:
        silver.store_orders(
            raw_df, silver.read(ADDRESSES), silver.read(CUSTOMERS), policy
        )

    def build_orders_with_dependencies() -> None:
        run_concurrently(
            spark,
            [
                lambda: build_table(
                    ADDRESSES,
                    partial(silver.store_addresses, zip_csv=zip_csv),
                    fingerprint_path(spark, zip_csv),
                ),
                lambda: build_table(CUSTOMERS, silver.store_customers),
            ],
        )
        build_table(
            ORDERS,
            store_orders,
            repr(policy),
            *[silver.tables[d.name].version() for d in (ADDRESSES, CUSTOMERS)],
        )

    run_concurrently(
        spark,
        [
            build_orders_with_dependencies,
            lambda: build_table(ITEMS, silver.store_items),
            lambda: build_table(ORDER_DETAILS, silver.store_order_details),
        ],
    )
    return silver
