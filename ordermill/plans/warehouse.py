"""End-to-end pipeline entry point: raw exports to bronze, audit, catalog, silver, quarantine and gold."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermill.concurrency import run_concurrently
from ordermill.operators.loads import FIRST_LOAD
from ordermill.plans.audit import audit_completeness
from ordermill.plans.bronze import Bronze, ingest, register_bronze
from ordermill.plans.gold import Gold, build_gold
from ordermill.plans.silver import Silver, build_silver
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.extract import Extract
from ordermill.sources.files import join_path

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """The standard layout of all layers under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.bronze = Bronze(spark, join_path(root, "bronze"))
        self.silver = Silver(spark, join_path(root, "silver"), join_path(root, "dlq"))
        self.gold = Gold(spark, join_path(root, "gold"))

    def build_silver(
        self,
        zip_csv: str,
        policy: BusinessPolicy = DEFAULT_POLICY,
        only_outdated: bool = False,
    ) -> Silver:
        """Run the silver job for this warehouse."""
        roots = self.bronze.root, self.silver.tables.root, self.silver.quarantines.root
        return build_silver(self.spark, *roots, zip_csv, policy, only_outdated)

    def build_gold(
        self, policy: BusinessPolicy = DEFAULT_POLICY, only_outdated: bool = False
    ) -> Gold:
        """Run the gold job for this warehouse."""
        return build_gold(
            self.spark, self.silver.tables.root, self.gold.root, policy, only_outdated
        )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    zip_csv: str,
    root: str,
    namespace: str | None = None,
    policy: BusinessPolicy = DEFAULT_POLICY,
    through_load: int | None = None,
    through_layer: str = "gold",
) -> Warehouse:
    """Refresh all layers under `root` from the files in `source_dir`, and log an audit.

    The same call handles the initial run, new loads, a new full export and a restart after a failure. Each table
    records its input versions and is skipped if they have not changed. Readers see a table's previous version until
    the new one is committed.

    Args:
        spark: Active Spark session.
        source_dir: Directory containing the source exports.
        zip_csv: ZIP code reference data, as a CSV file or a directory of CSV files.
        root: Root directory of the warehouse layers.
        namespace: Catalog namespace for the bronze tables, or None to skip registration.
        policy: Business rule configuration.
        through_load: Last load to ingest. Defaults to all loads.
        through_layer: Last layer to build.
    """
    layers = LAYERS[: LAYERS.index(through_layer) + 1]
    incremental_loads = (
        [] if through_load == FIRST_LOAD else Extract(spark, source_dir).later_loads()
    )
    load_numbers = [
        FIRST_LOAD,
        *(
            load_no
            for load_no in incremental_loads
            if through_load is None or load_no <= through_load
        ),
    ]
    warehouse = Warehouse(spark, root)
    bronze_root = warehouse.bronze.root

    ingest(spark, source_dir, bronze_root, load_numbers)
    if namespace:
        register_bronze(spark, bronze_root, namespace)

    def build_downstream_layers() -> None:
        if "silver" in layers:
            warehouse.build_silver(zip_csv, policy, only_outdated=True)
        if "gold" in layers:
            warehouse.build_gold(policy, only_outdated=True)

    # Audit mismatches only log warnings, so the downstream layers need not wait for the result.
    run_concurrently(
        spark,
        [
            build_downstream_layers,
            lambda: audit_completeness(
                spark, source_dir, bronze_root, load_numbers[-1]
            ),
        ],
    )
    return warehouse
