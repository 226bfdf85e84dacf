"""Queries that ingest extracts into tables and audit them for completeness."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import union_with_label
from ordermill.operators.loads import FIRST_LOAD, LOAD_NO, LoadHistory
from ordermill.operators.profiling import profile_completeness
from ordermill.plans import audit
from ordermill.plans.bronze import ingest, ingest_incrementally, register_bronze
from ordermill.queries.locations import export_zip_csv, new_namespace, new_warehouse
from ordermill.sources.extract import CUSTOMERS, KEYED_DATASETS, ORDERS, Extract
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.table import AppendTable, Layer
from ordermill.sources.zip_directory import read_zip_csv


def bronze_first_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the five raw datasets unchanged to new bronze tables and return row and key counts per table."""
    bronze = new_warehouse(spark).bronze
    ingest(spark, extract_dir, bronze.root)
    return bronze.census()


def bronze_ingest(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the ingest job once per load and return per-table results for each incremental load."""
    bronze = new_warehouse(spark).bronze
    loads = ingest_incrementally(spark, extract_dir, bronze.root)
    return bronze.report([load for load in loads if load.report.load_no != FIRST_LOAD])


def upsert_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Upsert each load on `id`, rejecting loads with key conflicts, and return the bronze orders."""
    bronze = new_warehouse(spark).bronze
    ingest(
        spark,
        extract_dir,
        bronze.root,
        Extract(spark, extract_dir).all_loads([ORDERS]),
        [ORDERS],
    )
    return bronze.read(ORDERS)


def upsert_conflicts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Dry-run the upserts and return the ids that would cause a load to be rejected, so they can be fixed first."""
    extract = Extract(spark, extract_dir)
    dry_runs = [
        LoadHistory(extract.deliveries(dataset), dataset.key).conflicts
        for dataset in KEYED_DATASETS
    ]
    conflicts = run_concurrently(spark, dry_runs)
    return union_with_label(
        {dataset.name: df for dataset, df in zip(KEYED_DATASETS, conflicts)},
        "table_name",
    )


def register_bronze_tables(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Register the bronze tables in the catalog, then query them by name and profile column completeness.

    Registration runs twice to simulate consecutive daily runs. It is idempotent, so the second run is a no-op.
    """
    bronze = new_warehouse(spark).bronze
    namespace = new_namespace()
    ingest(spark, extract_dir, bronze.root)
    register_bronze(spark, bronze.root, namespace)
    full_names = register_bronze(spark, bronze.root, namespace)
    profiles = {
        table: profile_completeness(spark.sql(f"SELECT * FROM {full_name}"))
        for table, full_name in full_names.items()
    }
    return union_with_label(profiles, "table_name")


def audit_completeness(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Reconcile source and bronze row counts after each load and return the audit log."""
    bronze = new_warehouse(spark).bronze
    audit_load = partial(audit.audit_completeness, spark, extract_dir, bronze.root)
    ingest_incrementally(spark, extract_dir, bronze.root, after_each=audit_load)
    return bronze.audit_log.read().drop(audit.AUDIT_NO)


def audit_row_differences(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Ingest all loads and return the ids whose bronze rows differ from the source."""
    bronze = new_warehouse(spark).bronze
    ingest(
        spark,
        extract_dir,
        bronze.root,
        Extract(spark, extract_dir).all_loads(),
        KEYED_DATASETS,
    )
    return audit.find_row_differences(spark, extract_dir, bronze.root)


def overwrite_evolving_schema(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Overwrite two customer tables with schema evolution: `widened` gains columns, `narrowed` keeps its old ones."""
    extract = Extract(spark, extract_dir)
    tables = Layer(spark, new_scratch_path(spark, "evolving"))
    narrow_df = extract.first(CUSTOMERS)
    wide_df = extract.updates(CUSTOMERS)
    table_versions = {"widened": (narrow_df, wide_df), "narrowed": (wide_df, narrow_df)}

    def write_versions(name: str) -> None:
        for df in table_versions[name]:
            tables[name].overwrite(df)

    run_concurrently(spark, [partial(write_versions, name) for name in table_versions])
    return union_with_label(
        {name: tables[name].read() for name in table_versions}, "table_name"
    )


def append_evolving_schema(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Append each customer load to a history table, evolving the schema as columns are added, and return all rows."""
    extract = Extract(spark, extract_dir)
    history = AppendTable(spark, new_scratch_path(spark, "customer-history"))
    history.append(extract.first(CUSTOMERS), FIRST_LOAD)
    # Append at least once so that an empty update file still adds its new columns to the schema.
    for load_no in extract.later_loads([CUSTOMERS]) or [FIRST_LOAD + 1]:
        history.append(
            extract.updates(CUSTOMERS).filter(col(LOAD_NO) == load_no), load_no
        )
    return history.read()


def filter_affiliates(
    spark: SparkSession, extract_dir: str, condition: str = "type = 'affiliate'"
) -> DataFrame:
    """Filter raw customers by a SQL predicate, which defaults to an exact match on type `affiliate`."""
    return Extract(spark, extract_dir).first(CUSTOMERS).filter(condition)


def scan_zip_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the ZIP directory from CSV as the address job does, with all columns as strings."""
    return read_zip_csv(spark, export_zip_csv(spark, extract_dir))
