"""Ingestion job: maintain an up-to-date, untransformed copy of each raw dataset as a bronze table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import empty_frame, union_with_label, union_all
from ordermill.operators.loads import FIRST_LOAD, LOAD_NO
from ordermill.operators.profiling import profile_keys
from ordermill.operators.upsert import Upsert
from ordermill.sources import catalog
from ordermill.sources.extract import DATASETS, FACT_DATASETS, Dataset, Extract
from ordermill.sources.files import join_path
from ordermill.sources.table import AppendTable, Table

logger = logging.getLogger(__name__)

CREATED = "created"
MERGED = "merged"
REFUSED = "refused"
REPLACED = "replaced"
_REPORT_SCHEMA = f"{LOAD_NO} int, table_name string, outcome string, rows_updated bigint, rows_inserted bigint, rows_after bigint"


class LoadReport(NamedTuple):
    """Outcome and row counts of a load. `rows_inserted` is None if the load created or overwrote the table."""

    load_no: int
    outcome: str
    rows_updated: int = 0
    rows_inserted: int | None = None


class IngestResult(NamedTuple):
    """A dataset's load report and the contents of its table after that load."""

    dataset: Dataset
    report: LoadReport
    rows_after: DataFrame


class IncrementalTable:
    """A table populated from full exports and numbered incremental loads, each applied at most once.

    The table's commit marker tracks processed loads, so an interrupted run never leaves a load partially applied.

    Attributes:
        rows: The underlying table. Each merge rewrites it, so reads are a plain scan.
        conflicts: Ambiguous keys from rejected loads, to be fixed at the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        dense: bool = False,
    ):
        self.keys = list(keys)
        self._dense = dense
        self.rows = Table(spark, location)
        self.conflicts = AppendTable(spark, join_path(location, "conflicts"))

    def export_stamp(self) -> str | None:
        """Return the fingerprint of the last full export that was applied or rejected."""
        return self._taken().get("export")

    def load_sizes(self) -> dict[int, int | None]:
        """Map each applied or rejected load number to its row count, or to None if it was not counted."""
        return dict(self._taken().get("loads", []))

    def has_load(self, load_no: int) -> bool:
        """Return whether this load or a later one has been applied or rejected."""
        return max(self.load_sizes(), default=-1) >= load_no

    def upsert(self, load_df: DataFrame, load_no: int) -> LoadReport | None:
        """Merge a load into the table, creating it if needed. An ambiguous load is rejected and changes no rows.

        Returns:
            The load report, or None if the load was already processed.
        """
        if self.has_load(load_no):
            logger.warning(
                "skipped load %d, because %s has it or a later one",
                load_no,
                self.rows.location,
            )
            return None
        return self._merge(load_df, load_no, self.export_stamp())

    def upsert_export(
        self, export_df: DataFrame, fingerprint: str
    ) -> LoadReport | None:
        """Upsert a full export. Exports are unnumbered, so one is skipped if its fingerprint matches the last one."""
        return (
            None
            if fingerprint == self.export_stamp()
            else self._merge(export_df, FIRST_LOAD, fingerprint)
        )

    def replace(
        self, export_df: DataFrame, fingerprint: str, load_no: int
    ) -> LoadReport | None:
        """Overwrite the table with an export. Return the load report, or None if already applied as of this load."""
        if fingerprint == self.export_stamp() and self.has_load(load_no):
            return None
        outcome = REPLACED if self.rows.exists() else CREATED
        self.rows.overwrite(
            export_df,
            note=self._taken_after(fingerprint, load_no, None),
            dense=self._dense,
        )
        return self._logged(LoadReport(load_no, outcome))

    def _merge(
        self, load_df: DataFrame, load_no: int, fingerprint: str | None
    ) -> LoadReport:
        if not self.rows.exists():
            return self.replace(load_df, fingerprint, load_no)
        with Upsert(
            self.rows.read(), load_df, self.keys, is_full_export=load_no == FIRST_LOAD
        ) as upsert:
            counts = upsert.counts()
            load_state = self._taken_after(fingerprint, load_no, counts.rows_sent)
            if counts.ambiguous_keys:
                rejection_count = load_state.get("refusals", 0)
                self.conflicts.append(
                    upsert.conflicts().select(lit(load_no).alias(LOAD_NO), "*"),
                    batch=rejection_count,
                )
                self.rows.annotate(load_state | {"refusals": rejection_count + 1})
                return self._logged(LoadReport(load_no, REFUSED, rows_inserted=0))
            self.rows.overwrite(
                upsert.merged_rows(), note=load_state, dense=self._dense
            )
        return self._logged(
            LoadReport(load_no, MERGED, counts.rows_updated, counts.rows_inserted)
        )

    def _taken(self) -> dict:
        return self.rows.note() or {}

    def _taken_after(
        self, fingerprint: str | None, load_no: int, source_count: int | None
    ) -> dict:
        return self._taken() | {
            "export": fingerprint,
            "loads": list((self.load_sizes() | {load_no: source_count}).items()),
        }

    def _logged(self, report: LoadReport) -> LoadReport:
        if report.outcome == REFUSED:
            logger.warning(
                "refused load %d; its ambiguous keys are in %s",
                report.load_no,
                self.conflicts.location,
            )
        else:
            logger.info(
                "%s %s with load %d", report.outcome, self.rows.location, report.load_no
            )
        return report


class Bronze:
    """The bronze tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.audit_log = AppendTable(spark, join_path(root, "logs"))

    def table(self, dataset: Dataset) -> IncrementalTable:
        """Return a dataset's table, including its conflict log."""
        return IncrementalTable(
            self.spark,
            join_path(self.root, dataset.name),
            dataset.key,
            dense=dataset in FACT_DATASETS,
        )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's current rows."""
        return self.table(dataset).rows.read()

    def version(self, dataset: Dataset) -> str:
        """Return a version identifier that changes whenever the dataset's rows may have changed."""
        table = self.table(dataset)
        return table.export_stamp() if dataset.comes_whole else table.rows.version()

    def report(self, results: Sequence[IngestResult]) -> DataFrame:
        """Summarize `ingest` results as one row per dataset and load, with `rows_after` counted from storage."""
        report_dfs = [
            snapshot_df.select(
                lit(load_report.load_no).alias(LOAD_NO),
                lit(dataset.name).alias("table_name"),
                lit(load_report.outcome).alias("outcome"),
                lit(load_report.rows_updated).alias("rows_updated"),
                (
                    count("*")
                    if load_report.rows_inserted is None
                    else lit(load_report.rows_inserted)
                ).alias("rows_inserted"),
                count("*").alias("rows_after"),
            )
            for dataset, load_report, snapshot_df in results
        ]
        return union_all([empty_frame(self.spark, _REPORT_SCHEMA), *report_dfs])

    def census(self) -> DataFrame:
        """Return the row, distinct key and null key counts of each table."""
        return union_with_label(
            {
                dataset.name: profile_keys(self.read(dataset), dataset.key)
                for dataset in DATASETS
            },
            "table_name",
        )


def ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_root: str,
    load_numbers: Sequence[int] = (FIRST_LOAD,),
    datasets: Sequence[Dataset] = DATASETS,
) -> list[IngestResult]:
    """Apply loads to the bronze tables, creating any that are missing. Datasets are loaded concurrently.

    Customers, addresses, items and orders are upserted on their id, and a rejection affects only that table and load.
    Order lines have no id and always arrive as a full snapshot, so they are overwritten.

    Load 0 is the current full export. It is reprocessed whenever a new export replaces the raw files. Incremental loads
    are processed once. A load with no rows for a table is not marked as processed there, so late-arriving rows are
    still ingested.

    Args:
        spark: Active Spark session.
        source_dir: Directory containing the source exports.
        bronze_root: Root directory of the bronze tables.
        load_numbers: Loads to apply.
        datasets: Datasets to load.

    Returns:
        One result for each dataset and load that had not already been processed.
    """
    extract = Extract(spark, source_dir)
    bronze = Bronze(spark, bronze_root)
    incremental_loads = sorted(set(load_numbers) - {FIRST_LOAD})

    def apply_loads(
        dataset: Dataset, table: IncrementalTable
    ) -> Iterator[LoadReport | None]:
        if dataset.comes_whole or FIRST_LOAD in load_numbers:
            # Fingerprint the files before opening them, so that a change in between is detected on the next run.
            fingerprint = extract.export_stamp(dataset)
            export_df = extract.first(dataset)
            if dataset.comes_whole:
                yield table.replace(export_df, fingerprint, max(load_numbers))
            else:
                yield table.upsert_export(export_df, fingerprint)
        if dataset.comes_whole or not incremental_loads:
            return
        source_counts = extract.load_sizes(dataset)
        processed_counts = table.load_sizes()
        for load_no in incremental_loads:
            if not table.has_load(load_no):
                empty_report = LoadReport(load_no, MERGED, rows_inserted=0)
                yield (
                    table.upsert(extract.load(dataset, load_no), load_no)
                    if load_no in source_counts
                    else empty_report
                )
            elif load_no in source_counts and processed_counts.get(load_no, 0) not in (
                None,
                source_counts[load_no],
            ):
                logger.warning(
                    "load %d of %s changed after its turn; send it as a new one",
                    load_no,
                    dataset.name,
                )

    def ingest_dataset(dataset: Dataset) -> list[IngestResult]:
        table = bronze.table(dataset)
        return [
            IngestResult(dataset, report, table.rows.read())
            for report in apply_loads(dataset, table)
            if report
        ]

    results = run_concurrently(
        spark, [partial(ingest_dataset, dataset) for dataset in datasets]
    )
    return [result for dataset_results in results for result in dataset_results]


def ingest_incrementally(
    spark: SparkSession,
    source_dir: str,
    bronze_root: str,
    after_each: Callable[[int], object] | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> list[IngestResult]:
    """Run `ingest` once per source load, calling `after_each` with the load number after each run."""
    results = []
    for load_no in Extract(spark, source_dir).all_loads(datasets):
        results += ingest(spark, source_dir, bronze_root, [load_no], datasets)
        if after_each:
            after_each(load_no)
    return results


def register_bronze(
    spark: SparkSession, bronze_root: str, namespace: str
) -> dict[str, str]:
    """Register the five bronze tables in a catalog namespace and return each dataset's fully qualified name.

    Rerun after each ingest so that the catalog tables reflect the new loads.
    """
    bronze = Bronze(spark, bronze_root)
    catalog.create_namespace(
        spark, namespace, join_path(bronze_root, "namespaces", namespace)
    )
    registrations = [
        partial(catalog.register, bronze.table(d).rows, namespace, d.name)
        for d in DATASETS
    ]
    return {
        dataset.name: name
        for dataset, name in zip(DATASETS, run_concurrently(spark, registrations))
    }
