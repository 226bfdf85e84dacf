"""Audit job: reconcile the bronze tables against the source on demand."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.operators.frames import union_with_label
from ordermill.operators.loads import LOAD_NO, get_current_source_state
from ordermill.operators.reconcile import STATUS_MATCH, compare_counts, compare_rows
from ordermill.plans.bronze import Bronze
from ordermill.sources.extract import DATASETS, KEYED_DATASETS, Extract
from ordermill.sources.table import BATCH, AppendTable

logger = logging.getLogger(__name__)

AUDIT_NO = "audit_no"


def audit_completeness(
    spark: SparkSession,
    source_dir: str,
    bronze_root: str,
    through_load: int | None = None,
    log_location: str | None = None,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Recount source and bronze rows for all five tables, append the results to the audit log and return them.

    Each call gets its own `audit_no`, starting at 1. A mismatch logs a warning and never fails the run.

    Args:
        spark: Active Spark session.
        source_dir: Directory containing the source exports.
        bronze_root: Root directory of the bronze tables.
        through_load: Last source load to include, logged as `load_no`. Defaults to all loads.
        log_location: Path of the audit log. Defaults to a location alongside the bronze tables.
        logged_at: Timestamp to log. Defaults to the current time in UTC, which has no daylight saving shifts.
    """
    extract = Extract(spark, source_dir)
    bronze = Bronze(spark, bronze_root)
    audit_log = AppendTable(spark, log_location) if log_location else bronze.audit_log
    count_comparisons = {
        dataset.title: compare_counts(
            get_current_source_state(
                extract.deliveries(dataset, through_load), dataset.key
            ),
            bronze.read(dataset),
        )
        for dataset in DATASETS
    }
    batch = audit_log.next_batch()
    log_timestamp = logged_at or datetime.now(timezone.utc).replace(tzinfo=None)
    entries_df = union_with_label(count_comparisons, "table_name").select(
        lit(batch + 1).alias(AUDIT_NO),
        lit(through_load).cast("int").alias(LOAD_NO),
        "*",
        lit(log_timestamp.isoformat()).cast("timestamp_ntz").alias("log_timestamp"),
    )
    audit_log.append(entries_df, batch)

    logged_df = audit_log.read(with_batch=True).filter(col(BATCH) == batch).drop(BATCH)
    for entry in logged_df.filter(col("status") != STATUS_MATCH).collect():
        logger.warning(
            "audit of %s: %s by %d rows",
            entry.table_name,
            entry.status,
            abs(entry.difference),
        )
    return logged_df


def find_row_differences(
    spark: SparkSession, source_dir: str, bronze_root: str
) -> DataFrame:
    """For each keyed table, return the ids whose bronze rows differ from the source with all loads applied."""
    extract = Extract(spark, source_dir)
    bronze = Bronze(spark, bronze_root)
    differences = {
        dataset.name: compare_rows(
            get_current_source_state(extract.deliveries(dataset), dataset.key),
            bronze.read(dataset),
            dataset.key,
        )
        for dataset in KEYED_DATASETS
    }
    return union_with_label(differences, "table_name").withColumnRenamed(
        "target_rows", "bronze_rows"
    )
