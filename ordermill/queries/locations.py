"""Unique scratch paths and catalog namespaces that isolate built-in query runs from each other."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.warehouse import Warehouse
from ordermill.sources.extract import Extract
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.table import Table
from ordermill.sources.zip_directory import write_zip_csv


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Empty layers in the shared folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def write_and_read_back(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new table in the shared scratch directory and read it back."""
    table = Table(df.sparkSession, new_scratch_path(df.sparkSession, name))
    table.overwrite(df, partition_by=partition_by)
    return table.read()


def new_namespace() -> str:
    """Generate a unique catalog namespace name."""
    return f"ordermill_{uuid.uuid4().hex}"


def export_zip_csv(spark: SparkSession, extract_dir: str) -> str:
    """Export an extract's ZIP directory as CSV for the address job and return its path."""
    path = new_scratch_path(spark, "zips")
    write_zip_csv(Extract(spark, extract_dir).zips(), path)
    return path
