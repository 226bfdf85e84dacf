"""Register stored tables in the Spark catalog so that analysts can query them with SQL."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ordermill.operators.frames import quoted
from ordermill.sources.files import HadoopFileSystem
from ordermill.sources.table import Table


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist. Dropping it deletes `location`, so do not store tables there."""
    location_literal = _quote_sql_string(HadoopFileSystem(spark).qualified(location))
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {location_literal}"
    )


def register(table: Table, namespace: str, name: str) -> str:
    """Register a stored table in the catalog and return its quoted, qualified name.

    The entry is an external table over the table's Parquet directory. An existing entry is updated if it points to an
    earlier version of the same table, and left unchanged if it points to other data.
    """
    spark = table.spark
    full_name = f"{quoted(namespace)}.{quoted(name)}"
    if not spark.catalog.tableExists(full_name):
        data_path = HadoopFileSystem(spark).qualified(table.folder())
        spark.catalog.createTable(
            full_name, path=data_path, source="parquet", schema=table.read().schema
        )
    elif _is_registered_to_table(full_name, table):
        _update_table_location(full_name, table)
    return full_name


def _is_registered_to_table(full_name: str, table: Table) -> bool:
    details = table.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}")
    locations = (
        details.filter(col("col_name") == "Location").select("data_type").tail(1)
    )
    table_prefix = HadoopFileSystem(table.spark).qualified(table.location) + "/"
    return any(
        unquote(location).startswith(unquote(table_prefix)) for (location,) in locations
    )


def _update_table_location(full_name: str, table: Table) -> None:
    spark = table.spark
    spark.sql(
        f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_string(HadoopFileSystem(spark).qualified(table.folder()))}"
    )
    existing_cols = set(spark.table(full_name).columns)
    new_col_defs = [
        f"{quoted(f.name)} {f.dataType.simpleString()}"
        for f in table.read().schema
        if f.name not in existing_cols
    ]
    if new_col_defs:
        spark.sql(f"ALTER TABLE {full_name} ADD COLUMNS ({', '.join(new_col_defs)})")
    spark.catalog.refreshTable(full_name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
