"""Maintain an SCD Type 2 history of customer type and status, with validity ranges expressed as load numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordermill.functions import business
from ordermill.operators.frames import union_all
from ordermill.sources.table import Table

_VERSION_COLUMNS = ["customer_id", "type", "status"]


def update_status_history(
    history_table: Table, customers_df: DataFrame, load_no: int
) -> None:
    """Close the versions that are no longer in the bronze `customers_df` after a load, and open new ones.

    A version is an (id, type, status) combination, compared exactly. It is valid from `from_load` until `to_load`,
    which is null while it is current. A version that reappears gets a new row, and an id with conflicting bronze rows
    has several open versions at once. Customers with a null id are excluded. The update is idempotent for a given load.
    """
    null_load_no = lit(None).cast("int")
    snapshot_df = customers_df.filter(col("id").isNotNull()).select(
        col("id").alias("customer_id"),
        "type",
        "status",
        lit(load_no).alias("from_load"),
        null_load_no.alias("to_load"),
    )
    history_df = (
        history_table.read().select(*snapshot_df.columns)
        if history_table.exists()
        else snapshot_df.limit(0)
    )
    was_open = col("to_load").isNull()
    versions_df = (
        union_all(
            [snapshot_df.withColumn("holds", lit(True)), history_df.filter(was_open)]
        )
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            F.min("from_load").alias("from_load"),
            when(count("holds") == 0, load_no).alias("to_load"),
        )
    )
    customer_type = business.customer_type(col("type"), col("status")).alias(
        "customer_type"
    )
    updated_df = versions_df.unionByName(history_df.filter(~was_open)).select(
        *_VERSION_COLUMNS, customer_type, "from_load", "to_load"
    )
    history_table.overwrite(updated_df, load_no)
