"""Customer transforms: conform the columns and apply the affiliate rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.functions import business
from ordermill.operators.conform import conform


def conform_customers(raw_df: DataFrame) -> DataFrame:
    """Map each raw row to the silver schema. `customer_type` is the status, but affiliates are always `regular`."""
    columns = {
        "id": col("id").try_cast("bigint"),
        "customer_kind": col("type"),
        "customer_type": business.customer_type(col("type"), col("status")),
        "created_on": col("CreatedOn"),
    }
    return conform(raw_df, columns, replaces=["type", "status", "CreatedOn"])


def get_vip_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct `customer_id` values marked as VIP in at least one silver row."""
    return (
        customers.filter(business.is_vip("customer_type"))
        .select(col("id").alias("customer_id"))
        .distinct()
    )
