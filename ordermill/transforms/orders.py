"""Order transforms: conform the columns, validate timestamp ordering, and assign order type and coupon."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, stack

from ordermill.functions import business
from ordermill.operators.conform import move_columns_first
from ordermill.operators.copies import COPIES, explode_copies, weighted_lookup
from ordermill.operators.validation import ValidationRules
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy

ORDER_RULES = ValidationRules(
    {
        "no_creation_time": "created_on IS NULL",
        "no_dispatch_time": "dispatch_time IS NULL",
        "no_delivery_time": "delivery_time IS NULL",
        "dispatch_before_creation": "dispatch_time < created_on",
        "delivery_before_dispatch": "delivery_time < dispatch_time",
    }
)

_SILVER_COLUMNS = (
    "id",
    "customer_id",
    "address_id",
    "order_type",
    "order_date",
    "dispatch_time",
    "delivery_time",
    "coupon_amount",
    "created_on",
)


def conform_orders(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rename and cast raw order columns, dropping all others except `passthrough_cols`. Failed casts become null.

    The source's `deliveryDate` is actually the dispatch time. Timestamps stay timezone-naive, as in the source.
    """
    created_on = col("createdOn").try_cast("timestamp_ntz")
    return raw_df.select(
        col("id").try_cast("bigint").alias("id"),
        col("customerId").try_cast("bigint").alias("customer_id"),
        col("addressId").try_cast("bigint").alias("address_id"),
        created_on.cast("date").alias("order_date"),
        col("deliveryDate").try_cast("timestamp_ntz").alias("dispatch_time"),
        col("deliveredOn").try_cast("timestamp_ntz").alias("delivery_time"),
        created_on.alias("created_on"),
        *passthrough_cols,
    )


def valid_orders(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return conformed orders where `created_on <= dispatch_time <= delivery_time`. Performs no joins."""
    return ORDER_RULES.accepted(conform_orders(raw_df, *passthrough_cols))


def classify_orders(
    orders: DataFrame, addresses: DataFrame, policy: BusinessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the destination `city` to each conformed order and derive `order_type` from it."""
    orders_with_city = explode_copies(
        weighted_lookup(
            orders,
            addresses.select(col("id").alias("address_id"), "city"),
            "address_id",
        )
    )
    return orders_with_city.withColumn(
        "order_type", business.order_type(business.is_metropolitan("city", policy))
    )


def enrich_orders(
    orders: DataFrame,
    addresses: DataFrame,
    customers: DataFrame,
    policy: BusinessPolicy = DEFAULT_POLICY,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add order type and coupon to conformed orders using silver addresses and customers.

    An order with an unmatched address or customer is kept, without a coupon. Duplicate address or customer ids
    multiply the order's `copies` weight. The metropolitan and VIP flags are computed before the joins, so each join
    key matches at most one row per flag value, regardless of duplicates.

    If `store` is provided, both lookups are filtered to the ids that affect the result and materialized with it. The
    planner then has accurate size statistics and can broadcast them instead of shuffling all orders.
    """
    address_flags = addresses.select(
        col("id").alias("address_id"),
        business.is_metropolitan("city", policy).alias("metropolitan"),
    )
    customer_flags = customers.select(
        col("id").alias("customer_id"), business.is_vip("customer_type").alias("vip")
    )
    if store:
        address_flags = store(_filter_flagged_or_duplicate_keys(address_flags))
        customer_flags = store(_filter_flagged_or_duplicate_keys(customer_flags))
    joined_df = weighted_lookup(
        weighted_lookup(orders, address_flags, "address_id"),
        customer_flags,
        "customer_id",
    )
    is_metropolitan = col("metropolitan")
    derived_cols = {
        "order_type": business.order_type(is_metropolitan),
        "coupon_amount": business.coupon_amount(col("vip"), is_metropolitan, policy),
    }
    return move_columns_first(
        joined_df.withColumns(derived_cols).drop("metropolitan", "vip"), _SILVER_COLUMNS
    )


def route_orders(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched orders into silver and quarantine rows. Both outputs scan the input, so materialize it first."""
    return explode_copies(ORDER_RULES.accepted(enriched)), explode_copies(
        ORDER_RULES.rejected(enriched)
    )


def _filter_flagged_or_duplicate_keys(flags_df: DataFrame) -> DataFrame:
    """Count `copies` per key and flag, dropping keys with a single unflagged row, which behave like unmatched keys."""
    key_col, flag_col = flags_df.columns
    flagged_count = col("raised")
    row_count = col("rows")
    counts_df = flags_df.groupBy(key_col).agg(
        count_if(flag_col).alias("raised"), count("*").alias("rows")
    )
    copies_by_flag = stack(
        lit(2), lit(True), flagged_count, lit(False), row_count - flagged_count
    ).alias(flag_col, COPIES)
    return (
        counts_df.filter((flagged_count > 0) | (row_count > 1))
        .select(key_col, copies_by_flag)
        .filter(col(COPIES) > 0)
    )
