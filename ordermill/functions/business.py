"""Business rules implemented as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, when

from ordermill.policy import DEFAULT_POLICY, BusinessPolicy


def customer_type(kind: Column, status: Column) -> Column:
    """Return `regular` if `kind` contains `affiliate`, otherwise `status`. Affiliates are never VIPs."""
    return when(lower(kind).contains("affiliate"), "regular").otherwise(status)


def is_vip(customer_type_col: Column | str) -> Column:
    """Check whether the customer type is `vip`, ignoring case. Returns false for null."""
    return lower(customer_type_col).eqNullSafe("vip")


def is_metropolitan(
    city: Column | str, policy: BusinessPolicy = DEFAULT_POLICY
) -> Column:
    """Check whether a normalized city name is one of the policy's metropolitan cities. Returns null for null."""
    return lower(city).isin([name.lower() for name in policy.metropolitan_cities])


def order_type(metropolitan: Column) -> Column:
    """Return `Metropolitan` if the flag is true, or `Regional` if it is false or null."""
    return when(metropolitan, "Metropolitan").otherwise("Regional")


def coupon_amount(
    vip: Column, metropolitan: Column, policy: BusinessPolicy = DEFAULT_POLICY
) -> Column:
    """Return the coupon amount for Metropolitan orders placed by VIPs, and 0 for all others. Never null."""
    return when(vip & metropolitan, policy.vip_coupon).otherwise(0).cast("bigint")


def value_tier(
    lifetime_value: Column, policy: BusinessPolicy = DEFAULT_POLICY
) -> Column:
    """Return the highest tier whose threshold the lifetime value meets. Null maps to the base tier."""
    tier = lit(policy.base_tier)
    for label, threshold in sorted(
        policy.upper_tiers, key=lambda upper_tier: upper_tier[1]
    ):
        tier = when(lifetime_value >= threshold, label).otherwise(tier)
    return tier


def order_status(
    created_at: Column, dispatched_at: Column, delivered_at: Column
) -> Column:
    """Return the fulfillment status, or `inconsistent` if a step was skipped or the timestamps are out of order."""
    has_missing_step = created_at.isNull() | (
        delivered_at.isNotNull() & dispatched_at.isNull()
    )
    return (
        when(
            has_missing_step
            | (dispatched_at < created_at)
            | (delivered_at < dispatched_at),
            "inconsistent",
        )
        .when(delivered_at.isNotNull(), "delivered")
        .when(dispatched_at.isNotNull(), "in_transit")
        .otherwise("awaiting_dispatch")
    )
