"""Customer reports: lifetime value, coupons, RFM scores, retention, churn risk and linked accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    hll_sketch_agg,
    inline,
    lag,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    year,
)

from ordermill.functions import business
from ordermill.functions.dates import month_number_to_label, month_number
from ordermill.functions.numbers import money_or_zero, sum_money, safe_divide
from ordermill.operators.components import aggregate_by_component
from ordermill.operators.copies import weighted_count, weighted_sum
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import top_k, with_quantile_scores
from ordermill.operators.series import estimate_rolling_distinct
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.scratch import materialize
from ordermill.transforms.customers import get_vip_ids

# 2^14 HyperLogLog registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
_DAILY_SKETCH_BITS = 14


def top_vip_customers(
    customer_kpis: DataFrame, customers: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top VIPs by lifetime value, ranked in `value_rank`. Ties are broken by ascending customer id."""
    non_null_kpis = customer_kpis.filter(col("total_lifetime_value").isNotNull())
    vips = non_null_kpis.join(get_vip_ids(customers), "customer_id", "left_semi")
    ranked = top_k(
        vips, [desc("total_lifetime_value"), "customer_id"], count, "value_rank"
    )
    return ranked.select("value_rank", *customer_kpis.columns)


def value_tier_summary(customer_kpis: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue, coupons and revenue share by value tier.

    Orders with a null customer id are included in the sums, so totals reconcile with the KPIs, but are excluded from
    the customer count. The unpartitioned window processes only one row per tier.
    """
    tiers = customer_kpis.groupBy("value_tier").agg(
        F.count("customer_id").alias("customer_count"),
        F.sum("total_lifetime_orders").alias("order_count"),
        sum_money("total_lifetime_value").alias("revenue"),
        F.sum("total_coupons_received").alias("coupon_total"),
    )
    return tiers.withColumn(
        "revenue_share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
    )


def tier_upgrade_dates(
    priced_orders: DataFrame, policy: BusinessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date each customer first reached each upper tier, with cumulative value and orders as of that date.

    Orders are pre-aggregated by day, which limits each customer's window partition to one row per calendar day.
    """
    daily_totals = (
        _drop_null_customers(priced_orders)
        .groupBy("customer_id", "order_date")
        .agg(
            money_or_zero(weighted_sum(priced_orders, "order_revenue")).alias(
                "revenue"
            ),
            weighted_count(priced_orders).alias("orders"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    tiers = [
        struct(lit(label).alias("value_tier"), lit(threshold).alias("bound"))
        for label, threshold in policy.upper_tiers
    ]
    return (
        daily_totals.withColumns(
            {
                "value": F.sum("revenue").over(window),
                "orders": F.sum("orders").over(window),
            }
        )
        .select("*", inline(array(*tiers)))
        .filter(col("value") >= col("bound"))
        .groupBy("customer_id", "value_tier")
        .agg(
            F.min("order_date").alias("reached_on"),
            min_by("value", "order_date").alias("running_value"),
            min_by("orders", "order_date").alias("orders_so_far"),
        )
    )


def coupon_effect(priced_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order revenue and coupon cost by year, order type and VIP status."""
    per_customer = priced_orders.groupBy(
        year("order_date").alias("order_year"), "order_type", "customer_id"
    ).agg(
        weighted_count(priced_orders).alias("orders"),
        weighted_sum(priced_orders, "order_revenue").alias("revenue"),
        weighted_sum(priced_orders, "coupon_amount").alias("coupons"),
    )
    with_vip_flag = lookup(
        per_customer,
        get_vip_ids(customers).withColumn("is_vip", lit(True)),
        "customer_id",
    )
    totals = (
        with_vip_flag.fillna({"is_vip": False})
        .groupBy("order_year", "order_type", "is_vip")
        .agg(
            F.sum("orders").alias("order_rows"),
            F.count("customer_id").alias("customer_count"),
            sum_money("revenue").alias("revenue"),
            F.sum("coupons").alias("coupon_total"),
        )
    )
    return totals.withColumn(
        "net_revenue_per_order",
        safe_divide(col("revenue") - col("coupon_total"), "order_rows"),
    )


def coupons_as_of_order(
    orders: DataFrame,
    addresses: DataFrame,
    status_history: DataFrame,
    first_load_date: date,
    days_between_loads: int,
    policy: BusinessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each valid order's coupon under both the customer's status as of the order date and the current status.

    A status is effective from its `from_load` date (inclusive) to its `to_load` date (exclusive). A customer's first
    status also applies to all earlier dates. Both lookups are unique on their join keys, so the joins do not fan out.
    A customer has at most one VIP period for each pair of loads.
    """

    def get_load_date(load_number: Column) -> Column:
        return date_add(lit(first_load_date), load_number * days_between_loads)

    def is_effective_on_order_date(period: Column) -> Column:
        has_started = (period.from_load == col("first_load")) | (
            get_load_date(period.from_load) <= col("order_date")
        )
        return has_started & (
            period.to_load.isNull()
            | (col("order_date") < get_load_date(period.to_load))
        )

    vip_periods = collect_set(
        when(business.is_vip("customer_type"), struct("from_load", "to_load"))
    )
    vip_history = status_history.groupBy("customer_id").agg(
        F.min("from_load").alias("first_load"), vip_periods.alias("vip")
    )
    destinations = addresses.groupBy(col("id").alias("address_id")).agg(
        bool_or(business.is_metropolitan("city", policy)).alias("metropolitan")
    )
    is_metropolitan = col("metropolitan")
    is_vip_now = exists("vip", lambda period: period.to_load.isNull())
    return lookup(
        lookup(orders, destinations, "address_id"), vip_history, "customer_id"
    ).select(
        "id",
        "customer_id",
        "order_date",
        business.order_type(is_metropolitan).alias("order_type"),
        business.coupon_amount(
            exists("vip", is_effective_on_order_date), is_metropolitan, policy
        ).alias("coupon_as_ordered"),
        business.coupon_amount(is_vip_now, is_metropolitan, policy).alias("coupon_now"),
    )


def rfm_measures(priced_orders: DataFrame) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` per customer. Recency is relative to the latest order date."""
    totals = materialize(
        _drop_null_customers(priced_orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            weighted_count(priced_orders).alias("frequency"),
            money_or_zero(weighted_sum(priced_orders, "order_revenue")).alias(
                "monetary"
            ),
        )
    )
    latest_epoch_day = totals.agg(unix_date(F.max("last_order_date"))).first()[0]
    recency = lit(latest_epoch_day).cast("int") - unix_date("last_order_date")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(measures: DataFrame, levels: int = 5) -> DataFrame:
    """Convert `rfm_measures` to quantile scores from 1 (worst) to `levels`, relative to all customers."""
    score_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quantile_scores(measures, score_exprs, levels)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first order."""
    customer_months = (
        _drop_null_customers(orders)
        .select("customer_id", month_number("order_date").alias("month"))
        .distinct()
    )
    cohort_counts = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_counts.select(
        month_number_to_label(col("cohort")).alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def lapsing_customers(orders: DataFrame, min_order_days: int = 4) -> DataFrame:
    """Return repeat customers inactive for more than their longest gap between orders, as of the latest order date."""
    order_dates = _drop_null_customers(orders).select("customer_id", "order_date")
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    activity = (
        order_dates.distinct()
        .withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn(
            "days_silent",
            datediff(order_dates.agg(F.max("order_date")).scalar(), "last_order_date"),
        )
    )
    return activity.filter(
        (col("order_days") >= min_order_days)
        & (col("days_silent") > col("longest_gap_days"))
    )


def linked_accounts(orders: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared shipping addresses.

    Each customer gets a `group_id` (the component's smallest customer id), `group_size` and `group_addresses`. Edges
    connect each customer to one representative per address, so the edge count grows linearly rather than quadratically.
    """
    customer_addresses = materialize(
        _drop_null_customers(orders).select("customer_id", "address_id").distinct()
    )
    representatives = customer_addresses.groupBy("address_id").agg(
        F.min("customer_id").alias("owner_id")
    )
    edges = materialize(
        lookup(customer_addresses, representatives, "address_id").select(
            "customer_id", "owner_id"
        )
    )
    accounts = edges.groupBy("customer_id").agg(
        count_if(col("owner_id") == col("customer_id")).alias("owned")
    )
    return aggregate_by_component(
        accounts,
        "customer_id",
        edges,
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("owned").alias("group_addresses"),
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute daily `order_rows` and a fixed-size HyperLogLog sketch of `customers`, mergeable over any date range."""
    return orders.groupBy("order_date").agg(
        weighted_count(orders).alias("order_rows"),
        hll_sketch_agg("customer_id", _DAILY_SKETCH_BITS).alias("customers"),
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Estimate rolling distinct customers as `active_<n>d` for each day in `daily_customer_sketches`."""
    return estimate_rolling_distinct(
        sketches,
        "order_date",
        "customers",
        {f"active_{days}d": days for days in window_days},
    )


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(col("customer_id").isNotNull())
