"""Logistics reports: delivery times, order backlog and market penetration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    posexplode,
    to_date,
    when,
)

from ordermill.functions import text
from ordermill.functions.dates import hours_between, month_number_to_label, month_number
from ordermill.functions.numbers import safe_divide, total
from ordermill.operators.copies import COPIES, count_copies
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import estimate_percentiles, with_percentiles
from ordermill.operators.series import fill_gaps
from ordermill.transforms.addresses import clean_zips
from ordermill.transforms.kpis import shipments


def shipping_bottlenecks(
    orders: DataFrame,
    addresses: DataFrame,
    min_shipments: int = 5,
    slowdown_factor: float = 1.5,
) -> DataFrame:
    """Compute exact median and 90th-percentile delivery days by state and dispatch month.

    A month is a bottleneck if it has at least `min_shipments` and its median exceeds `slowdown_factor` times the
    state's overall median. Shipments are pre-aggregated into a histogram of whole days to avoid shuffling all of a
    state's rows into one partition.
    """
    shipped_orders = shipments(orders, addresses.filter(text.has_text("state")))
    histogram = count_copies(
        shipped_orders.withColumn("month", month_number("dispatch_time")),
        "state",
        "month",
        "delivery_days",
    )
    with_state_median = with_percentiles(
        histogram, ["state"], "delivery_days", {"usual_days": 50}
    )
    monthly_stats = with_percentiles(
        with_state_median,
        ["state", "month"],
        "delivery_days",
        {"median_days": 50, "p90_days": 90},
    )
    percentile_cols = ("median_days", "p90_days", "usual_days")
    is_bottleneck = (col("shipments") >= min_shipments) & (
        col("median_days") > col("usual_days") * slowdown_factor
    )
    return (
        monthly_stats.groupBy("state", "month", *percentile_cols)
        .agg(F.sum(COPIES).alias("shipments"))
        .select(
            "state",
            month_number_to_label(col("month")).alias("dispatch_month"),
            "shipments",
            *percentile_cols,
            is_bottleneck.alias("is_bottleneck"),
        )
    )


def delivery_percentiles(
    orders: DataFrame, addresses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact `shipments` count and approximate percentiles of dispatch-to-delivery hours per state."""
    shipped_orders = shipments(orders, addresses).withColumn(
        "hours", hours_between("dispatch_time", "delivery_time")
    )
    percentile_cols = {f"p{percentile}_hours": percentile for percentile in percentiles}
    return estimate_percentiles(
        shipped_orders, ["state"], "hours", percentile_cols
    ).withColumnRenamed(COPIES, "shipments")


def market_penetration(
    orders: DataFrame, addresses: DataFrame, zips: DataFrame
) -> DataFrame:
    """Rank the states in the ZIP directory by purchasing customers per 100,000 residents, in ascending order."""
    valid_population = when(
        col("zip").isNotNull() & col("population").rlike(r"^[0-9]{1,9}\z"),
        col("population"),
    )
    state_populations = (
        clean_zips(zips)
        .filter(text.has_text("state_key"))
        .groupBy("state_key", "zip")
        .agg(F.max(valid_population.cast("bigint")).alias("residents"))
        .groupBy("state_key")
        .agg(total("residents").alias("population"))
    )
    address_states = addresses.select(
        col("id").alias("address_id"), text.place_join_key("state").alias("state_key")
    ).distinct()
    demand = (
        lookup(orders, address_states, "address_id", "inner")
        .groupBy("state_key")
        .agg(
            count_distinct("id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
    penetration = (
        state_populations.join(demand, "state_key", "left")
        .fillna(0, ["order_count", "customer_count"])
        .withColumn(
            "customers_per_100k",
            safe_divide(col("customer_count") * 100_000, "population"),
        )
    )
    # The unpartitioned window processes only one row per state.
    rank = F.rank().over(Window.orderBy(asc_nulls_last("customers_per_100k")))
    return penetration.withColumn("lowest_rank", when(col("population") > 0, rank))


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Count valid orders created, dispatched, delivered, awaiting dispatch and in transit for each day.

    Each order is exploded into three events regardless of its duration. Backlogs are running sums over one row per day.
    """
    timestamp_cols = {
        "created": "created_on",
        "dispatched": "dispatch_time",
        "delivered": "delivery_time",
    }
    events = orders.select(
        posexplode(array(*map(to_date, timestamp_cols.values()))).alias(
            "step", "backlog_date"
        )
    )
    daily_counts = events.groupBy("backlog_date").agg(
        *[
            count_if(col("step") == position).alias(name)
            for position, name in enumerate(timestamp_cols)
        ]
    )
    window = Window.orderBy("backlog_date")
    return fill_gaps(daily_counts, "backlog_date").withColumns(
        {
            "awaiting_dispatch": F.sum(col("created") - col("dispatched")).over(window),
            "in_transit": F.sum(col("dispatched") - col("delivered")).over(window),
        }
    )
