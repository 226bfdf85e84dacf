"""Delivery time prediction from features available at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    struct,
    to_date,
)

from ordermill.functions import text
from ordermill.functions.dates import hours_between
from ordermill.functions.numbers import zero_if_null
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialize

# Grouping columns for each effect, in fitting order. Each effect is fitted to the residuals of the previous ones.
_EFFECTS = (("month", "weekday"), ("state",), ("state", "town"), ("state", "month"))
# Pseudo-count that shrinks each group's effect towards zero, so towns with little data fall back to the state estimate.
_PRIOR_SHIPMENTS = 10


def predict_delivery_hours(
    orders: DataFrame, addresses: DataFrame, cutoff: date
) -> DataFrame:
    """Return `actual_hours` and `predicted_hours` for each valid order dispatched on or after the cutoff.

    The model multiplies a baseline duration by effects for month and weekday, state, town, and month within state. It
    trains on orders delivered before the cutoff, pre-aggregated by these features in a single pass.
    Fitting on the log scale predicts the typical duration and is robust to outliers such as lost parcels.
    """
    shipments = _with_dispatch_features(orders, addresses)
    train_stats = materialize(
        shipments.filter(to_date("delivery_time") < cutoff)
        .groupBy("state", "town", "month", "weekday")
        .agg(
            count("*").alias("shipments"),
            F.sum(log1p("actual_hours")).alias("log_hours"),
        )
    )
    mean_log_hours = train_stats.agg(
        F.round(zero_if_null(F.sum("log_hours") / F.sum("shipments")), 9)
    ).first()[0]

    train_df = train_stats.withColumn("estimate", lit(mean_log_hours))
    predictions = shipments.filter(to_date("dispatch_time") >= cutoff).withColumn(
        "estimate", lit(mean_log_hours)
    )
    for group_cols in _EFFECTS:
        residual_sum = F.sum(col("log_hours") - col("shipments") * col("estimate"))
        effect = F.round(residual_sum / (F.sum("shipments") + _PRIOR_SHIPMENTS), 9)
        effects = materialize(train_df.groupBy(*group_cols).agg(effect.alias("effect")))
        train_df, predictions = (
            lookup(df, effects, group_cols)
            .withColumn("estimate", col("estimate") + zero_if_null("effect"))
            .drop("effect")
            for df in (train_df, predictions)
        )
    predicted_hours = expm1(greatest("estimate", lit(0.0)))
    return predictions.select(
        "id", "dispatch_time", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def _with_dispatch_features(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per order with its dispatch features. Duplicate address ids resolve to the lowest (state, town)."""
    location = struct(
        text.place_join_key("state").alias("state"),
        text.place_join_key("city").alias("town"),
    )
    address_locations = addresses.groupBy(col("id").alias("address_id")).agg(
        F.min(location).alias("place")
    )
    return lookup(orders, address_locations, "address_id").select(
        "id",
        "dispatch_time",
        "delivery_time",
        hours_between("dispatch_time", "delivery_time").alias("actual_hours"),
        "place.*",
        month("dispatch_time").alias("month"),
        dayofweek("dispatch_time").alias("weekday"),
    )
