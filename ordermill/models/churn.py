"""Churn prediction for recently active customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.models.regression import fit_logistic
from ordermill.models.snapshots import build_customer_snapshots, order_history_features


def predict_churn(
    orders: DataFrame, cutoff: date, active_days: int = 365, horizon_days: int = 180
) -> DataFrame:
    """Predict churn for each customer who ordered in the `active_days` before the cutoff.

    `churned` is true if the customer placed no valid order in the `horizon_days` starting at the cutoff.
    `churn_probability` comes from a logistic regression on order history features, trained on snapshots from earlier
    years. With less than a year of history, it falls back to a heuristic that increases with `days_silent`.
    """
    recency_days = col("days_silent")
    active_snapshots = build_customer_snapshots(
        orders.withColumn("order_revenue", lit(0)), cutoff
    ).filter(recency_days <= active_days)
    churned = coalesce(col("days_to_next_order") >= horizon_days, lit(True))
    train_df = active_snapshots.filter(col("years_back") > 0)
    probability = fit_logistic(
        train_df,
        order_history_features(),
        churned,
        fallback=recency_days / (recency_days + horizon_days),
    )
    return active_snapshots.filter(col("years_back") == 0).select(
        "customer_id",
        "days_silent",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )
