"""Next-year revenue forecasting per customer."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, least, lit

from ordermill.concurrency import run_concurrently
from ordermill.functions.numbers import log_scale, safe_divide
from ordermill.models.regression import fit_linear, fit_logistic
from ordermill.models.snapshots import build_customer_snapshots, order_history_features

# Cap log-scale predictions at the natural log of the largest amount the money type can hold.
_MAX_LOG_REVENUE = 82.0


def forecast_customer_value(priced_orders: DataFrame, cutoff: date) -> DataFrame:
    """Return `revenue_last_year`, `revenue_next_year` and `predicted_revenue` for each customer known at the cutoff.

    Many customers buy nothing in a given year, so this uses a two-part (hurdle) model: repurchase probability, and
    spend given a repurchase. The parts are combined on the log scale, which gives a typical value suitable for ranking
    customers. It underestimates the mean, so do not sum predictions for budgeting.
    """
    snapshots = build_customer_snapshots(priced_orders, cutoff)
    train_df = snapshots.filter(col("years_back") > 0)
    log_revenue_last_year = log_scale("revenue_last_year")
    repurchased = col("revenue_next_year") > 0
    features = [
        *order_history_features(),
        log_revenue_last_year,
        log_scale(safe_divide("revenue", "order_days")),
    ]

    repurchase_probability, log_spend = run_concurrently(
        snapshots.sparkSession,
        [
            partial(fit_logistic, train_df, features, repurchased, fallback=lit(1.0)),
            partial(
                fit_linear,
                train_df.filter(repurchased),
                features,
                log_scale("revenue_next_year"),
                fallback=log_revenue_last_year,
            ),
        ],
    )
    predicted_revenue = expm1(
        least(
            greatest(repurchase_probability * log_spend, lit(0.0)),
            lit(_MAX_LOG_REVENUE),
        )
    )
    return snapshots.filter(col("years_back") == 0).select(
        "customer_id",
        "revenue_last_year",
        "revenue_next_year",
        predicted_revenue.alias("predicted_revenue"),
    )
