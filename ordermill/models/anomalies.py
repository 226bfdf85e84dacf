"""Anomaly detection for orders that pass validation, such as mistyped quantities, extreme values or lost parcels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from ordermill.functions.dates import hours_between
from ordermill.functions.numbers import MONEY, log_scale, zero_if_null
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialize
from ordermill.transforms.kpis import price_lines

# Baselines vary by customer and address: a normal wholesale quantity would be an outlier for a retail customer.
_SIGNALS_BY_PEER_GROUP = {
    "customer_id": (
        "line_count",
        "largest_quantity",
        "order_revenue",
        "dispatch_hours",
    ),
    "address_id": ("transit_hours",),
}
SIGNALS = tuple(
    signal for signals in _SIGNALS_BY_PEER_GROUP.values() for signal in signals
)

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Floor on the log-scale standard deviation, so noise in a low-variance signal does not produce extreme scores.
_MIN_SPREAD = 0.1


def score_orders(
    orders: DataFrame, lines: DataFrame, items: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute each valid order's `anomaly_score` and `main_signal`, and flag scores above `threshold` as `is_suspicious`.

    Each log-scaled signal is compared with the mean of the other orders for the same customer or address. The score
    is the largest z-score of these residuals. The standard deviation is estimated from percentiles so that outliers
    do not inflate it. Scoring is one-sided: only unusually high values count.
    """
    order_signals = materialize(_with_signals(orders, lines, items))
    df = order_signals.withColumns(
        {
            _excess_column_name(name): when(col(name).isNotNull(), log_scale(name))
            for name in SIGNALS
        }
    )
    global_means = (
        df.agg(
            *[
                zero_if_null(avg(_excess_column_name(name))).alias(name)
                for name in SIGNALS
            ]
        )
        .first()
        .asDict()
    )
    log_signals = df
    for peer_key, signals in _SIGNALS_BY_PEER_GROUP.items():
        df = _subtract_peer_mean(df, log_signals, peer_key, signals, global_means)
    df = materialize(df)

    scores = []
    for name, quantiles in zip(
        SIGNALS,
        df.approxQuantile(
            [_excess_column_name(name) for name in SIGNALS], [0.5, 0.9], 0.0005
        ),
    ):
        median, p90 = quantiles or (0.0, 0.0)
        z_score = (col(_excess_column_name(name)) - median) / max(
            (p90 - median) / _P90_Z_SCORE, _MIN_SPREAD
        )
        scores.append(struct(z_score.alias("score"), lit(name).alias("signal")))
    return df.withColumn("worst", greatest(*scores)).select(
        *order_signals.columns,
        F.round(greatest("worst.score", lit(0.0)), 2).alias("anomaly_score"),
        col("worst.signal").alias("main_signal"),
        (col("worst.score") > threshold).alias("is_suspicious"),
    )


def _excess_column_name(signal: str) -> str:
    return f"{signal}_excess"


def _with_signals(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    line_stats = (
        price_lines(lines, items, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.max(F.abs("quantity")).alias("largest_quantity"),
            F.sum("line_revenue").cast(MONEY).alias("order_revenue"),
        )
    )
    order_durations = orders.select(
        col("id").alias("order_id"),
        "customer_id",
        "address_id",
        "order_date",
        hours_between("created_on", "dispatch_time").alias("dispatch_hours"),
        hours_between("dispatch_time", "delivery_time").alias("transit_hours"),
    )
    return lookup(order_durations, line_stats, "order_id")


def _subtract_peer_mean(
    df: DataFrame,
    log_signals: DataFrame,
    peer_key: str,
    signals: Sequence[str],
    global_means: Mapping[str, float],
) -> DataFrame:
    """Subtract the leave-one-out peer group mean, smoothed with one pseudo-observation at the global mean."""
    peer_stats = log_signals.groupBy(peer_key).agg(
        *[F.sum(_excess_column_name(name)).alias(f"{name}_sum") for name in signals],
        *[count(_excess_column_name(name)).alias(f"{name}_peers") for name in signals],
    )
    residuals = {}
    for name in signals:
        observed = col(_excess_column_name(name))
        peer_mean = try_divide(
            col(f"{name}_sum") - observed + global_means[name], col(f"{name}_peers")
        )
        residuals[_excess_column_name(name)] = observed - coalesce(
            peer_mean, lit(global_means[name])
        )
    return lookup(df, peer_stats, peer_key).withColumns(residuals).select(*df.columns)
