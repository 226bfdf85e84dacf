"""Top-down monthly demand forecasting per item.

Item-level sales are too noisy to extrapolate individually, while aggregate demand is smooth. Each forecast is
therefore the product of forecast total demand, the item's recent share of that total, and the item's seasonal
factor. This requires only weighted sums and works for items with a single month of history.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import mean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from ordermill.functions.dates import month_number_to_label
from ordermill.functions.numbers import zero_if_null, safe_divide
from ordermill.operators.joins import lookup
from ordermill.operators.series import fill_gaps

# Half-life, in months, of the exponential weights used to compute an item's share.
_SHARE_HALF_LIFE = 9
# Half-width, in months, of the triangular seasonal kernel centred on the target calendar month in every year.
_SEASON_WIDTH = 2.5
# Shrink the seasonal factor towards 1 with a prior worth this many average months of non-zero sales.
_SEASON_PRIOR_MONTHS = 1.5
# Exponent that damps last year's growth factor, since only part of that growth is expected to recur.
_GROWTH_DAMPING = 0.5


def forecast_demand(
    units: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast `horizon_months` months starting at the cutoff month, for items with earlier history in `monthly_units`.

    Each row contains `forecast_units`, along with `actual_units` and `units_year_ago` for comparison.
    """
    start_month = cutoff.year * 12 + cutoff.month - 1
    history = _winsorise_demand(units.filter(col("month") < start_month))
    totals = history.groupBy("month").agg(F.sum("units").alias("all_units"))
    totals_by_month = {
        month: all_units for month, all_units in totals.collect() if all_units > 0
    }

    target_totals = [
        struct(
            lit(month).alias("target"),
            lit(_forecast_total(totals_by_month, start_month, month)).alias(
                "target_total"
            ),
        )
        for month in range(start_month, start_month + horizon_months)
    ]
    series = lookup(
        fill_gaps(history, "month", ["item_id"], until=lit(start_month - 1)),
        totals,
        "month",
    )
    forecasts = (
        series.select("*", inline(array(*target_totals)))
        .groupBy("item_id", "target", "target_total")
        .agg(
            zero_if_null(
                col("target_total") * _recent_share(start_month) * _seasonal_factor()
            ).alias("forecast_units")
        )
    )

    for name, lag_months in (("actual_units", 0), ("units_year_ago", 12)):
        observed = units.select(
            "item_id",
            (col("month") + lag_months).alias("target"),
            col("units").alias(name),
        )
        forecasts = forecasts.join(observed, ["item_id", "target"], "left").fillna(
            0, name
        )
    month = month_number_to_label(col("target")).alias("forecast_month")
    return forecasts.select(
        "item_id", month, "actual_units", "units_year_ago", "forecast_units"
    )


def _winsorise_demand(history: DataFrame) -> DataFrame:
    """Clip demand that is unlikely to recur: net returns, and spikes from very large or mistyped orders.

    Each item's monthly units are floored at zero and winsorised at Tukey's outer fence (Q3 + 3 * IQR), computed over
    the months with positive sales.
    """
    positive_units = when(col("units") > 0, col("units"))
    quartiles = percentile_approx(positive_units, [0.25, 0.75]).over(
        Window.partitionBy("item_id")
    )
    upper_fence = quartiles[1] + 3 * (quartiles[1] - quartiles[0])
    return history.withColumn("units", greatest(least("units", upper_fence), lit(0)))


def _recent_share(start_month: int) -> Column:
    weight = F.pow(0.5, (start_month - col("month")) / _SHARE_HALF_LIFE)
    return safe_divide(F.sum(weight * col("units")), F.sum(weight * col("all_units")))


def _seasonal_factor() -> Column:
    months_apart = F.abs(pmod(col("target") - col("month") + 6, 12) - 6)
    weight = greatest(1 - months_apart / _SEASON_WIDTH, lit(0.0))
    expected_units = safe_divide(F.sum("units"), F.sum("all_units")) * F.sum(
        weight * col("all_units")
    )
    prior = _SEASON_PRIOR_MONTHS * avg(when(col("units") > 0, col("units")))
    return safe_divide(F.sum(weight * col("units")) + prior, expected_units + prior)


def _forecast_total(
    totals: Mapping[int, int], start_month: int, target_month: int
) -> float:
    """Forecast a month's total units as the median of growth-adjusted totals for the same month in earlier years."""
    trailing_months = [
        month for month in range(start_month - 12, start_month) if month in totals
    ]

    def estimate_growth(years: int) -> float:
        return median(
            [
                totals[m] / totals[m - 12 * years]
                for m in trailing_months
                if m - 12 * years in totals
            ]
            or [1.0]
        )

    reference_month = start_month - 12 + (target_month - start_month) % 12
    year_lags = [
        (reference_month - month) // 12
        for month in totals
        if (reference_month - month) % 12 == 0
    ]
    estimates = [
        totals[reference_month - 12 * lag] * estimate_growth(lag) for lag in year_lags
    ]
    if not estimates:
        return float(mean([totals[month] for month in trailing_months] or [0]))
    return median(estimates) * estimate_growth(1) ** _GROWTH_DAMPING
