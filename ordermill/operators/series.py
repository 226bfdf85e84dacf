"""Daily or monthly time series. A series has one row per period, so its size is bounded by its date range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)


def fill_gaps(
    series: DataFrame,
    period_col: str,
    by: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a row for every missing period of each series, from its first period to its last, or to `until`.

    `period_col` is a date or integer column. All other columns are measures, filled with 0 where missing or null.
    """
    current_period = col(period_col)
    next_period = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    intervals = series.withColumn(
        "_end", coalesce(next_period - 1, current_period if until is None else until)
    )
    exploded = intervals.withColumn(
        "_period", explode(sequence(current_period, col("_end")))
    )
    measures = [
        coalesce(when(col("_period") == current_period, col(name)), lit(0))
        .cast(data_type)
        .alias(name)
        for name, data_type in series.dtypes
        if name not in (*by, period_col)
    ]
    return exploded.select(*by, col("_period").alias(period_col), *measures)


def estimate_rolling_distinct(
    df: DataFrame, day_col: str, sketch_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows of `spans` days, given one HyperLogLog sketch per day.

    Sketches can be merged but not subtracted, so a sliding window would merge each one `span` times. Instead, the
    dates are split into blocks of `span` days. A trailing window is then a prefix of one block plus a suffix of the
    previous block, and both are cumulative unions.
    """
    estimates = df.drop(sketch_col)
    for name, span in spans.items():
        current = df.select(
            day_col,
            unix_date(day_col).alias("_position"),
            col(sketch_col).alias("_own"),
        )
        lagged = df.select(
            (unix_date(day_col) + span).alias("_position"),
            col(sketch_col).alias("_carried"),
        )
        block_window = Window.partitionBy(floor(col("_position") / span))
        block_prefix = hll_union_agg("_own").over(block_window.orderBy("_position"))
        previous_block_suffix = hll_union_agg("_carried").over(
            block_window.orderBy(desc("_position")).rangeBetween(
                Window.unboundedPreceding, -1
            )
        )
        estimate = hll_sketch_estimate(
            when(hll_sketch_estimate("_end") == 0, col("_start")).otherwise(
                hll_union("_start", "_end")
            )
        )
        window_sketches = (
            current.unionByName(lagged, allowMissingColumns=True)
            .select(
                day_col,
                block_prefix.alias("_start"),
                previous_block_suffix.alias("_end"),
            )
            .filter(col(day_col).isNotNull())
        )
        estimates = estimates.join(
            window_sketches.select(day_col, estimate.alias(name)), day_col
        )
    return estimates
