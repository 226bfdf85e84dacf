"""Top-k lists, running totals and quantiles that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ordermill.operators.copies import COPIES
from ordermill.operators.frames import quoted
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialize

# A sketch has a relative rank error of at most 1 / `_SKETCH_ACCURACY` and is queried at `_SKETCH_POINTS` even steps.
_SKETCH_ACCURACY = 2000
_SKETCH_POINTS = 500


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows overall or per group, numbered from 1 in `rank_col`.

    Each input partition is limited to `k` rows per group before the shuffle. With groups, Spark only does this for `k`
    up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    ranked = candidates.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the `running_total` of `value_col` up to and including each row, and the `grand_total` of its group.

    The rows are range-partitioned, and each partition is summed independently, then offset by the totals of the
    preceding partitions. `order_by` must have no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    window = Window.partitionBy(*by)
    # These two windows only process one row per range partition.
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *by,
            "_range",
            F.sum("_sum")
            .over(window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier"),
            F.sum("_sum").over(window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        "_within", F.sum(value_col).over(running_window)
    )
    cumulative_sum = coalesce(col("_earlier") + col("_within"), "_earlier", "_within")
    return lookup(local_totals, offsets, [*by, "_range"], nulls_match=True).select(
        *map(quoted, df.columns), cumulative_sum.alias("running_total"), "grand_total"
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], n_quantiles: int
) -> DataFrame:
    """Score each row from 1 to `n_quantiles` per measure, by the exact fraction of rows with a strictly lower value.

    Ties share a score. The measures must be non-null integers or decimals. `df` is read twice: once to find the
    lower bound of each score, and once to compare every row with those few bounds.
    """
    pairs = [
        struct(lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    ]
    histogram = (
        df.select(inline(array(*pairs)))
        .groupBy("measure", "value")
        .agg(count("*").alias("ties"))
    )
    scored = running_total(histogram, ["value"], "ties", by=["measure"]).withColumn(
        "score",
        expr(f"int(1 + {n_quantiles} * (running_total - ties) div grand_total)"),
    )
    scores = {name: lit(1) for name in measures}
    for name, score, lower_bound in sorted(
        scored.groupBy("measure", "score").agg(F.min("value")).collect()
    ):
        scores[name] = when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def with_percentiles(
    histogram: DataFrame, by: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Add each group's nearest-rank percentiles of `value_col`, weighted by `copies`, to every row of the group.

    The result is exact. Intended for low-cardinality values, such as whole days, so that each group stays small.
    """
    window = Window.partitionBy(*by)
    copies = F.sum(col(COPIES).cast("decimal(20,0)"))
    cumulative = histogram.withColumns(
        {"_up_to": copies.over(window.orderBy(value_col)), "_all": copies.over(window)}
    )
    percentiles = {
        name: F.min(
            when(col("_up_to") * 100 >= col("_all") * percent, col(value_col))
        ).over(window)
        for name, percent in percents.items()
    }
    return cumulative.withColumns(percentiles).drop("_up_to", "_all")


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's exact `copies` and approximate percentiles, with a rank error of at most 0.15%.

    `value_col` must be non-null. Spark's sketch does not support weights, so one sketch is built per distinct `copies`
    value. Each sketch is reduced to a fixed number of equally weighted points, from which the percentiles are computed.
    """
    quantiles_sql = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    sketches = df.groupBy(*by, col(COPIES).alias("_weight")).agg(
        F.sum(COPIES).alias(COPIES),
        percentile_approx(
            value_col, expr(f"array({quantiles_sql})"), _SKETCH_ACCURACY
        ).alias(value_col),
    )
    points = sketches.select(
        *by, COPIES, posexplode(value_col).alias("_point", value_col)
    )
    return (
        with_percentiles(points, by, value_col, percents)
        .groupBy(*by)
        .agg(
            F.sum(when(col("_point") == 0, col(COPIES))).alias(COPIES),
            *[F.min(name).alias(name) for name in percents],
        )
    )
