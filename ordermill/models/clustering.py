"""Deterministic k-means clustering, independent of input partitioning and row order."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_POINTS_PER_TASK = 25_000


def assign_segments(points: DataFrame, key: str, kmeans: KMeans) -> DataFrame:
    """Fit `kmeans` on the `features` column of materialized `points`, and replace it with the predicted `segment`.

    Spark samples initial centroids by position within each partition, so first repartition and sort by `key`.
    """
    n_partitions = math.ceil(points.count() / _POINTS_PER_TASK)
    if n_partitions == 0:
        return points.drop("features").withColumn("segment", lit(0))
    train_df = (
        points.select(key, "features")
        .repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        # The block solver fails when there are fewer distinct points than clusters.
        model = kmeans.setSolver("row").setPredictionCol("segment").fit(train_df)
    finally:
        train_df.unpersist()
    return model.transform(points).drop("features")
