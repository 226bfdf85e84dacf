"""Behavioural customer segmentation, as an alternative to fixed value tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct

from ordermill.functions.numbers import log_scale
from ordermill.models.clustering import assign_segments


def segment_customers(
    rfm_df: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based `segment` to the output of `rfm_measures`, using k-means on standardised log-scaled features."""
    log_features = [
        log_scale(name) for name in ("recency_days", "frequency", "monetary")
    ]
    feature_stats = rfm_df.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features]
    ).first()
    standardised = [
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, feature_stats)
    ]
    points = rfm_df.withColumn("features", array_to_vector(array(*standardised)))
    return assign_segments(
        points, "customer_id", KMeans(k=n_segments, seed=seed, maxIter=40, tol=0.005)
    )
