"""Segment-based recommendations of items that a customer has not yet purchased."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from ordermill.functions.numbers import zero_if_null
from ordermill.models.clustering import assign_segments
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import running_total, top_k
from ordermill.sources.scratch import materialize
from ordermill.transforms.items import purchases

# Pseudo-count that smooths segment scores towards global item popularity, which stabilises small segments.
_PRIOR_PURCHASES = 500


def recommend_items(
    orders: DataFrame,
    order_details: DataFrame,
    top_n: int = 10,
    n_segments: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Recommend to each customer in the valid `orders` the `top_n` unpurchased items most popular in their segment.

    Customers are clustered by purchase history, and every purchased item is ranked in each segment. `score` is the
    item's estimated share of the segment's purchases. A customer with n purchased items only needs the top
    n + `top_n` candidates, so the cost scales with the number of purchases and avoids a customer-item cross join.
    """
    order_customers = (
        orders.select(col("id").alias("order_id"), "customer_id").dropna().distinct()
    )
    customer_items = (
        lookup(purchases(order_details), order_customers, "order_id", "inner")
        .select("customer_id", "item_id")
        .distinct()
    )
    customer_items = materialize(customer_items)
    kmeans = KMeans(k=n_segments, seed=seed, distanceMeasure="cosine", maxIter=12)
    customers = materialize(
        assign_segments(build_preference_vectors(customer_items), "customer_id", kmeans)
    )
    rankings = _rank_items_by_segment(
        lookup(
            customer_items, customers.select("customer_id", "segment"), "customer_id"
        )
    )

    # Every position has a match, so a left join is safe and prevents broadcasting the exploded customer rows.
    last_position = least(
        col("owned_items") + top_n, rankings.agg(F.max("position")).scalar()
    )
    positions = customers.withColumn("last", last_position).select(
        "customer_id", "segment", explode(sequence(lit(1), "last")).alias("position")
    )
    candidates = lookup(positions, rankings, ["segment", "position"])
    unpurchased_items = candidates.join(
        customer_items, ["customer_id", "item_id"], "left_anti"
    )
    recommendations = top_k(
        unpurchased_items, ["position"], top_n, "item_rank", by=["customer_id"]
    )
    return recommendations.select("customer_id", "item_rank", "item_id", "score")


def build_preference_vectors(customer_items: DataFrame) -> DataFrame:
    """Return each customer's `owned_items` count and a sparse `features` vector with one dimension per item.

    The collected vocabulary scales with the catalog, not with order volume, and is smaller than the model's centroids.
    """
    items = customer_items.select(
        "customer_id", col("item_id").cast("string").alias("item")
    )
    vocabulary = sorted(item for (item,) in items.select("item").distinct().collect())
    baskets = items.groupBy("customer_id").agg(
        count("*").alias("owned_items"), collect_set("item").alias("items")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], inputCol="items", outputCol="features"
    )
    return vectorizer.transform(materialize(baskets)).drop("items")


def _rank_items_by_segment(customer_items: DataFrame) -> DataFrame:
    """Return the `score` and rank (`position`) of every item in every segment."""
    buyer_counts = materialize(
        customer_items.groupBy("segment", "item_id").agg(
            count("*").alias("segment_buyers")
        )
    )
    segment_totals = buyer_counts.groupBy("segment").agg(
        F.sum("segment_buyers").alias("segment_purchases")
    )
    all_segments = segment_totals.agg(
        collect_list(struct("segment", "segment_purchases"))
    ).scalar()
    total_purchases = buyer_counts.agg(F.sum("segment_buyers")).scalar()

    item_totals = buyer_counts.groupBy("item_id").agg(
        F.sum("segment_buyers").alias("all_buyers")
    )
    segment_items = item_totals.withColumn("segments", all_segments).select(
        "item_id", "all_buyers", inline("segments")
    )
    smoothed_count = (
        zero_if_null("segment_buyers")
        + _PRIOR_PURCHASES * col("all_buyers") / total_purchases
    )
    scored_items = segment_items.join(
        buyer_counts, ["segment", "item_id"], "left"
    ).select(
        "segment",
        "item_id",
        (smoothed_count / (col("segment_purchases") + _PRIOR_PURCHASES)).alias("score"),
        lit(1).alias("one"),
    )
    ranked_items = running_total(
        scored_items, [desc("score"), "item_id"], "one", by=["segment"]
    )
    return materialize(
        ranked_items.select(
            "segment", col("running_total").alias("position"), "item_id", "score"
        )
    )
