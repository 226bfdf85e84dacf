"""Exact frequent itemset mining. All baskets are counted, regardless of size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from ordermill.operators.frames import union_all
from ordermill.operators.joins import semi_join, lookup
from ordermill.sources.scratch import materialize

# Baskets with more items than this are split into chunks of roughly this size.
CHUNK_SIZE = 64
# Maximum number of the largest baskets to exclude from pair generation and count by lookup instead.
MAX_EXCLUDED_BASKETS = 64


class Baskets(NamedTuple):
    """Basket data, materialized because the counting functions read it several times.

    Attributes:
        members: Distinct, non-null (`basket`, `item`) rows.
        sizes: One row per `basket` with its `size`.
    """

    members: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, members: DataFrame) -> Baskets:
        """Materialize baskets from a two-column DataFrame of distinct, non-null (basket, item) rows."""
        materialized_df = materialize(members.toDF("basket", "item"))
        return cls(
            materialized_df,
            materialize(
                materialized_df.groupBy("basket").agg(count("*").alias("size"))
            ),
        )


def frequent_items(baskets: Baskets, min_count: int) -> DataFrame:
    """Return each `item` that occurs in at least `min_count` baskets, with its `basket_count`."""
    counts = baskets.members.groupBy("item").agg(count("*").alias("basket_count"))
    return counts.filter(col("basket_count") >= min_count)


def frequent_pairs(baskets: Baskets, items: DataFrame, min_count: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` that co-occur in at least `min_count` baskets, given the `frequent_items` output.

    Three optimisations avoid quadratic work in a single task for large baskets while keeping the counts exact:

    * Infrequent items are pruned.
    * The largest baskets (fewer than `min_count` of them) are excluded from pair generation. They cannot make a pair
      frequent on their own, so their counts are added afterwards by lookup for pairs found in other baskets.
    * The remaining large baskets are split into tiles of bounded size and distributed across tasks.

    Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    frequent_members = lookup(
        baskets.members, items.select("item"), "item", "left_semi"
    )
    large_baskets = materialize(baskets.sizes.filter(col("size") > CHUNK_SIZE))
    excluded_baskets = (
        large_baskets.orderBy(desc("size"), "basket")
        .limit(min(min_count - 1, MAX_EXCLUDED_BASKETS))
        .collect()
    )
    is_excluded = col("basket").isin([row.basket for row in excluded_baskets])

    pair_counts = _count_pairs(
        frequent_members.filter(~is_excluded), large_baskets
    ).filter(col("basket_count") >= min_count - len(excluded_baskets))
    excluded_by_item = (
        frequent_members.filter(is_excluded).groupBy("item").agg(collect_list("basket"))
    )
    for side in ("a", "b"):
        pair_counts = lookup(
            pair_counts,
            excluded_by_item.toDF(f"item_{side}", f"holders_{side}"),
            f"item_{side}",
        )
    excluded_count = coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    pairs = pair_counts.select(
        "item_a", "item_b", (col("basket_count") + excluded_count).alias("basket_count")
    )
    return pairs.filter(col("basket_count") >= min_count)


def frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return each itemset that occurs in at least `min_count` baskets, as a sorted `items` array with its `basket_count`.

    Itemsets grow by one item per pass. Each basket is represented by its frequent prefixes, each with a tail of
    candidate extensions that is pruned to those frequent in the previous pass. The cost of a large basket is
    therefore bounded by the number of candidates, and baskets are eliminated as the itemsets grow.
    """
    singletons = materialize(frequent_items(baskets, min_count))
    pairs = frequent_pairs(baskets, singletons, min_count)
    itemsets = materialize(
        pairs.select(array("item_a", "item_b").alias("items"), "basket_count")
    )
    all_itemsets = [
        singletons.select(array("item").alias("items"), "basket_count"),
        itemsets,
    ]

    # Collect only items that occur in a frequent pair, so array sizes are bounded by the output rather than the input.
    pair_members = semi_join(
        baskets.members, itemsets.select(explode("items").alias("item"))
    )
    basket_items = pair_members.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    frontier = _expand_frontier(
        basket_items.filter(size("tail") > 2).select(
            F.slice("tail", 1, 0).alias("prefix"), "tail"
        )
    )

    while not (extensions := _find_prefix_extensions(itemsets)).isEmpty():
        extendable_prefixes = lookup(frontier, extensions, "prefix", "inner")
        frontier = materialize(
            _expand_frontier(
                extendable_prefixes.withColumn(
                    "tail", array_intersect("tail", "next_items")
                )
            )
        )
        candidates = frontier.select("prefix", explode("tail").alias("item"))
        candidate_counts = candidates.groupBy(
            array_append("prefix", col("item")).alias("items")
        ).agg(count("*").alias("basket_count"))
        itemsets = materialize(
            candidate_counts.filter(col("basket_count") >= min_count)
        )
        all_itemsets.append(itemsets)
    return union_all(all_itemsets)


def _count_pairs(members: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Count item pairs with a tiled self-join. A tile is a pair of chunks from one basket; small baskets have one tile."""
    n_chunks = coalesce(ceil(col("size") / CHUNK_SIZE), lit(1))
    chunked_members = lookup(members, large_baskets, "basket").select(
        "basket",
        "item",
        pmod(xxhash64("item"), n_chunks).alias("chunk"),
        explode(sequence(lit(0), n_chunks - 1)).alias("partner"),
    )
    left_df = chunked_members.toDF("basket", "item_a", "chunk_a", "chunk_b")
    right_df = chunked_members.toDF("basket", "item_b", "chunk_b", "chunk_a")
    # Force a sort-merge join: the planner underestimates the size after explode and could otherwise pick a broadcast.
    pairs = left_df.join(
        right_df.hint("merge"), ["basket", "chunk_a", "chunk_b"]
    ).filter(col("item_a") < col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("basket_count"))


def _find_prefix_extensions(itemsets: DataFrame) -> DataFrame:
    """Return the prefixes shared by at least two frequent itemsets, with the last item of each as `next_items`."""
    prefix = F.slice("items", 1, size("items") - 1)
    extensions = itemsets.groupBy(prefix.alias("prefix")).agg(
        collect_list(element_at("items", -1)).alias("next_items")
    )
    return extensions.filter(size("next_items") > 1)


def _expand_frontier(frontier: DataFrame) -> DataFrame:
    """Extend each prefix with each tail item except the last, keeping the items after it as the new tail."""
    exploded_df = frontier.select(
        "prefix", "tail", posexplode("tail").alias("position", "item")
    )
    return exploded_df.filter(col("position") < size("tail") - 1).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
    )
