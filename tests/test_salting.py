"""Tests that salted joins match unsalted joins and distribute rows evenly across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from ordermill.operators.joins import salted_lookup
from tests.support import to_multiset, make_df, largest_partition_share

FACTS = [
    (row_id, ["hot", None, f"key{row_id % 500}"][row_id % 3]) for row_id in range(6000)
]
DIMENSION = [
    ("hot", 1),
    ("hot", 2),
    (None, 3),
    ("unused", 4),
    *[(f"key{i}", 5) for i in range(250)],
]


@pytest.fixture(scope="module")
def sides(rigid_spark):
    return make_df(rigid_spark, "id int, key string", FACTS), make_df(
        rigid_spark, "key string, value int", DIMENSION
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_matches_unsalted_join_regardless_of_key_counts(rigid_spark, sides, how):
    facts, dimension = sides
    for key_counts in (
        [("hot", 2000), (None, 2000), ("key2", 4)],
        [("unused", 9), ("key5", 1)],
        [],
    ):
        key_counts_df = make_df(rigid_spark, "key string, n int", key_counts)
        joined = salted_lookup(facts, dimension, "key", key_counts_df, col("id"), how)
        assert to_multiset(joined) == to_multiset(
            facts.join(dimension, "key", how).select(*joined.columns)
        )


def test_distributes_hot_and_null_keys_across_partitions(sides):
    facts, dimension = sides
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            salted_lookup(
                facts, dimension, "key", facts.groupBy("key").count(), col("id")
            )
        )
        < 0.1
    )


def test_small_dimension_uses_broadcast_join(spark):
    facts = spark.range(5_000_000).withColumn("key", col("id") % 3)
    joined = salted_lookup(
        facts,
        spark.range(50).toDF("key"),
        "key",
        facts.groupBy("key").count(),
        col("id"),
    )
    assert (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("BroadcastHashJoin")
        == 2
    )
