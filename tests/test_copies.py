"""Test that rows weighted by a duplicate count give the same results as the expanded rows."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ordermill.operators.copies import (
    COPIES_PER_SLICE,
    weighted_count,
    count_copies,
    explode_copies,
    weighted_lookup,
    weighted_sum,
)
from ordermill.operators.ranking import estimate_percentiles
from ordermill.transforms.views import SalesViews
from tests.extracts import write_extract
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("how", ["left", "inner"])
def test_exploded_weighted_lookups_match_regular_joins(spark, how):
    fact_df = make_df(spark, "key bigint", zip([1, 1, 2, 3, None]))
    dim_a_df = make_df(
        spark,
        "key bigint, a string",
        [(1, "x"), (1, "x"), (1, None), (2, "y"), (None, "z")],
    )
    dim_b_df = make_df(spark, "key bigint, b int", [(1, 7)] * 3 + [(3, 8)] * 2)
    joined_df = weighted_lookup(
        weighted_lookup(fact_df, dim_a_df, "key", how), dim_b_df, "key", how
    )
    assert to_multiset(explode_copies(joined_df)) == to_multiset(
        fact_df.join(dim_a_df, "key", how).join(dim_b_df, "key", how)
    )


def test_counts_and_sums_match_for_weighted_and_unweighted_rows(spark):
    unweighted_df = make_df(
        spark,
        "g string, v int",
        [("a", 2), ("a", 2), ("a", None), ("b", None), ("b", None)],
    )
    for df in (
        unweighted_df,
        count_copies(unweighted_df),
        count_copies(count_copies(unweighted_df)),
    ):
        totals_df = df.groupBy("g").agg(
            weighted_count(df), weighted_count(df, "v"), weighted_sum(df, "v")
        )
        assert to_multiset(totals_df) == to_multiset(
            [("a", 3, 2, 4), ("b", 2, 0, None)]
        )


def test_explode_copies_distributes_skewed_rows_across_partitions(spark):
    copy_counts = [
        1,
        COPIES_PER_SLICE,
        COPIES_PER_SLICE + 1,
        2 * COPIES_PER_SLICE,
        100 * COPIES_PER_SLICE + 3,
    ]
    exploded_df = explode_copies(
        make_df(spark, "id int, copies bigint", enumerate(copy_counts))
    )
    assert to_multiset(count_copies(exploded_df)) == to_multiset(enumerate(copy_counts))
    partition_sizes_df = (
        exploded_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < sum(copy_counts) / 4


def test_estimated_percentiles_are_weighted_by_copy_count(spark):
    rng = random.Random(0)
    rows = [
        ("g", rng.random() * copies, copies)
        for copies in rng.choices([1, 1, 1, 2, 9], k=9000)
    ] + [("g", 0.7, 900)]
    values = sorted(value for _, value, copies in rows for _ in range(copies))
    percentiles = {"p1": 1, "p50": 50, "p99": 99}
    result = estimate_percentiles(
        make_df(spark, "g string, v double, copies bigint", rows),
        ["g"],
        "v",
        percentiles,
    ).first()
    assert result.copies == len(values)
    for name, percentile in percentiles.items():
        assert bisect_left(values, result[name]) <= (percentile + 0.2) / 100 * len(
            values
        )
        assert bisect_right(values, result[name]) >= (percentile - 0.2) / 100 * len(
            values
        )


def test_kpis_do_not_materialize_join_fanout_from_duplicate_keys(spark, tmp_path):
    copies, noon = 10_000, datetime(2024, 1, 1, 12)
    extract = write_extract(
        tmp_path,
        raw_customers=[(7, "farm", "VIP", None)] * copies,
        raw_addresses=[(1, "1 a", "Boston", "Massachusetts", None, None)] * copies,
        raw_orders=[(1, 7, 1, noon, noon, noon)] * copies,
        raw_order_details=[(1, 1, 1)] * copies,
        raw_items=[(1, "Bean", None, 2.0)],
    )
    views = SalesViews.of_extract(spark, extract)
    n_silver_rows = copies**3
    assert to_multiset(views.monthly_kpis) == to_multiset(
        [("2024-01", n_silver_rows, n_silver_rows * copies * 2, n_silver_rows * 5)]
    )
    assert to_multiset(views.regional_kpis) == to_multiset(
        [("Massachusetts", n_silver_rows * copies, 0.0)]
    )
