"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, input_file_name, lit, when, xxhash64

from ordermill.operators.joins import lookup
from ordermill.operators.ranking import top_k
from ordermill.plans.silver import Silver
from ordermill.queries.registry import QUERIES
from ordermill.sources.extract import ORDER_DETAILS, ORDERS
from ordermill.streaming.kpis import ProductKpis
from ordermill.streaming.orders import DailyOrders, OrderTotals
from ordermill.transforms import items
from ordermill.transforms.orders import conform_orders, enrich_orders
from ordermill.transforms.views import SalesViews
from tests.extracts import write_table
from tests.support import to_multiset, make_df, largest_partition_share


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skew_sensitive_spark(spark):
    """Return a session with auto-broadcast disabled and an AQE skew threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.mark.parametrize(
    ("key_type", "hot_key"), [("bigint", 7), ("bigint", None), ("string", 7)]
)
def test_skew_join_applies_between_aggregations_on_join_key(
    skew_sensitive_spark, plan_of, key_type, hot_key
):
    range_df = skew_sensitive_spark.range(0, 90_000, 1, 8)
    key = (
        when(col("id") % 3 == 0, lit(hot_key))
        .otherwise(col("id") % 1000)
        .cast(key_type)
        .alias("key")
    )
    dimension = range_df.groupBy(key).count()
    totals = (
        lookup(range_df.select(key, xxhash64("id").alias("v")), dimension, "key")
        .groupBy("key")
        .max("v", "count")
    )
    totals.collect()
    assert "skew=true" in plan_of(totals)


def test_top_k_limits_each_group_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_k(
            spark.range(99).withColumn("g", col("id") % 2), ["id"], 3, "rank", by=["g"]
        )
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_sql_filter_is_pushed_down_to_scan(spark, small_extract, plan_of):
    assert "EqualTo(type,affiliate)" in plan_of(
        QUERIES["filter_affiliates"](spark, small_extract)
    )


def test_customer_kpis_scan_each_dataset_once_with_column_pruning(
    spark, small_extract, plan_of
):
    plan = plan_of(SalesViews.of_extract(spark, small_extract).customer_kpis)
    scanned_columns = sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )
    assert scanned_columns == [
        ["OrderId", "ItemId", "Quantity"],
        ["id", "addressline", "city"],
        ["id", "customerId", "addressId", "createdOn", "deliveryDate", "deliveredOn"],
        ["id", "price"],
        ["id", "type", "status"],
    ]
    assert "IsNotNull(deliveredOn)" in plan


@pytest.fixture
def written(monkeypatch):
    """Return a function that records a caller-supplied metric for each DataFrame written to Parquet."""
    original_parquet = DataFrameWriter.parquet

    def spy_on_writes(metric_fn):
        metrics = []

        def record_and_write(writer, location):
            metrics.append(metric_fn(writer._df))
            original_parquet(writer, location)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return metrics

    return spy_on_writes


@pytest.mark.parametrize(
    ("query", "dataset"),
    [("silver_orders", "raw_orders"), ("silver_addresses", "raw_addresses")],
)
def test_job_with_two_outputs_scans_source_once(
    spark, small_extract, written, query, dataset
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scan_counts = written(
        lambda df: df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count(f"{dataset}.parquet")
    )
    QUERIES[query](session, small_extract)
    assert sum(scan_counts) == 1


@pytest.mark.parametrize(
    ("view", "shuffles"),
    [("customer_kpis", 13), ("regional_kpis", 8), ("product_kpis", 5)],
)
def test_kpis_stay_within_shuffle_limit(
    shuffling_spark, small_extract, plan_of, view, shuffles
):
    plan = plan_of(getattr(SalesViews.of_extract(shuffling_spark, small_extract), view))
    assert plan.count(") Exchange") <= shuffles
    assert len(re.findall("ReadSchema: .*addressline", plan)) <= 1


@pytest.mark.parametrize("hot_item", [7, None])
def test_pricing_avoids_skew_on_hot_item_without_aqe(spark, tmp_path, hot_item):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    item_id = (
        when(col("id") % 3 == 0, lit(hot_item))
        .otherwise(col("id") % 1000)
        .alias("item_id")
    )
    lines = session.range(30_000).select(
        col("id").alias("order_id"), item_id, lit(1).alias("quantity")
    )
    job = OrderTotals(
        session, "", "", tmp_path, session.range(1000).withColumn("price", lit(2))
    )
    assert largest_partition_share(job.priced(lines)) < 0.1


@pytest.mark.parametrize(("hot_id", "corrected_id"), [(None, 5), (7, 5), (7, None)])
def test_dlq_replay_avoids_skew_on_hot_order_id(
    skew_sensitive_spark, tmp_path, written, hot_id, corrected_id
):
    noon = datetime(2024, 1, 1, 12)
    session = skew_sensitive_spark
    key = when(col("id") % 3 == 0, lit(hot_id)).otherwise(col("id")).alias("id")
    timestamps = [
        lit(noon).cast("timestamp_ntz").alias(name)
        for name in ("createdOn", "deliveryDate", "deliveredOn")
    ]
    foreign_keys = [xxhash64("id").alias(name) for name in ("customerId", "addressId")]
    orders = session.range(0, 60_000, 1, 8).select(key, *foreign_keys, *timestamps)
    orders.write.parquet(str(tmp_path / "raw_orders.parquet"))
    write_table(tmp_path, "order_updates", [(corrected_id, 1, 1, noon, None, None, 1)])
    partition_shares = written(
        lambda df: largest_partition_share(df) if df.count() > 10_000 else 0
    )
    QUERIES["dlq_replay"](session, str(tmp_path))
    assert 0 < max(partition_shares) < 0.3


def test_enrich_orders_stores_only_relevant_lookup_ids(spark):
    cities = [
        (1, "Boston"),
        (2, "Smallville"),
        (3, None),
        (4, "Boston"),
        (4, "Smallville"),
        *[(5, "Smallville")] * 2,
    ]
    addresses = make_df(spark, "id bigint, city string", cities)
    customers = make_df(
        spark, "id bigint, customer_type string", [(1, "VIP"), (2, "regular")]
    )
    raw_orders = [
        (1, customer, address, *[datetime(2024, 1, 1)] * 3)
        for customer in range(3)
        for address in range(6)
    ]
    orders = conform_orders(make_df(spark, ORDERS.schema, raw_orders))
    lookup_ids = []

    def record_lookup_ids(df):
        lookup_ids.append({row[0] for row in df.collect()})
        return df

    expected = to_multiset(enrich_orders(orders, addresses, customers))
    assert (
        to_multiset(
            enrich_orders(orders, addresses, customers, store=record_lookup_ids)
        )
        == expected
    )
    assert lookup_ids == [{1, 4, 5}, {1}]


def test_streams_deduplicate_without_python_udfs(spark, tmp_path):
    for job in (
        DailyOrders(spark, str(tmp_path), tmp_path),
        ProductKpis(spark, str(tmp_path), tmp_path, None),
    ):
        assert not re.search(
            "Arrow|Python|Deduplicate",
            job.stream()._jdf.queryExecution().analyzed().toString(),
        )


@pytest.mark.parametrize(
    "view", ["customer_kpis", "monthly_kpis", "product_kpis", "regional_kpis"]
)
def test_kpis_avoid_forced_broadcast_python_udfs_and_single_partition(
    shuffling_spark, small_extract, plan_of, view
):
    plan = plan_of(getattr(SalesViews.of_extract(shuffling_spark, small_extract), view))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_silver_writes_lines_of_each_order_to_one_file(rigid_spark, tmp_path):
    silver = Silver(rigid_spark, tmp_path / "silver", tmp_path / "dlq")
    silver.store_order_details(
        rigid_spark.range(600).selectExpr("id % 100 OrderId", "id ItemId", "1 Quantity")
    )
    lines_per_file = (
        silver.read(ORDER_DETAILS).groupBy("order_id", input_file_name()).count()
    )
    assert to_multiset(lines_per_file.select("order_id", "count")) == to_multiset(
        (order, 6) for order in range(100)
    )


@pytest.mark.parametrize("huge_order", [7, None])
def test_line_consolidation_avoids_skew_on_large_order(
    rigid_spark, monkeypatch, huge_order
):
    monkeypatch.setattr(items, "LINES_PER_TASK", 1000)
    order_id = (
        when(col("id") % 3 == 0, lit(huge_order))
        .otherwise(col("id") % 1000)
        .alias("order_id")
    )
    lines = rigid_spark.range(12_000).select(
        order_id, (col("id") % 9000).alias("item_id"), lit(1).alias("quantity")
    )
    consolidated = items.consolidate_by_order(lines)
    assert to_multiset(consolidated) == to_multiset(items.consolidate_lines(lines))
    assert largest_partition_share(consolidated) < 0.1
