"""Test that shards are balanced, contiguous and deterministic, and preserve the source distribution."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from ordermill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import to_multiset, make_df

SOURCE_SIZES = {"hot": 1500, "a": 800, "b": 333, None: 160, "rare": 16}


@pytest.fixture(scope="module")
def docs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return make_df(
        session,
        DOCUMENT_SCHEMA,
        [(doc_id, "same text", source) for doc_id, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def assigned(docs):
    return assign_shards(docs, 7)


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_first_half_preserve_source_distribution(docs, assigned):
    rows = assigned.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(docs)
    assert_balanced_and_contiguous(rows, 7)
    total_counts = Counter((row.shard, row.source) for row in rows)
    first_half_counts = Counter(
        (row.shard, row.source) for row in rows if row.slot < len(rows) / 14
    )
    for shard in range(7):
        for source, count in SOURCE_SIZES.items():
            assert total_counts[shard, source] == pytest.approx(count / 7, abs=2.5)
            assert first_half_counts[shard, source] == pytest.approx(
                count / 14, abs=2.5
            )


def test_assignment_depends_on_seed_but_not_partitioning(docs, assigned):
    assert to_multiset(assign_shards(docs.repartition(5), 7)) == to_multiset(assigned)
    assert len(to_multiset(assign_shards(docs, 7, seed=1)) & to_multiset(assigned)) < 20


def test_single_row_sources_are_distributed_across_all_shards(spark):
    df = spark.range(2000).select(
        col("id").alias("doc_id"), greatest("id", lit(1599)).alias("source")
    )
    singleton_counts_df = (
        assign_shards(df, 4).filter("source > 1599").groupBy("shard").count()
    )
    assert [count for _, count in singleton_counts_df.collect()] == pytest.approx(
        [100] * 4, abs=30
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 9 + [(1, "x" * 10**6, "s")] * 2]
)
def test_assigns_slot_to_every_row_of_edge_case_inputs(spark, rows):
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    sharded_df = assign_shards(docs.withColumn("shard", lit("old")), 16)
    assert sharded_df.dtypes == [*docs.dtypes, ("shard", "int"), ("slot", "bigint")]
    actual = sharded_df.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows)
    assert_balanced_and_contiguous(actual, 16)


def test_shards_are_written_in_slot_order(assigned, tmp_path):
    write_shards(assigned, str(tmp_path / "shards"))
    for shard, row_count in assigned.groupBy("shard").count().collect():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))
