"""Tests for table storage: schema evolution, batch commits, failed writes and catalog registration."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from ordermill.operators.changes import apply_changes, diff
from ordermill.operators.conform import IncompatibleSchemaError
from ordermill.queries.locations import new_namespace
from ordermill.sources import catalog
from ordermill.sources.files import HadoopFileSystem, fingerprint_path
from ordermill.sources.scratch import materialize, materialized, shared_root
from ordermill.sources.table import AppendTable, Table
from tests.support import to_multiset, fail_once, make_df

ROW_SCHEMA = "id bigint, name string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (None, "c")]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "a table")
    seeded_table.overwrite(make_df(spark, ROW_SCHEMA, INITIAL_ROWS), batch=0)
    return seeded_table


@pytest.fixture
def log(spark, tmp_path):
    seeded_table = AppendTable(spark, tmp_path / "a log")
    seeded_table.append(make_df(spark, ROW_SCHEMA, INITIAL_ROWS), batch=0)
    return seeded_table


@pytest.mark.parametrize("names", [[], ["one"], ["a,b", "c d", "{é}", "100%"]])
def test_directory_listing_handles_special_characters(spark, tmp_path, names):
    directory = tmp_path / "odd, {name}"
    directory.mkdir()
    for name in names:
        (directory / name).mkdir()
    assert HadoopFileSystem(spark).names(str(directory)) == sorted(names)


def test_reading_missing_table_raises(spark, tmp_path):
    missing_table = Table(spark, tmp_path / "absent")
    assert not missing_table.exists()
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def test_self_overwrite_keeps_previous_snapshot_readable(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("id = 1"))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    assert snapshot_df.count() == 3
    assert len(table.superseded_folders()) == 1


def test_overwrite_keeps_missing_columns_and_accepts_new_columns_and_narrower_types(
    spark, table
):
    table.overwrite(make_df(spark, "extra boolean, ID int", [(True, 5)]))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("extra", "boolean"),
    ]
    assert to_multiset(table.read()) == to_multiset([(5, None, True)])


def test_incompatible_type_is_rejected_without_modifying_table(spark, table, log):
    for write in (table.overwrite, log.append):
        with pytest.raises(IncompatibleSchemaError, match="id is stored as bigint"):
            write(make_df(spark, "id string", [("x",)]), batch=1)
    assert table.read().count() == log.read().count() == 3


def test_append_is_idempotent_after_failed_commit(spark, log, monkeypatch):
    batch_df = make_df(spark, "extra int, id bigint", [(7, 3)])
    with fail_once(monkeypatch, writing_to="a log"):
        log.append(batch_df, batch=1)
    assert to_multiset(log.read()) == to_multiset(INITIAL_ROWS)
    for _ in range(2):
        AppendTable(spark, log.location).append(batch_df, batch=1)
    assert to_multiset(log.read()) == to_multiset(
        [(1, "a", None), (2, "b", None), (None, "c", None), (3, None, 7)]
    )


def test_append_makes_constant_number_of_filesystem_calls_without_listing(
    spark, log, monkeypatch
):
    call_counts = Counter()
    original_open = HadoopFileSystem._open
    monkeypatch.delattr(HadoopFileSystem, "names")
    for batch in range(1, 5):
        monkeypatch.setattr(
            HadoopFileSystem,
            "_open",
            lambda *args, n=batch: call_counts.update([n]) or original_open(*args),
        )
        log.append(spark.range(1), batch)
    assert len(set(call_counts.values())) == 1


def test_commit_marker_is_replaced_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./data", tmp_path.as_uri()
    )
    table = Table(spark, "viewfs://tables/data/numbers")
    for count in (2, 3):
        table.overwrite(spark.range(count))
    assert table.read().count() == 3


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    part_file = tmp_path / "part"
    part_file.write_text("one")
    original_fingerprint = fingerprint_path(spark, tmp_path)
    assert fingerprint_path(spark, tmp_path) == original_fingerprint
    part_file.write_text("two")
    assert fingerprint_path(spark, tmp_path) != original_fingerprint


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 100, 1, 4).withColumn(
        "name", when(col("id") == 99, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            failing_df.withColumn("name", col("name").cast("string")), batch=1
        )
    assert table.read().count() == 3
    table.overwrite(spark.range(2), batch=1)
    assert table.read().count() == 2


def test_concurrent_append_does_not_duplicate_batch(spark, log, monkeypatch):
    batch_df = make_df(spark, ROW_SCHEMA, [(3, "d")])
    original_parquet = DataFrameWriter.parquet

    def write_after_competing_append(writer, path):
        monkeypatch.undo()
        AppendTable(spark, log.location).append(batch_df, batch=1)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_competing_append)
    with pytest.raises(OSError, match="cannot move"):
        log.append(batch_df, batch=1)
    assert log.read().count() == 4


def test_uncommitted_files_are_ignored(spark, table, monkeypatch):
    with fail_once(monkeypatch, writing_to="a table"):
        table.overwrite(spark.range(9), batch=1)
    assert table.read().count() == 3
    assert not table.has_batch(1)


def test_applying_diff_reproduces_target(spark, table):
    target_df = make_df(spark, ROW_SCHEMA, [(1, "a"), (3, None), (None, "new")])
    changes = diff(table.read(), target_df, ["id"])
    assert to_multiset(changes) == to_multiset(
        [(2, "removed", None), (3, "added", None), (None, "changed", "new")]
    )
    assert to_multiset(apply_changes(table.read(), changes, ["id"])) == to_multiset(
        target_df
    )


@pytest.mark.parametrize("rows", [[], [("2024-01", 1), ("2024-01", 2), ("0007", 3)]])
def test_partitioned_overwrite_is_idempotent_with_one_directory_per_value(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path)
    for _ in range(2):
        table.overwrite(
            make_df(spark, "month string, id bigint", rows), partition_by=["month"]
        )
    assert to_multiset(table.read()) == to_multiset(rows)
    assert {path.name for path in Path(table.folder()).glob("month=*")} == {
        f"month={month}" for month, _ in rows
    }


def test_catalog_entry_tracks_only_originally_registered_table(spark, table, tmp_path):
    namespace = new_namespace()
    catalog.create_namespace(spark, namespace, str(tmp_path / "namespace"))
    name = catalog.register(table, namespace, "things")
    assert spark.table(name).inputFiles() == table.read().inputFiles()

    other_table = Table(spark, tmp_path / "other")
    other_table.overwrite(spark.range(9))
    catalog.register(other_table, namespace, "things")
    assert spark.table(name).count() == 3

    table.overwrite(table.read().withColumn("extra", when(col("id") == 1, 4)))
    catalog.register(table, namespace, "things")
    assert to_multiset(spark.sql(f"SELECT * FROM {name}")) == to_multiset(
        [(1, "a", 4), (2, "b", None), (None, "c", None)]
    )

    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    assert table.read().count() == 3


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_root(spark) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert files and not any(map(HadoopFileSystem(spark).exists, files))
