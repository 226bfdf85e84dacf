"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from ordermill.cli import main
from ordermill.plans.warehouse import Warehouse
from ordermill.queries.locations import export_zip_csv, new_namespace
from ordermill.queries.registry import QUERIES
from ordermill.queries.statements import build_statement
from ordermill.sources.extract import DATASETS, ORDERS, Extract
from ordermill.streaming.launch import STREAM_JOBS, StreamConfig
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def ordermill(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def zip_csv(spark, messy_extract):
    return export_zip_csv(spark, messy_extract)


@pytest.fixture(scope="module")
def warehouse(spark, ordermill, messy_extract, zip_csv, tmp_path_factory):
    """Build a warehouse from the initial extract by running each layer's command separately."""
    root = tmp_path_factory.mktemp("warehouse")
    ordermill("ingest", "--source", messy_extract, "--warehouse", root)
    ordermill("audit", "--source", messy_extract, "--warehouse", root)
    ordermill("silver", "--zips", zip_csv, "--warehouse", root)
    ordermill("gold", "--warehouse", root)
    return Warehouse(spark, root)


def test_individual_commands_build_warehouse(
    spark, ordermill, warehouse, messy_extract
):
    assert_matches_sql(
        warehouse.gold.all_kpis(), build_statement("raw_to_gold_run"), messy_extract
    )
    assert warehouse.bronze.audit_log.read().count() == len(DATASETS)
    namespace = new_namespace()
    ordermill("register", "--warehouse", warehouse.root, "--namespace", namespace)
    assert to_multiset(spark.table(f"{namespace}.orders")) == to_multiset(
        Extract(spark, messy_extract).first(ORDERS)
    )


def test_run_command_applies_policy_file(
    spark, ordermill, messy_extract, zip_csv, tmp_path
):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        json.dumps(
            {
                "metropolitan_cities": [],
                "base_tier": "Any",
                "upper_tiers": [["Top", 10**18]],
            }
        )
    )
    path_args = ["--source", messy_extract, "--zips", zip_csv, "--warehouse", tmp_path]
    ordermill("run", *path_args, "--policy", policy_path, "--through-load", 0)
    customer_kpis_df = Warehouse(spark, tmp_path).gold["customer_kpis"].read()
    assert to_multiset(
        customer_kpis_df.select("value_tier", "total_coupons_received").distinct()
    ) == to_multiset([("Any", 0)])


def test_stream_command_exports_parquet_snapshot(
    spark, ordermill, warehouse, messy_extract, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_id, batch_df in enumerate(
        Extract(spark, messy_extract).first(ORDERS).randomSplit([1.0, 1.0], seed=0)
    ):
        batch_df.write.parquet(str(inbox_dir / "orders" / str(batch_id)))
        path_args = [
            "--inbox",
            inbox_dir,
            "--output",
            output_dir,
            "--warehouse",
            warehouse.root,
        ]
        ordermill(
            "stream",
            "customer-kpis",
            *path_args,
            "--snapshot",
            tmp_path / str(batch_id),
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "1")),
        build_statement("customer_kpis"),
        messy_extract,
    )


def test_folders_command_prints_current_data_directory(
    spark, ordermill, warehouse, messy_extract, capsys
):
    capsys.readouterr()
    ordermill("folders", warehouse.gold["customer_kpis"].location)
    data_dir = capsys.readouterr().out.removeprefix("current ").strip()
    assert_matches_sql(
        spark.read.parquet(data_dir), build_statement("customer_kpis"), messy_extract
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streaming_job_resolves_source_and_lookups(
    spark, warehouse, zip_csv, tmp_path, name
):
    for dataset in DATASETS:
        Path(tmp_path, dataset.name).mkdir()
    config = StreamConfig(
        spark, str(tmp_path), str(tmp_path / "output"), warehouse.root, zip_csv
    )
    assert STREAM_JOBS[name](config).stream().isStreaming


def test_streaming_job_reports_missing_lookup(ordermill, tmp_path):
    with pytest.raises(ValueError, match="needs a warehouse"):
        ordermill("stream", "product-kpis", "--inbox", tmp_path, "--output", tmp_path)


def test_query_command_writes_full_result(spark, ordermill, messy_extract, tmp_path):
    ordermill(
        "query",
        "order_revenue",
        "--source",
        messy_extract,
        "--output",
        tmp_path / "revenue",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "revenue")),
        build_statement("order_revenue"),
        messy_extract,
    )


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["silver", "--warehouse", "anywhere"])
    assert "required: --zips" in capsys.readouterr().err
