"""End-to-end tests for the batch jobs: stored output and recovery after a restart."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from ordermill.plans.audit import audit_completeness
from ordermill.plans.bronze import Bronze, ingest, ingest_incrementally
from ordermill.plans.gold import build_gold
from ordermill.plans.kpi_changes import update_customer_kpis
from ordermill.plans.revalidation import OrderQuarantine
from ordermill.plans.warehouse import refresh_warehouse
from ordermill.policy import BusinessPolicy
from ordermill.queries.locations import export_zip_csv, new_namespace
from ordermill.queries.statements import build_statement
from ordermill.sources.extract import (
    ADDRESSES,
    CUSTOMERS,
    ITEMS,
    ORDER_DETAILS,
    ORDERS,
    Extract,
)
from ordermill.sources.table import AppendTable, Table
from tests.extracts import generate_dirty_tables, write_extract, write_table
from tests.support import assert_matches_sql, to_multiset, fail_once, make_df, sql_rows

LOADS = (0, 1, 2, 5)


@pytest.fixture(scope="module")
def bronze(spark, messy_extract, tmp_path_factory):
    """Return the bronze layer after ingesting and auditing each load of the messy extract."""
    root = str(tmp_path_factory.mktemp("bronze"))
    ingest_incrementally(
        spark,
        messy_extract,
        root,
        partial(audit_completeness, spark, messy_extract, root),
    )
    return Bronze(spark, root)


@pytest.mark.parametrize(
    ("dataset", "stated"),
    [
        (CUSTOMERS, "upserted_customers"),
        (ITEMS, "upserted_items"),
        (ORDERS, "upsert_orders"),
    ],
)
def test_bronze_contains_upserted_rows(bronze, messy_extract, dataset, stated):
    assert_matches_sql(bronze.read(dataset), build_statement(stated), messy_extract)


def test_census_counts_rows_and_keys_after_all_loads(bronze, messy_extract):
    assert_matches_sql(
        bronze.census(), build_statement("final_bronze_census"), messy_extract
    )


def test_bronze_read_uses_single_scan_after_multiple_loads(bronze, capsys):
    bronze.read(ORDERS).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_audit_log_records_results_for_each_load(bronze, messy_extract):
    audit_df = bronze.audit_log.read()
    assert_matches_sql(
        audit_df.drop("audit_no", "log_timestamp"),
        build_statement("audit_verdicts"),
        messy_extract,
    )
    assert audit_df.dtypes[-1] == ("log_timestamp", "timestamp_ntz")
    assert audit_df.filter("log_timestamp IS NULL").isEmpty()


def test_ingest_resumes_after_write_failure(
    spark, messy_extract, tmp_path, monkeypatch
):
    interrupted = Bronze(spark, tmp_path / "broken")
    baseline = Bronze(spark, tmp_path / "unbroken")
    ingest(spark, messy_extract, interrupted.root)
    with fail_once(monkeypatch, writing_to="/orders/"):
        ingest(spark, messy_extract, interrupted.root, [1])
    assert to_multiset(interrupted.read(ORDERS)) == to_multiset(
        Extract(spark, messy_extract).first(ORDERS)
    )

    assert [
        entry.dataset
        for entry in ingest(spark, messy_extract, interrupted.root, [0, 1])
    ] == [ORDERS]
    assert ingest(spark, messy_extract, interrupted.root, [0, 1]) == []
    ingest(spark, messy_extract, baseline.root, [0, 1])
    for dataset in (CUSTOMERS, ADDRESSES, ORDERS):
        assert to_multiset(interrupted.read(dataset)) == to_multiset(
            baseline.read(dataset)
        )


def test_full_reexport_is_upserted(spark, tmp_path):
    root = str(tmp_path / "bronze")
    logged_at = datetime(2025, 1, 2, 12)
    first_extract = write_extract(
        tmp_path / "monday", raw_items=[(1, "Bean", None, 1.0), (2, "Pea", None, 1.0)]
    )
    second_extract = write_extract(
        tmp_path / "tuesday", raw_items=[(2, "Pea", None, 3.0)]
    )
    ingest(spark, first_extract, root)
    ingest(spark, second_extract, root)
    assert to_multiset(
        Bronze(spark, root).read(ITEMS).select("id", "price")
    ) == to_multiset([(1, 1.0), (2, 3.0)])
    audit_df = audit_completeness(spark, second_extract, root, logged_at=logged_at)
    expected_warning = (
        1,
        None,
        "Items",
        1,
        2,
        -1,
        "WARNING (Data Duplication)",
        logged_at,
    )
    assert to_multiset(audit_df.filter("difference <> 0")) == to_multiset(
        [expected_warning]
    )


def test_refresh_is_incremental_and_idempotent(spark, messy_extract, tmp_path, caplog):
    source = tmp_path / "source"
    root = tmp_path / "warehouse"
    timestamps = [datetime(2024, 1, 1)] * 3
    zip_csv = export_zip_csv(spark, messy_extract)

    def write_source(order_ids, price):
        write_extract(
            source,
            raw_orders=[(key, 1, 1, *timestamps) for key in order_ids],
            raw_items=[(1, "Pea", None, price)],
            raw_order_details=[(key, 1, 1) for key in range(1, 9)],
        )

    def refresh_and_get_totals():
        monthly_df = (
            refresh_warehouse(spark, str(source), zip_csv, root)
            .gold["monthly_kpis"]
            .read()
        )
        return tuple(
            monthly_df.select("total_monthly_orders", "total_monthly_revenue").first()
        )

    write_source([1], 2.0)
    assert refresh_and_get_totals() == (1, 2)
    write_source([1, 2], 9.0)
    assert refresh_and_get_totals() == (2, 18)

    write_source([1, 2, 3, None], 1.0)
    ingest(spark, str(source), root / "bronze")
    assert refresh_and_get_totals() == (3, 3)

    write_table(source, "item_updates", [(1, "Pea", None, 5.0, 1)])
    assert refresh_and_get_totals() == (3, 15)
    write_table(
        source,
        "order_updates",
        [(4, 1, 1, *timestamps, 1), (None, 1, 1, *timestamps, 1)],
    )
    assert refresh_and_get_totals() == (4, 20)

    data_dirs = set(root.glob("*/*/rows-*"))
    assert refresh_and_get_totals() == (4, 20)
    assert set(root.glob("*/*/rows-*")) == data_dirs
    audit_log = Bronze(spark, root / "bronze").audit_log
    assert to_multiset(audit_log.read().groupBy("status").count()) == to_multiset(
        [("SUCCESS (100% Match)", 30)]
    )

    write_table(
        source, "order_updates", [(key, 1, 1, *timestamps, 1) for key in (4, 5, None)]
    )
    assert refresh_and_get_totals() == (4, 20)
    assert "load 1 of orders changed after its turn" in caplog.text
    assert to_multiset(
        audit_log.read().filter("difference <> 0").select("audit_no", "table_name")
    ) == to_multiset([(7, "Orders")])


def test_extract_supports_unprefixed_names_and_missing_incremental_loads(
    spark, tmp_path
):
    make_df(spark, ORDER_DETAILS.schema, [(1, 2, 3)]).write.parquet(
        str(tmp_path / "orderDetails")
    )
    make_df(spark, ITEMS.schema, [(2, "Pea", None, 1.0)]).write.parquet(
        str(tmp_path / "items")
    )
    extract = Extract(spark, str(tmp_path))
    assert to_multiset(extract.first(ORDER_DETAILS)) == to_multiset([(1, 2, 3)])
    assert extract.all_loads([ITEMS]) == [0]


def test_customer_kpi_change_log_captures_changes_between_loads(
    spark, messy_extract, tmp_path, monkeypatch
):
    kpis = Table(spark, tmp_path / "kpis")
    change_log = AppendTable(spark, tmp_path / "log")
    update = partial(
        update_customer_kpis,
        spark,
        tmp_path / "bronze",
        kpis.location,
        change_log.location,
    )
    expected, before = [], None
    for load_no in LOADS:
        tables_through_load = {
            name: [
                row
                for row in rows
                if not name.endswith("_updates") or row[-1] <= load_no
            ]
            for name, rows in generate_dirty_tables(seed=7).items()
        }
        after = {
            customer: values
            for customer, *values in sql_rows(
                write_extract(tmp_path / f"through-{load_no}", **tables_through_load),
                "raw_to_gold_refresh",
                "SELECT group_key::BIGINT, order_count, revenue, coupons, label FROM result "
                "WHERE kpi_table = 'customer_kpis'",
            )
        }
        if before is not None:
            expected += [
                (load_no, customer, "removed", *[None] * 4)
                for customer in before.keys() - after.keys()
            ]
            expected += [
                (
                    load_no,
                    customer,
                    "changed" if customer in before else "added",
                    *values,
                )
                for customer, values in after.items()
                if values != before.get(customer)
            ]
        ingest(spark, messy_extract, tmp_path / "bronze", [load_no])
        if load_no == 1:
            with fail_once(monkeypatch, writing_to="/kpis/_"):
                update(load_no)
        update(load_no)
        assert to_multiset(kpis.read()) == to_multiset(
            (customer, *values) for customer, values in after.items()
        )
        before = after
    assert to_multiset(change_log.read()) == to_multiset(expected)


def test_revalidation_moves_orders_between_valid_and_quarantine_tables(spark, tmp_path):
    valid_times = [datetime(2024, 1, 1)] * 3
    null_times = [None] * 3
    tables = OrderQuarantine(spark, tmp_path / "valid", tmp_path / "quarantine")
    initial_orders = [
        (1, valid_times),
        (2, valid_times),
        (3, null_times),
        (4, null_times),
        (None, null_times),
    ]
    updates = [
        (2, null_times),
        (3, valid_times),
        (5, valid_times),
        (5, null_times),
        (None, null_times),
    ]
    tables.store(
        make_df(
            spark, ORDERS.schema, [(key, 1, 1, *times) for key, times in initial_orders]
        ),
        batch=0,
    )
    for _ in range(2):
        tables.revalidate(
            make_df(
                spark, ORDERS.schema, [(key, 1, 1, *times) for key, times in updates]
            ),
            batch=1,
        )
    assert to_multiset(tables.valid.read().select("id")) == to_multiset(zip([1, 3, 5]))
    assert to_multiset(tables.quarantine.read().select("id")) == to_multiset(
        zip([2, 4, 5, None, None])
    )


def test_partial_refresh_resumes_from_stored_layers(spark, messy_extract, tmp_path):
    namespace = new_namespace()
    zip_csv = export_zip_csv(spark, messy_extract)
    refresh = partial(
        refresh_warehouse, spark, messy_extract, zip_csv, tmp_path, namespace
    )
    assert_matches = partial(assert_matches_sql, extract_dir=messy_extract)

    def list_files(layer):
        return set(Path(tmp_path, layer).glob("*/rows-*/*"))

    warehouse = refresh(through_load=0)
    for dataset in (ADDRESSES, CUSTOMERS, ITEMS, ORDERS):
        assert_matches(
            warehouse.silver.read(dataset), build_statement(f"silver_{dataset.name}")
        )
    for dataset in (ADDRESSES, ORDERS):
        assert_matches(
            warehouse.silver.read_quarantine(dataset),
            build_statement(f"dlq_{dataset.name}"),
        )
    lines_df = warehouse.silver.read(ORDER_DETAILS)
    assert_matches(lines_df.drop("id"), build_statement("consolidated_lines"))
    assert lines_df.select("id").dropna().distinct().count() == lines_df.count()

    assert_matches(
        refresh(through_layer="silver").gold.all_kpis(),
        build_statement("raw_to_gold_run"),
    )
    assert_matches(spark.table(f"{namespace}.orders"), build_statement("upsert_orders"))

    upstream_files = list_files("bronze") | list_files("silver") | list_files("dlq")
    assert_matches(refresh().gold.all_kpis(), build_statement("raw_to_gold_refresh"))
    assert (
        list_files("bronze") | list_files("silver") | list_files("dlq")
        == upstream_files
    )
    assert to_multiset(
        warehouse.bronze.audit_log.read().groupBy("load_no").count()
    ) == to_multiset([(0, 5), (LOADS[-1], 10)])

    totals = to_multiset(warehouse.gold.control_totals())
    gold = build_gold(
        spark,
        warehouse.silver.tables.root,
        warehouse.gold.root,
        BusinessPolicy(base_tier="Any", upper_tiers=()),
    )
    assert to_multiset(gold.control_totals()) == totals
    assert to_multiset(
        gold["customer_kpis"].read().select("value_tier").distinct()
    ) == to_multiset([("Any",)])


def test_bronze_order_details_are_under_half_the_source_size(spark, tmp_path):
    lines_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id div 2 AS OrderId", "abs(xxhash64(id) % 50) AS ItemId"
    )
    lines_df.write.parquet(str(tmp_path / "source" / "orderDetails"))
    ingest(
        spark, str(tmp_path / "source"), tmp_path / "bronze", datasets=[ORDER_DETAILS]
    )

    def get_parquet_size(folder):
        return sum(
            file.stat().st_size for file in (tmp_path / folder).rglob("part-*.parquet")
        )

    stored_df = Bronze(spark, tmp_path / "bronze").read(ORDER_DETAILS)
    assert stored_df.count() == 200_000 and stored_df.exceptAll(lines_df).isEmpty()
    assert get_parquet_size("bronze") < get_parquet_size("source") / 2
