"""Check incremental and dry-run keyed upserts against a pure Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, lit

from ordermill.operators import joins
from ordermill.operators.conform import IncompatibleSchemaError
from ordermill.operators.loads import LoadHistory, get_current_source_state
from ordermill.operators.reconcile import compare_counts, compare_rows
from ordermill.operators.upsert import Upsert
from ordermill.plans.bronze import IncrementalTable, LoadReport
from tests.support import to_multiset, make_df

ROW_SCHEMA = "id bigint, name string"


def reference_upsert(existing: list[tuple], load: list[tuple]) -> list[tuple] | None:
    """Return the rows after upserting a load, or None if the load has multiple rows for an existing key."""
    existing_keys = {key for key, _ in existing if key is not None}
    if any(
        count > 1 and key in existing_keys
        for key, count in Counter(key for key, _ in load).items()
    ):
        return None
    updates = {key: name for key, name in load if key in existing_keys}
    return [(key, updates.get(key, name)) for key, name in existing] + [
        row for row in load if row[0] not in existing_keys
    ]


def test_upsert_merges_rows_rejects_conflicts_and_skips_processed_loads(
    spark, tmp_path
):
    table = IncrementalTable(spark, tmp_path, ["id"])
    first_load = [
        (1, "kept"),
        (2, "old"),
        (3, "twin a"),
        (3, "twin b"),
        (None, "no key"),
    ]
    second_load = [(2, None), (3, "both"), (4, "new a"), (4, "new b"), (None, "no key")]
    assert table.upsert(make_df(spark, ROW_SCHEMA, first_load), 0) == LoadReport(
        0, "created"
    )
    assert table.upsert(make_df(spark, ROW_SCHEMA, second_load), 1) == LoadReport(
        1, "merged", rows_updated=3, rows_inserted=3
    )
    expected = to_multiset(
        [
            (1, "kept"),
            (2, None),
            *[(3, "both")] * 2,
            (4, "new a"),
            (4, "new b"),
            *[(None, "no key")] * 2,
        ]
    )
    assert to_multiset(table.rows.read()) == expected

    ambiguous_df = make_df(
        spark, ROW_SCHEMA, [(4, "x"), (4, "x"), (4, None), (5, "harmless")]
    )
    assert table.upsert(ambiguous_df, 2).outcome == "refused"
    assert to_multiset(table.conflicts.read()) == to_multiset([(2, 4, 3, 2, 2)])
    assert table.upsert(make_df(spark, ROW_SCHEMA, second_load), 1) is None
    assert table.upsert(make_df(spark, ROW_SCHEMA, [(5, "too late")]), 2) is None
    assert to_multiset(table.rows.read()) == expected


def test_composite_keys_match_only_when_all_columns_are_equal_and_non_null(
    spark, tmp_path
):
    schema = "shop string, id int, name string"
    table = IncrementalTable(spark, tmp_path, ["shop", "id"])
    table.upsert(
        make_df(spark, schema, [("a", 1, "old"), ("b", 1, "old"), (None, 1, "old")]), 0
    )
    table.upsert(
        make_df(
            spark, f"{schema}, ignored int", [("a", 1, "new", 0), (None, 1, "new", 0)]
        ),
        1,
    )
    assert to_multiset(table.rows.read()) == to_multiset(
        [("a", 1, "new"), ("b", 1, "old"), (None, 1, "old"), (None, 1, "new")]
    )
    with pytest.raises(IncompatibleSchemaError, match="lacks"):
        table.upsert(make_df(spark, "shop string, id int", []), 2)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_load_histories_match_reference(spark, tmp_path, seed):
    rng = random.Random(seed)
    loads = [
        [(rng.choice([None, *range(14)]), rng.choice("ab")) for _ in range(6)]
        for _ in range(6)
    ]
    table = IncrementalTable(spark, tmp_path, ["id"])
    expected = []
    rejected_loads = []
    for load_no, load in enumerate(loads):
        table.upsert(make_df(spark, ROW_SCHEMA, load), load_no)
        if (merged := reference_upsert(expected, load)) is None:
            rejected_loads.append(load_no)
        else:
            expected = merged
    assert 0 < len(rejected_loads) < 5
    assert to_multiset(table.rows.read()) == to_multiset(expected)

    loads_df = make_df(
        spark,
        f"{ROW_SCHEMA}, load_no int",
        [(*row, i) for i, load in enumerate(loads) for row in load],
    )
    dry_run = LoadHistory(loads_df, ["id"])
    assert dry_run.refused_loads == rejected_loads
    assert to_multiset(dry_run.final_rows().drop("load_no")) == to_multiset(expected)
    assert to_multiset(dry_run.conflicts()) == to_multiset(table.conflicts.read())


def test_source_state_uses_latest_load_per_key(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 2),
        (1, "c", 2),
        (2, "d", 0),
        (None, "e", 0),
        (None, "f", 1),
    ]
    state = get_current_source_state(
        make_df(spark, f"{ROW_SCHEMA}, load_no int", rows), ["id"]
    )
    assert to_multiset(state) == to_multiset(row[:2] for row in rows[1:])


@pytest.mark.parametrize(
    ("source", "target", "status"),
    [
        (0, 0, "SUCCESS (100% Match)"),
        (3, 2, "WARNING (Data Loss)"),
        (2, 3, "WARNING (Data Duplication)"),
    ],
)
def test_compare_counts_reports_status(spark, source, target, status):
    result = compare_counts(spark.range(source), spark.range(target))
    assert to_multiset(result) == to_multiset(
        [(source, target, source - target, status)]
    )


def test_compare_rows_detects_mismatches_when_counts_are_equal(spark):
    source = make_df(
        spark, ROW_SCHEMA, [(1, None), (2, "new"), (3, "x"), (4, "lost"), (None, "a")]
    )
    target = make_df(
        spark, ROW_SCHEMA, [(1, None), (2, "old"), (3, "x"), (3, "x"), (None, "b")]
    )
    mismatches = compare_rows(source, target, ["id"])
    assert to_multiset(mismatches) == to_multiset(
        [(2, "stale", 1, 1), (3, "copies", 1, 2), (4, "missing", 1, 0)]
    )


@pytest.mark.parametrize("is_full_export", [False, True])
def test_merge_is_correct_despite_key_filter_false_positives(
    shuffling_spark, monkeypatch, is_full_export
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    existing = [(key, "old") for key in [*range(120), 5, 5, 100, 100, None]]
    load = [(key, "new") for key in [*range(60, 140), 130, None]]
    with Upsert(
        *[make_df(shuffling_spark, ROW_SCHEMA, rows) for rows in (existing, load)],
        ["id"],
        is_full_export,
    ) as upsert:
        assert upsert.counts() == (0, 62, 22, 82)
        assert to_multiset(upsert.merged_rows()) == to_multiset(
            reference_upsert(existing, load)
        )


@pytest.mark.parametrize("is_full_export", [False, True])
def test_merge_avoids_shuffling_most_rows(rigid_spark, tmp_path, is_full_export):
    df = rigid_spark.range(0, 2000, 1, 1).withColumn("name", lit("a"))
    table = IncrementalTable(rigid_spark, tmp_path, ["id"])
    table.upsert_export(df, "monday")
    if is_full_export:
        table.upsert_export(df.filter("id >= 20"), "tuesday")
    else:
        table.upsert(df.filter("id < 20"), 1)
    # A shuffle would spread the rows of the single input file across many output files.
    rows_per_file = [
        count
        for _, count in table.rows.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) >= 1950


def test_anti_join_handles_narrower_key_type_and_null_keys(spark):
    df = make_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
    keys_df = make_df(spark, "id int", [(1,), (1,), (None,)])
    assert to_multiset(joins.anti_join(df, keys_df)) == to_multiset(
        [(2, "b"), (None, "c")]
    )
    assert to_multiset(joins.anti_join(df, keys_df, nulls_match=True)) == to_multiset(
        [(2, "b")]
    )
