"""Compare registered queries with their reference SQL on sample, messy and empty extracts."""

from __future__ import annotations

import pytest

from ordermill.queries.registry import QUERIES
from ordermill.queries.statements import build_statement, list_statement_names
from tests.support import assert_matches_sql, run_cases_concurrently

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def compare_with_sql(
    request, spark, shuffling_spark, small_extract, messy_extract, empty_extract
):
    inputs = {
        "small": (spark, small_extract),
        "messy": (shuffling_spark, messy_extract),
        "empty": (spark, empty_extract),
    }

    def check_query(name, extract):
        session, extract_dir = inputs[extract]
        assert_matches_sql(
            QUERIES[name](session, extract_dir), build_statement(name), extract_dir
        )

    yield from run_cases_concurrently(request, check_query)


@pytest.fixture(scope="module")
def run_without_rows(request, spark, empty_extract):
    yield from run_cases_concurrently(
        request, lambda name: QUERIES[name](spark, empty_extract).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("extract", ["small", "messy", "empty"])
def test_query_matches_reference_sql(compare_with_sql, name, extract):
    compare_with_sql(name=name, extract=extract)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_extract(run_without_rows, name):
    expected_count = 5 if name == "audit_completeness" else 0
    assert len(run_without_rows(name=name)) == expected_count
