"""Test approximate reports and samples against exact results."""

from __future__ import annotations

import math

import pytest

from ordermill.queries.customers import approx_active_customers
from ordermill.queries.items import approx_product_reach
from ordermill.queries.logistics import approx_delivery_percentiles
from ordermill.queries.quality import dlq_review_sample
from tests.support import to_multiset, sql_rows


@pytest.fixture(params=["medium_extract", "messy_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact):
    """Assert that keys and exact counts match and that estimates are within tolerance.

    Each row holds a key, an exact count and two estimates. Every estimate must be within 15% of the exact value,
    and at least 95% of them within 5%. Small counts get an absolute tolerance of 3 and 2, respectively.
    """
    estimated, exact = sorted(estimated.collect()), sorted(exact)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for col_idx in (2, 3):
        errors = [
            (abs(actual[col_idx] - expected[col_idx]), expected[col_idx])
            for actual, expected in zip(estimated, exact)
        ]
        assert all(error <= max(0.15 * expected, 3) for error, expected in errors)
        assert sum(
            error <= max(0.05 * expected, 2) for error, expected in errors
        ) >= 0.95 * len(errors)


def test_product_reach(spark, extract):
    exact_sql = """
        SELECT ItemId, any_value(lines), count(DISTINCT OrderId), count(DISTINCT customer_id)
        FROM (SELECT *, count(*) OVER (PARTITION BY ItemId) AS lines FROM raw_order_details WHERE ItemId IS NOT NULL)
        LEFT JOIN result ON id = OrderId
        GROUP BY ItemId
    """
    assert_counts_are_close(
        approx_product_reach(spark, extract),
        sql_rows(extract, "conform_orders", exact_sql),
    )


def test_active_customers(spark, extract):
    exact_sql = """
        SELECT today, count(*) FILTER (order_date = today),
               count(DISTINCT customer_id) FILTER (order_date > today - 30), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT order_date AS today FROM result) JOIN result ON order_date BETWEEN today - 364 AND today
        GROUP BY today
    """
    assert_counts_are_close(
        approx_active_customers(spark, extract),
        sql_rows(extract, "valid_orders", exact_sql),
    )


def test_delivery_percentiles(spark, extract):
    hours_by_state = dict(
        sql_rows(
            extract,
            "shipments",
            "SELECT state, list_sort(list(delivery_hours)) FROM result GROUP BY 1",
        )
    )
    rows = approx_delivery_percentiles(spark, extract).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (state, len(hours)) for state, hours in hours_by_state.items()
    )
    for state, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                hours_by_state[state][min_rank - 1] - 1e-6
                <= estimate
                <= hours_by_state[state][max_rank - 1] + 1e-6
            )


def test_samples_up_to_twenty_quarantined_rows_per_reject_reason(spark, extract):
    quarantined = sql_rows(
        extract, "dlq_addresses", "SELECT reject_reasons, id, addressline FROM result"
    )
    sample = dlq_review_sample(spark, extract).collect()
    group_sizes = to_multiset(row[:1] for row in quarantined)
    expected = [
        (reasons, n + 1, size)
        for (reasons,), size in group_sizes.items()
        for n in range(min(size, 20))
    ]
    assert to_multiset(row[:3] for row in sample) == to_multiset(expected)
    assert to_multiset(
        (row.reject_reasons, row.id, row.addressline) for row in sample
    ) <= to_multiset(quarantined)
