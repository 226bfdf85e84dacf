"""Check the reports against hand-calculated results and reconcile them with the KPIs.

All customer, address and order data is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.concurrency import run_concurrently
from ordermill.queries.registry import QUERIES
from tests.extracts import write_extract
from tests.support import to_multiset, run_cases_concurrently

BRONZE = "Bronze (<$1M)"
SILVER = "Silver ($1M - $2M)"
GOLD = "Gold ($2M - $3M)"


def date_from_offset(days: int) -> date:
    """Return the date the given number of days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days)


def make_order(
    order_id, customer_id=1, address_id=1, on=0, waits=0, travels=0
) -> tuple:
    offsets = [on, on + waits, None if travels is None else on + waits + travels]
    return (
        order_id,
        customer_id,
        address_id,
        *[
            None if n is None else datetime(2024, 1, 1, 12) + timedelta(n)
            for n in offsets
        ],
    )


def make_address(
    address_id, address_line="1 Elm St", city="Boston", state="Massachusetts"
) -> tuple:
    return address_id, address_line, city, state, "USA", date_from_offset(0)


def items(*prices) -> list[tuple]:
    return [
        (item_id, f"item {item_id}", None, price)
        for item_id, price in enumerate(prices, 1)
    ]


# Valid orders: 1 (VIP customer, shipped to a capital, $26), 2 ($10) and 3 (null customer, placed in March, $6).
# Order 4 ($20) is quarantined, and order 9 ($3) appears only in the order details.
SHOP_TABLES = {
    "raw_customers": [(1, "farm", "VIP", None), (2, "affiliate", "VIP", None)],
    "raw_addresses": [make_address(1), make_address(2, city="Ely", state="Nevada")],
    "raw_items": items(10.0, 3.0),
    "raw_orders": [
        make_order(1),
        make_order(2, 2, 2, on=9),
        make_order(3, None, 2, on=60),
        make_order(4, 7, travels=None),
    ],
    "raw_order_details": [
        (1, 1, 3),
        (1, 1, -1),
        (1, 2, 2),
        (2, 1, 1),
        (3, 2, 2),
        (4, 1, 2),
        (9, 2, 1),
        (2, 5, 1),
    ],
    "raw_zips": [
        ("02108", "Boston", "Massachusetts", None, "600"),
        ("02109", "Boston", "Massachusetts", None, "400"),
        ("89301", "Elko", "Nevada", None, "50"),
        ("97301", "Salem", "Oregon", None, "n/a"),
    ],
}

# Query name -> (input tables, complete expected output).
CASES = {
    "top_vip_customers": (SHOP_TABLES, [(1, 1, 1, 26, 5, BRONZE)]),
    "value_tier_summary": (SHOP_TABLES, [(BRONZE, 2, 3, 42, 5, 1.0)]),
    "coupon_effect": (
        SHOP_TABLES,
        [
            (2024, "Metropolitan", True, 1, 1, 26, 5, 21.0),
            (2024, "Regional", False, 2, 1, 16, 0, 8.0),
        ],
    ),
    "best_selling_items": (
        SHOP_TABLES,
        [
            ("revenue", 1, 1, "item 1", 5, 50),
            ("revenue", 2, 2, "item 2", 5, 15),
            ("units", 1, 1, "item 1", 5, 50),
            ("units", 2, 2, "item 2", 5, 15),
        ],
    ),
    "monthly_growth": (
        SHOP_TABLES,
        [
            ("2024-01", 2, 36, 36, None, None, None),
            ("2024-02", 0, 0, 36, -1.0, -1.0, None),
            ("2024-03", 1, 6, 42, None, None, None),
        ],
    ),
    "order_line_facts": (
        SHOP_TABLES,
        [
            (
                "2024-01",
                date_from_offset(0),
                1,
                1,
                "Metropolitan",
                "Massachusetts",
                1,
                "item 1",
                2,
                10,
                20,
            ),
            (
                "2024-01",
                date_from_offset(0),
                1,
                1,
                "Metropolitan",
                "Massachusetts",
                2,
                "item 2",
                2,
                3,
                6,
            ),
            (
                "2024-01",
                date_from_offset(9),
                2,
                2,
                "Regional",
                "Nevada",
                1,
                "item 1",
                1,
                10,
                10,
            ),
            (
                "2024-03",
                date_from_offset(60),
                3,
                None,
                "Regional",
                "Nevada",
                2,
                "item 2",
                2,
                3,
                6,
            ),
        ],
    ),
    "dashboard_totals": (
        SHOP_TABLES | {"raw_orders": [make_order(1), make_order(3, on=60)]},
        [
            (month, state, order_type, *totals)
            for month, *totals in [
                ("2024-01", 26, 4, 1, 1),
                ("2024-03", 6, 2, 1, 1),
                ("(all)", 32, 6, 2, 1),
            ]
            for state in ("Massachusetts", "(all)")
            for order_type in ("Metropolitan", "(all)")
        ],
    ),
    "top_items_by_state": (
        SHOP_TABLES,
        [
            ("Massachusetts", 1, 1, 20, 2, 20 / 26),
            ("Massachusetts", 2, 2, 6, 2, 6 / 26),
            ("Nevada", 1, 1, 10, 1, 10 / 16),
            ("Nevada", 2, 2, 6, 2, 6 / 16),
        ],
    ),
    "state_market_penetration": (
        SHOP_TABLES,
        [
            ("massachusetts", 1000, 1, 1, 100.0, 1),
            ("nevada", 50, 2, 1, 2000.0, 2),
            ("oregon", 0, 0, 0, None, None),
        ],
    ),
    "orphan_references": (
        SHOP_TABLES,
        [
            ("order_customer", None, 1),
            ("order_customer", 7, 1),
            ("line_order", 9, 1),
            ("line_item", 5, 1),
        ],
    ),
    "revenue_reconciliation": (
        SHOP_TABLES | {"raw_addresses": [make_address(1)] * 3},
        [
            ("counted", 3, 42),
            ("quarantined", 1, 20),
            ("unknown_order", 1, 3),
            ("counted_again", 1, 52),
        ],
    ),
    "dlq_reason_trends": (
        SHOP_TABLES
        | {"raw_addresses": [make_address(1), make_address(2, "Elm St", None)]},
        [
            ("orders", "2024-01", "no_delivery_time", 1, 3, 1 / 3),
            ("addresses", "2024-01", "no_house_number", 1, 2, 0.5),
            ("addresses", "2024-01", "no_city", 1, 2, 0.5),
        ],
    ),
    "dlq_address_impact": (
        SHOP_TABLES | {"raw_addresses": [make_address(1, "Elm St"), make_address(2)]},
        [(1, 1, date_from_offset(0), 26, 5)],
    ),
    "zip_match_coverage": (
        SHOP_TABLES
        | {
            "raw_addresses": [
                *SHOP_TABLES["raw_addresses"],
                make_address(3, city="ELKO.", state="nevada"),
            ]
        },
        [("Massachusetts", 1, 0, 0, 1, 0), ("Nevada", 2, 1, 1, 0, 1)],
    ),
    "duplicate_addresses": (
        {
            "raw_addresses": [
                make_address(5),
                make_address(5),
                make_address(3, "1, ELM  st."),
                make_address(4, "2 Elm St"),
            ]
        },
        [
            ("massachusetts", "boston", "elmst", 1, address_id, 3, 2)
            for address_id in (3, 5)
        ],
    ),
    "dlq_address_repairs": (
        {
            "raw_addresses": [
                make_address(1, line)
                for line in ("5 Große Straße", "12 日本通り", "41 Ga@listead St. #2")
            ]
        },
        [
            (1, "5 Große Straße", "bad_street_character", "5 Grosse Strasse"),
            (1, "12 日本通り", "bad_street_character", None),
            (1, "41 Ga@listead St. #2", "bad_street_character", "41 Galistead St. 2"),
        ],
    ),
    "tier_upgrade_dates": (
        {
            "raw_items": items(1.0),
            "raw_orders": [
                make_order(order_id, on=order_id) for order_id in (1, 2, 3, 4)
            ],
            "raw_order_details": [
                (1, 1, 999_999),
                (2, 1, 1),
                (3, 1, -5),
                (4, 1, 1_000_005),
            ],
        },
        [
            (1, SILVER, date_from_offset(2), 1_000_000, 2),
            (1, GOLD, date_from_offset(4), 2_000_000, 4),
        ],
    ),
    "cohort_retention": (
        {
            "raw_orders": [
                make_order(1),
                make_order(2, 2, on=30),
                make_order(3, 2, on=60),
                make_order(3, 2, on=61),
                make_order(4, 3, on=31),
            ]
        },
        [
            ("2024-01", 0, 2, 2, 1.0),
            ("2024-01", 2, 1, 2, 0.5),
            ("2024-02", 0, 1, 1, 1.0),
        ],
    ),
    "lapsing_customers": (
        {
            "raw_orders": [
                make_order(1, customer_id, on=offset)
                for customer_id, day_offsets in {
                    1: (0, 1, 2, 11),
                    2: (0, 1, 2, 12),
                    3: (0, 1, 2, 2),
                    4: (22,),
                }.items()
                for offset in day_offsets
            ]
        },
        [(1, 4, date_from_offset(11), 9, 11)],
    ),
    "item_abc_classes": (
        {
            "raw_items": items(50.0, 30.0, 15.0, 5.0, 0.0),
            "raw_order_details": [(1, item_id, 1) for item_id in range(1, 6)],
        },
        [(1, 50, 0.5, "A"), (2, 30, 0.8, "A"), (3, 15, 0.95, "B"), (4, 5, 1.0, "C")],
    ),
    "slow_moving_items": (
        {
            "raw_items": items(1.0, 1.0, 1.0),
            "raw_orders": [make_order(1), make_order(2, on=1), make_order(3, on=181)],
            "raw_order_details": [(1, 1, 1), (2, 2, 1), (3, 3, 1), (3, 3, -1)],
        },
        [(1, date_from_offset(0), 181, 1), (3, None, None, 0)],
    ),
    "item_monthly_demand": (
        SHOP_TABLES,
        [
            *[
                (1, "2024-01", 3, 3, None),
                (1, "2024-02", 0, 3, None),
                (1, "2024-03", 0, 3, None),
            ],
            *[
                (2, "2024-01", 2, 2, None),
                (2, "2024-02", 0, 2, None),
                (2, "2024-03", 2, 4, None),
            ],
            *[
                (5, "2024-01", 1, 1, None),
                (5, "2024-02", 0, 1, None),
                (5, "2024-03", 0, 1, None),
            ],
        ],
    ),
    "reorder_points": (
        {
            "raw_orders": [
                make_order(order_id, on=-age)
                for order_id, age in enumerate((0, 13, 14, 28, 363, 364))
            ],
            "raw_order_details": [
                (order_id, 1, units)
                for order_id, units in enumerate((4, 5, 7, 6, 2, 100))
            ],
        },
        [(1, 4, 24, 9, 6)],
    ),
    "price_change_impact": (
        SHOP_TABLES
        | {
            "item_updates": [
                (1, "item 1", None, 12.0, 1),
                (2, "renamed", None, 3.0, 1),
                (5, "new", None, 4.0, 2),
            ]
        },
        [(1, 10, 12, 5, 10), (5, None, 4, 1, 4)],
    ),
    "shipping_bottlenecks": (
        SHOP_TABLES
        | {
            "raw_orders": [make_order(1, travels=2)] * 11
            + [make_order(2, on=31, travels=3), make_order(3, on=60, travels=4)] * 5
        },
        [
            ("Massachusetts", "2024-01", 11, 2, 2, 2, False),
            ("Massachusetts", "2024-02", 5, 3, 3, 2, False),
            ("Massachusetts", "2024-03", 5, 4, 4, 2, True),
        ],
    ),
    "daily_order_backlog": (
        {"raw_orders": [make_order(1, waits=1, travels=2), make_order(2, on=1)]},
        [
            (date_from_offset(0), 1, 0, 0, 1, 0),
            (date_from_offset(1), 1, 2, 1, 0, 1),
            (date_from_offset(2), 0, 0, 0, 0, 1),
            (date_from_offset(3), 0, 0, 1, 0, 0),
        ],
    ),
    "customer_status_history": (
        {
            "raw_customers": [
                (1, "farm", "VIP", None),
                (1, "farm", None, None),
                (None, "farm", "VIP", None),
            ],
            "customer_updates": [
                (1, customer_type, status, None, None, load_no)
                for customer_type, status, load_no in [
                    ("farm", None, 1),
                    ("a", "b", 2),
                    ("c", "d", 2),
                    ("farm", "VIP", 3),
                ]
            ],
        },
        [
            (1, "farm", "VIP", "VIP", 0, 1),
            (1, "farm", None, None, 0, 3),
            (1, "farm", "VIP", "VIP", 3, None),
        ],
    ),
    # Day 380 is 15 January 2025, the date of load 1.
    "coupons_as_of_order": (
        SHOP_TABLES
        | {
            "raw_orders": [
                make_order(1, on=379),
                make_order(2, on=380),
                make_order(3, 3),
            ],
            "customer_updates": [
                (1, "farm", "regular", None, None, 1),
                (3, "farm", "vip", None, None, 2),
            ],
        },
        [
            (1, 1, date_from_offset(379), "Metropolitan", 5, 0),
            (2, 1, date_from_offset(380), "Metropolitan", 0, 0),
            (3, 3, date_from_offset(0), "Metropolitan", 5, 5),
        ],
    ),
    "purchase_plan": (
        {
            "supplier_offers": [
                (1, 8, 0),
                (1, None, 6),
                (1, 9, 6),
                (1, 2, 7),
                (2, 1, 3),
                (3, 1, None),
            ],
            "stock_levels": [
                (1, 1, 4, 1),
                (1, 1, 4, 1),
                (2, 1, 1, None),
                (1, 2, -2, 0),
            ],
            "raw_orders": [
                make_order(1, on=2),
                make_order(2, on=19),
                make_order(3, on=20),
                make_order(4, on=-360),
            ],
            "raw_order_details": [(1, 1, 5), (2, 1, 4), (3, 1, 100), (4, 1, 7)],
        },
        [(1, 9, 6, 5, 1, 9, 3, 6), (2, 1, 3, -2, 0, 0, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def rows_of(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by-hand")

    def run_report(name):
        return to_multiset(
            QUERIES[name](spark, write_extract(base_dir / name, **CASES[name][0]))
        )

    yield from run_cases_concurrently(request, run_report)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(rows_of, name):
    assert rows_of(name=name) == to_multiset(CASES[name][1])


def test_column_profile_distinguishes_nulls_blanks_and_case_variants(spark, tmp_path):
    customers = [
        (1, customer_type, None, None)
        for customer_type in ("farm", "farm", "Farm", "", "  ", "\t", None)
    ]
    profile = QUERIES["raw_column_profile"](
        spark, write_extract(tmp_path, raw_customers=customers)
    )
    expected = [
        ("raw_customers", "type", 7, 1, 2, 5, 2),
        ("raw_customers", "status", 7, 7, 0, 0, 0),
    ]
    assert to_multiset(
        profile.filter(col("column_name").isin("type", "status"))
    ) == to_multiset(expected)


def test_revenue_reports_reconcile_with_kpis(spark, messy_extract):
    valid_order_reports = [
        ("customer_kpis", "total_lifetime_value", "true"),
        ("monthly_kpis", "total_monthly_revenue", "true"),
        ("value_tier_summary", "revenue", "true"),
        ("coupon_effect", "revenue", "true"),
        ("monthly_growth", "revenue", "true"),
        ("order_line_facts", "line_revenue", "true"),
        (
            "dashboard_totals",
            "revenue",
            "order_month = '(all)' AND state = '(all)' AND order_type <> '(all)'",
        ),
        ("revenue_reconciliation", "revenue", "bucket LIKE 'counted%'"),
    ]
    all_line_reports = [
        ("product_kpis", "total_item_revenue", "true"),
        ("revenue_reconciliation", "revenue", "bucket <> 'counted_again'"),
    ]

    def sum_revenue(name, column, condition):
        return (
            QUERIES[name](spark, messy_extract)
            .filter(condition)
            .agg(F.sum(column))
            .first()[0]
        )

    for reports in (valid_order_reports, all_line_reports):
        assert (
            len(
                set(
                    run_concurrently(
                        spark, [partial(sum_revenue, *report) for report in reports]
                    )
                )
            )
            == 1
        )
