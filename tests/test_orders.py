"""Test order validation, business rules and KPIs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ordermill.functions.business import value_tier
from ordermill.functions.dates import hours_between
from ordermill.policy import BusinessPolicy
from ordermill.sources.extract import CUSTOMERS, ITEMS, ORDERS
from ordermill.transforms.customers import conform_customers
from ordermill.transforms.items import conform_items
from ordermill.transforms.orders import (
    ORDER_RULES,
    conform_orders,
    enrich_orders,
    route_orders,
)
from ordermill.transforms.views import SalesViews
from tests.extracts import write_extract
from tests.support import to_multiset, make_df

ONE, TWO, THREE = (datetime(2024, 1, day) for day in (1, 2, 3))


def test_chronology_rules_report_all_reject_reasons(spark):
    cases = [
        ((ONE, ONE, ONE), None),
        ((TWO, ONE, THREE), "dispatch_before_creation"),
        ((ONE, THREE, TWO), "delivery_before_dispatch"),
        ((THREE, TWO, ONE), "dispatch_before_creation,delivery_before_dispatch"),
        ((THREE, None, ONE), "no_dispatch_time"),
        ((ONE, TWO, None), "no_delivery_time"),
        ((None, TWO, THREE), "no_creation_time"),
        ((None, None, None), "no_creation_time,no_dispatch_time,no_delivery_time"),
    ]
    raw_df = make_df(
        spark,
        ORDERS.schema,
        [(order_id, 1, 1, *times) for order_id, (times, _) in enumerate(cases)],
    )
    validated_df = ORDER_RULES.judged(conform_orders(raw_df))
    assert to_multiset(validated_df.select("id", "reject_reasons")) == to_multiset(
        (order_id, case[1]) for order_id, case in enumerate(cases)
    )


def test_string_columns_are_cast_and_unparseable_timestamps_are_quarantined(spark):
    schema = "id string, customerId int, addressId string, createdOn string, deliveryDate string, deliveredOn string"
    rows = [
        ("7", 1, "x", "2024-01-01", "2024-01-02 00:00:00", "2024-01-03"),
        ("8", 1, "2", "soon", "", "2024-01-03"),
    ]
    orders_df = conform_orders(make_df(spark, schema, rows))
    assert to_multiset(ORDER_RULES.accepted(orders_df)) == to_multiset(
        [(7, 1, None, date(2024, 1, 1), TWO, THREE, ONE)]
    )
    assert (
        ORDER_RULES.rejected(orders_df).first().reject_reasons
        == "no_creation_time,no_dispatch_time"
    )


@pytest.mark.parametrize(
    ("policy", "coupons"),
    [
        (BusinessPolicy(), [5, 0, 0, 0, 5, 0, 0, 0]),
        (
            BusinessPolicy(metropolitan_cities=("dallas",), vip_coupon=9),
            [0, 9, 0, 0, 0, 0, 0, 0],
        ),
    ],
)
def test_coupon_applies_only_to_metropolitan_orders_from_non_affiliate_vips(
    spark, policy, coupons
):
    cases = [
        ("individual", "VIP", "Boston"),
        ("individual", "vip", "Dallas"),
        ("Affiliate Partner", "VIP", "Boston"),
        ("non-affiliate", "VIP", "Boston"),
        (None, "vIp", "St Paul"),
        ("farm", "VIP ", "Boston"),
        ("farm", None, "Boston"),
        ("farm", "VIP", None),
    ]
    customer_rows = [(n, *case[:2], None) for n, case in enumerate(cases)]
    customers_df = conform_customers(make_df(spark, CUSTOMERS.schema, customer_rows))
    addresses_df = make_df(
        spark,
        "id bigint, city string",
        [(n, case[2]) for n, case in enumerate(cases) if case[2]],
    )
    orders_df = make_df(
        spark, ORDERS.schema, [(n, n, n, ONE, TWO, THREE) for n in range(len(cases))]
    )
    valid_df, _ = route_orders(
        enrich_orders(conform_orders(orders_df), addresses_df, customers_df, policy)
    )
    assert to_multiset(valid_df.select("id", "coupon_amount")) == to_multiset(
        enumerate(coupons)
    )


def test_prices_are_rounded_half_away_from_zero_or_become_null(spark):
    prices = {1.005: "1.01", -1.005: "-1.01", 0.0: "0", 99999999.994: "99999999.99"}
    invalid_prices = [99999999.995, float("nan"), float("-inf"), None]
    items_df = conform_items(
        make_df(
            spark,
            ITEMS.schema,
            [(1, None, None, price) for price in [*prices, *invalid_prices]],
        )
    )
    assert to_multiset(items_df.select("price")) == to_multiset(
        [(Decimal(price),) for price in prices.values()] + [(None,)] * 4
    )


def test_tier_bounds_are_inclusive(spark):
    tiers = {
        None: "Bronze",
        "999999.99": "Bronze",
        "1000000": "Silver",
        "2000000": "Gold",
        "3000000": "Platinum",
    }
    df = make_df(
        spark,
        "value decimal(38,2), tier string",
        [(v and Decimal(v), tier) for v, tier in tiers.items()],
    )
    assert df.filter(~value_tier(col("value")).startswith(col("tier"))).isEmpty()


def test_hours_between_ignores_daylight_saving_time(spark):
    dst_transition_rows = [(datetime(2024, 3, 10, 1, 0), datetime(2024, 3, 10, 2, 30))]
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", dst_transition_rows)
    assert df.select(hours_between("start", "end")).first()[0] == 1.5


def test_kpis_on_small_extract(spark, tmp_path):
    february = datetime(2024, 2, 1, 23, 59)
    extract = write_extract(
        tmp_path,
        raw_customers=[(7, "farm", "VIP", None)],
        raw_addresses=[(1, "1 a", "Salt Lake City", "Utah", None, None)],
        raw_items=[(1, "Bean", None, 2.5), (2, "Pea", None, 10.0)],
        raw_order_details=[(1, 1, 1), (1, 1, 3), (1, 2, 1), (2, 9, 5), (3, 2, 2)],
        raw_orders=[
            (1, 7, 1, ONE, TWO, THREE),
            (2, 8, 1, february, february, datetime(2024, 2, 3, 0, 1)),
            (3, 7, 1, THREE, TWO, ONE),
        ],
    )
    views = SalesViews.of_extract(spark, extract)
    assert to_multiset(views.order_details) == to_multiset(
        [(1, 1, 4), (1, 2, 1), (2, 9, 5), (3, 2, 2)]
    )
    assert to_multiset(views.order_revenue) == to_multiset([(1, 20), (3, 20)])
    assert to_multiset(views.customer_kpis) == to_multiset(
        [(7, 1, 20, 5, "Bronze (<$1M)"), (8, 1, None, 0, "Bronze (<$1M)")]
    )
    assert to_multiset(views.regional_kpis) == to_multiset([("Utah", 2, 1.5)])
    assert to_multiset(views.product_kpis) == to_multiset(
        [(1, "Bean", 4, 10, 1), (2, "Pea", 3, 30, 2)]
    )
    assert to_multiset(views.monthly_kpis) == to_multiset(
        [("2024-01", 1, 20, 5), ("2024-02", 1, None, 0)]
    )
