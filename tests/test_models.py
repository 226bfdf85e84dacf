"""Model tests: output rows, performance against baselines on held-out data, and data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest

from ordermill.concurrency import run_concurrently
from ordermill.models.demand import forecast_demand
from ordermill.models.recommendations import build_preference_vectors
from ordermill.models.snapshots import build_customer_snapshots
from ordermill.queries import models
from ordermill.queries.registry import QUERIES
from tests.extracts import generate_dirty_tables, write_extract
from tests.support import to_multiset, make_df, sql_rows

PREDICTIVE_QUERIES = [
    "churn_prediction",
    "customer_value_forecast",
    "demand_forecast",
    "delivery_time_prediction",
    "item_recommendations",
]

# For each model with a prediction in its last column: a base statement and SQL over it for the other columns.
KNOWN_COLUMNS = {
    "churn_prediction": (
        "valid_orders",
        """SELECT customer_id, min(age) FILTER (age > 0) AS silent, count(*) FILTER (age BETWEEN -179 AND 0) = 0
           FROM (SELECT *, DATE '2024-07-01' - order_date AS age FROM result WHERE customer_id IS NOT NULL)
           GROUP BY customer_id HAVING silent <= 365""",
    ),
    "customer_value_forecast": (
        "order_revenue",
        """SELECT customerId, coalesce(sum(order_revenue) FILTER (year(createdOn) = 2023), 0),
                  coalesce(sum(order_revenue) FILTER (year(createdOn) = 2024), 0)
           FROM raw_orders LEFT JOIN result ON order_id = id
           WHERE createdOn <= deliveryDate AND deliveryDate <= deliveredOn AND customerId IS NOT NULL
           GROUP BY customerId HAVING min(year(createdOn)) < 2024""",
    ),
    "demand_forecast": (
        "item_monthly_demand",
        """SELECT item_id, order_month, units, coalesce(units_year_ago, 0) FROM result
           QUALIFY min(order_month) OVER (PARTITION BY item_id) < '2024-07'
               AND order_month BETWEEN '2024-07' AND '2024-12'""",
    ),
    "delivery_time_prediction": (
        "valid_orders",
        """SELECT id, dispatch_time, date_diff('microsecond', dispatch_time, delivery_time) / 3600e6 FROM result
           WHERE dispatch_time >= '2024-07-01'""",
    ),
}

PURCHASES_SQL = """
    SELECT DISTINCT customerId, item_id, year(createdOn) < 2024 FROM result JOIN raw_orders ON id = order_id
    WHERE createdOn <= deliveryDate AND deliveryDate <= deliveredOn AND customerId IS NOT NULL
"""


@pytest.fixture(scope="module")
def extracts(medium_extract, messy_extract):
    return {"medium": medium_extract, "messy": messy_extract}


@pytest.fixture(scope="module")
def results(spark, extracts):
    """Run every model on both extracts and return the rows keyed by (model, extract)."""
    runs = [
        (name, extract)
        for name in (*PREDICTIVE_QUERIES, "customer_segments")
        for extract in extracts
    ]
    return dict(
        zip(
            runs,
            run_concurrently(
                spark,
                [
                    partial(rows_of, spark, name, extracts[extract])
                    for name, extract in runs
                ],
            ),
        )
    )


def rows_of(spark, name, extract_dir):
    return QUERIES[name](spark, extract_dir).collect()


def columns(rows, *names):
    return [np.array([float(row[name]) for row in rows]) for name in names]


def split_purchases_at_cutoff(extract_dir):
    past, future = defaultdict(set), defaultdict(set)
    for customer, item, is_past in sql_rows(extract_dir, "purchases", PURCHASES_SQL):
        (past if is_past else future)[customer].add(item)
    return past, future


def delay_delivery_from_cutoff(cutoff, order):
    """Add nine days to a delivery time at or after the cutoff, unless that could make an invalid order valid."""
    *other_fields, dispatched, delivered = order
    should_delay = dispatched and delivered and delivered >= max(cutoff, dispatched)
    return (
        (*other_fields, dispatched, delivered + timedelta(9)) if should_delay else order
    )


def roc_auc(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize("extract", ["medium", "messy"])
@pytest.mark.parametrize("name", KNOWN_COLUMNS)
def test_every_row_has_finite_prediction(results, extracts, name, extract):
    rows = results[name, extract]
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        sql_rows(extracts[extract], *KNOWN_COLUMNS[name])
    )
    assert all(0 <= row[-1] < float("inf") for row in rows)


def test_churn_beats_recency_baseline_and_is_calibrated(results):
    rows = results["churn_prediction", "medium"]
    recency_days, churned, probability = columns(
        rows, "days_silent", "churned", "churn_probability"
    )
    assert roc_auc(probability, churned) > roc_auc(recency_days, churned) + 0.02
    assert probability.max() <= 1
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_value_forecast_beats_prior_year_baseline(results):
    amounts = columns(
        results["customer_value_forecast", "medium"],
        "revenue_2023",
        "revenue_2024",
        "predicted_revenue",
    )
    last_year, actual, predicted = np.log1p(np.maximum(amounts, 0))
    assert np.mean((predicted - actual) ** 2) < 0.8 * np.mean((last_year - actual) ** 2)


def test_demand_forecast_beats_prior_year_baseline(results):
    rows = results["demand_forecast", "medium"]
    actual, last_year, forecast = columns(
        rows, "actual_units", "units_year_ago", "forecast_units"
    )
    assert np.abs(forecast - actual).sum() < np.abs(last_year - actual).sum()
    assert 0.7 < forecast.sum() / actual.sum() < 1.4


def test_demand_forecast_is_robust_to_single_outlier(spark):
    constant_demand = {
        (item, month): 100 for item in range(5) for month in range(2021 * 12, 2024 * 12)
    }
    history = {**constant_demand, (0, 2023 * 12 + 8): 10**9}
    units_df = make_df(
        spark,
        "item_id bigint, month int, units bigint",
        [(*key, units) for key, units in history.items()],
    )
    forecasts = forecast_demand(units_df, date(2024, 1, 1)).collect()
    assert [row.forecast_units for row in forecasts] == pytest.approx(
        [100] * 30, rel=0.05
    )


def test_demand_forecast_uses_full_history(spark):
    july_units = {2018: 160, 2019: 160, 2020: 160, 2021: 160, 2022: 100, 2023: 100}
    history = [
        (1, 12 * year + month, 80 + 40 * (month % 2))
        for year in july_units
        for month in range(12)
        if month != 6
    ]
    history += [(1, 12 * year + 6, units) for year, units in july_units.items()]
    forecast_df = forecast_demand(
        make_df(spark, "item_id bigint, month int, units bigint", history),
        date(2024, 1, 1),
        12,
    )
    assert forecast_df.filter(
        "forecast_month = '2024-07'"
    ).first().forecast_units == pytest.approx(160)


def test_customers_have_yearly_snapshots_since_first_order(spark):
    orders = [
        (1, date(2018, 3, 1), 5),
        (1, date(2024, 8, 1), 5),
        (2, date(2023, 8, 1), 5),
        (3, date(2025, 1, 1), 5),
    ]
    orders_df = make_df(
        spark, "customer_id bigint, order_date date, order_revenue bigint", orders
    )
    snapshots_df = build_customer_snapshots(orders_df, date(2024, 7, 1)).select(
        "customer_id", "years_back"
    )
    assert to_multiset(snapshots_df) == to_multiset(
        [*[(1, years) for years in range(7)], (2, 0)]
    )


def test_item_feature_indices_do_not_collide(spark):
    purchases_df = spark.range(40_000).selectExpr(
        "id % 2 AS customer_id", "id * 7919 AS item_id"
    )
    first, second = (
        set(row.features.indices)
        for row in build_preference_vectors(purchases_df).collect()
    )
    assert len(first) == len(second) == 20_000 and not first & second


def test_delivery_predictions_beat_median_baseline(results, medium_extract):
    median_query = """SELECT median(date_diff('second', dispatch_time, delivery_time)) / 3600 FROM result
                      WHERE delivery_time < '2024-07-01'"""
    [(median,)] = sql_rows(medium_extract, "valid_orders", median_query)
    actual, predicted = columns(
        results["delivery_time_prediction", "medium"], "actual_hours", "predicted_hours"
    )
    assert np.abs(predicted - actual).mean() < 0.75 * np.abs(median - actual).mean()


@pytest.mark.parametrize("extract", ["medium", "messy"])
def test_recommends_up_to_ten_unpurchased_items_per_customer(
    results, extracts, extract
):
    past, _ = split_purchases_at_cutoff(extracts[extract])
    sold_items = set().union(*past.values())
    recommendations = defaultdict(list)
    for row in sorted(results["item_recommendations", extract]):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= past.keys()
    for customer, purchased in past.items():
        rows, eligible = recommendations[customer], sold_items - purchased
        assert [row.item_rank for row in rows] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({row.item_id for row in rows} & eligible) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(results, medium_extract):
    past, future = split_purchases_at_cutoff(medium_extract)
    buyer_counts = Counter(item for items in past.values() for item in items)
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        customer: [item for item in popular if item not in purchased][:10]
        for customer, purchased in past.items()
    }
    baseline_hits = sum(
        len(future[customer].intersection(items))
        for customer, items in baseline.items()
    )
    hits = sum(
        row.item_id in future[row.customer_id]
        for row in results["item_recommendations", "medium"]
    )
    assert hits > 1.15 * baseline_hits


def test_segments_converge_with_lower_inertia_than_spend_quintiles(
    results, medium_extract
):
    rows = sorted(results["customer_segments", "medium"])
    rfm_rows = sorted(sql_rows(medium_extract, "customer_rfm"))
    assert [row[:4] for row in rows] == [row[:4] for row in rfm_rows]
    points = np.log1p(
        np.maximum(columns(rows, "recency_days", "frequency", "monetary"), 0)
    ).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert np.mean(assigned_distances == nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        < compute_squared_distances(np.array([row[-1] - 1 for row in rfm_rows]))[
            0
        ].sum()
    )


@pytest.mark.parametrize("name", PREDICTIVE_QUERIES)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, results, tmp_path, name
):
    starts_in_january = name in ("customer_value_forecast", "item_recommendations")
    cutoff = datetime(2024, 1 if starts_in_january else 7, 1)
    tables = generate_dirty_tables(seed=7)
    if name == "delivery_time_prediction":
        tables["raw_orders"] = [
            delay_delivery_from_cutoff(cutoff, row)
            for row in reversed(tables["raw_orders"])
        ]
    else:
        tables["raw_orders"] = [
            row
            for row in reversed(tables["raw_orders"])
            if not row[3] or row[3] < cutoff
        ]

    def drop_labels(rows):
        label_columns = {"churned", "revenue_2024", "actual_units", "actual_hours"}
        return to_multiset(
            [
                value
                for column, value in row.asDict().items()
                if column not in label_columns
            ]
            for row in rows
        )

    assert drop_labels(
        rows_of(spark, name, write_extract(tmp_path, **tables))
    ) == drop_labels(results[name, "messy"])


def test_models_handle_single_customer_with_one_day_of_history(spark, tmp_path):
    orders = [
        (n, 1, 1, *[datetime(year, 12, 31)] * 3) for n, year in enumerate((2023, 2024))
    ]
    extract = write_extract(
        tmp_path,
        raw_orders=orders,
        raw_order_details=[(0, 1, 1)],
        raw_items=[(1, "Pea", "", 2.0)],
    )
    expected_counts = dict(
        zip(PREDICTIVE_QUERIES, (1, 1, 6, 1, 0)),
        customer_segments=1,
        order_anomaly_scores=2,
    )
    outputs = run_concurrently(
        spark, [partial(rows_of, spark, name, extract) for name in expected_counts]
    )
    assert [len(rows) for rows in outputs] == list(expected_counts.values())
    assert all(0 <= row[-1] < float("inf") for rows in outputs for row in rows)


def test_churn_handles_single_class_training_data(spark, tmp_path):
    orders = [
        (n, n, 1, *[datetime(year, 6, 1)] * 3)
        for n, year in enumerate((2023, 2023, 2024))
    ]
    [row] = models.churn_prediction(
        spark, write_extract(tmp_path, raw_orders=orders), date(2024, 7, 1)
    ).collect()
    assert 0.9 < row.churn_probability <= 1


def test_detects_injected_anomalies_among_retail_and_wholesale_orders(spark, tmp_path):
    rng = random.Random(0)
    orders, lines = [], []
    for order_id in range(600):
        customer = order_id % 20
        created = datetime(2024, 1, 1) + timedelta(hours=order_id)
        dispatched = created + timedelta(
            hours=9000 if order_id == 1 else rng.uniform(10, 40)
        )
        delivered = dispatched + timedelta(
            hours=1500 if order_id == 2 else rng.uniform(40, 100)
        )
        orders.append((order_id, customer, customer, created, dispatched, delivered))
        # Customers 10 and up are wholesalers. Order 3 is a retail order with quantities normal only for wholesalers.
        base_quantity = 100 if customer >= 10 or order_id == 3 else 2
        lines += [
            (order_id, item, base_quantity * rng.randint(2, 3))
            for item in rng.sample(range(1, 9), rng.randint(2, 4))
        ]
    lines.append((4, 99, 4))
    items = [(item, "Seed", "", 3.0) for item in range(1, 9)] + [
        (99, "Tractor", "", 90_000.0)
    ]
    orders.append((None, None, None, *orders[0][3:]))

    extract = write_extract(
        tmp_path, raw_orders=orders, raw_order_details=lines, raw_items=items
    )
    rows = models.order_anomaly_scores(spark, extract).collect()
    suspicious = {row.order_id: row.main_signal for row in rows if row.is_suspicious}
    assert len(rows) == len(orders)
    assert suspicious.pop(3) in ("largest_quantity", "order_revenue")
    assert suspicious == {1: "dispatch_hours", 2: "transit_hours", 4: "order_revenue"}
