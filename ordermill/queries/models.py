"""Queries that train and apply a model in one run. The default cutoffs hold out later data for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.models.anomalies import score_orders
from ordermill.models.churn import predict_churn
from ordermill.models.customer_value import forecast_customer_value
from ordermill.models.delivery_time import predict_delivery_hours
from ordermill.models.demand import forecast_demand
from ordermill.models.recommendations import recommend_items
from ordermill.models.segments import segment_customers
from ordermill.reports.customers import rfm_measures
from ordermill.reports.items import monthly_units
from ordermill.transforms.views import SalesViews

START_OF_2024 = date(2024, 1, 1)
MIDDLE_OF_2024 = date(2024, 7, 1)


def churn_prediction(
    spark: SparkSession, extract_dir: str, cutoff: date = MIDDLE_OF_2024
) -> DataFrame:
    """Predict churn probability (no order in the next 180 days) for customers active in the year before the cutoff."""
    return predict_churn(SalesViews.of_extract(spark, extract_dir).valid_orders, cutoff)


def customer_value_forecast(
    spark: SparkSession, extract_dir: str, year: int = START_OF_2024.year
) -> DataFrame:
    """Forecast each existing customer's revenue for `year`, alongside actuals for that year and the prior year."""
    forecast = forecast_customer_value(
        SalesViews.of_extract(spark, extract_dir).priced_valid_orders, date(year, 1, 1)
    )
    column_renames = {
        "revenue_last_year": f"revenue_{year - 1}",
        "revenue_next_year": f"revenue_{year}",
    }
    return forecast.withColumnsRenamed(column_renames)


def customer_segments(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(
        rfm_measures(SalesViews.of_extract(spark, extract_dir).priced_valid_orders)
    )


def demand_forecast(
    spark: SparkSession, extract_dir: str, cutoff: date = MIDDLE_OF_2024
) -> DataFrame:
    """Forecast unit demand per item for the six months starting at the cutoff."""
    views = SalesViews.of_extract(spark, extract_dir)
    return forecast_demand(monthly_units(views.lines, views.valid_orders), cutoff)


def delivery_time_prediction(
    spark: SparkSession, extract_dir: str, cutoff: date = MIDDLE_OF_2024
) -> DataFrame:
    """Predict delivery time in hours for each order dispatched on or after the cutoff."""
    views = SalesViews.of_extract(spark, extract_dir)
    return predict_delivery_hours(views.valid_orders, views.addresses, cutoff)


def item_recommendations(
    spark: SparkSession, extract_dir: str, cutoff: date = START_OF_2024
) -> DataFrame:
    """Recommend ten items per customer using a model trained on purchases before the cutoff."""
    views = SalesViews.of_extract(spark, extract_dir)
    return recommend_items(
        views.valid_orders.filter(col("order_date") < cutoff), views.order_details
    )


def order_anomaly_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid order from its size, quantities, value and delays."""
    views = SalesViews.of_extract(spark, extract_dir)
    return score_orders(views.valid_orders, views.lines, views.items)
