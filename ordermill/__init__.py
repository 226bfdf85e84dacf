"""Order analytics on Spark: build clean tables, KPIs, reports and forecasts from raw exports."""

__version__ = "0.1.0"
