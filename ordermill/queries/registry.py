"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    cleansing,
    customers,
    ingest,
    items,
    kpis,
    logistics,
    models,
    quality,
    sales,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        cleansing,
        kpis,
        quality,
        customers,
        items,
        sales,
        logistics,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
