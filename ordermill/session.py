"""SparkSession configuration. The recommended settings do not affect results, so jobs can run on any session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution uses runtime statistics to choose broadcast joins and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and micro-batches repeat the same plans, so cache the generated code to compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python stack trace for every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONF_OVERRIDE_LOCK = threading.Lock()


def build_session(
    app_name: str = "ordermill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`.

    Leave `master` unset under spark-submit, which supplies it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, plus `defaults` for unset keys. Restore the original session config on exit."""
    with _CONF_OVERRIDE_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *settings)
        }
        try:
            for key, value in original_conf.items():
                spark.conf.set(key, settings.get(key) or value or defaults[key])
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
