"""Revalidate orders when corrections arrive, leaving the validation results of all other orders unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import union_with_label
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialized
from ordermill.sources.table import Table
from ordermill.transforms.orders import ORDER_RULES, conform_orders


class OrderQuarantine:
    """A table of valid orders and a quarantine table. Corrections can move orders between them in either direction."""

    def __init__(
        self, spark: SparkSession, valid_location: str, quarantine_location: str
    ):
        self.spark = spark
        self.valid = Table(spark, valid_location)
        self.quarantine = Table(spark, quarantine_location)

    def store(self, raw_orders_df: DataFrame, batch: int) -> None:
        """Validate all orders and overwrite both tables."""
        routes = self._routes(conform_orders(raw_orders_df))
        run_concurrently(
            self.spark, [partial(table.overwrite, df, batch) for table, df in routes]
        )

    def revalidate(self, corrections_df: DataFrame, batch: int) -> None:
        """Validate only corrected and new orders, leaving all others unchanged.

        `corrections_df` must contain all current raw rows for each changed id. Existing rows with that id are deleted
        from both tables, and each incoming row is routed by its validation result. Rows with a null id replace nothing.
        """
        with materialized(conform_orders(corrections_df)) as conformed_df:
            ids_df = conformed_df.select("id").dropna()
            # Spark would eliminate a join with no ids only after its shuffle, losing skew handling along with it.
            has_ids = not ids_df.isEmpty()

            def merge(table: Table, incoming_df: DataFrame) -> None:
                unchanged_df = (
                    lookup(table.read(), ids_df.distinct(), "id", "left_anti")
                    if has_ids
                    else table.read()
                )
                table.overwrite(unchanged_df.unionByName(incoming_df), batch)

            run_concurrently(
                self.spark,
                [partial(merge, *route) for route in self._routes(conformed_df)],
            )

    def movements(self, previous_quarantine_df: DataFrame) -> DataFrame:
        """Return the `outcome` and invalid row counts for each id in the previous or current quarantine."""
        snapshots = {"before": previous_quarantine_df, "after": self.quarantine.read()}
        before_count = count_if(col("state") == "before")
        after_count = count_if(col("state") == "after")
        outcome = (
            when(after_count == 0, "released")
            .when(before_count == 0, "newly_quarantined")
            .otherwise("still_quarantined")
        )
        return (
            union_with_label(snapshots, "state")
            .filter(col("id").isNotNull())
            .groupBy("id")
            .agg(
                outcome.alias("outcome"),
                before_count.alias("bad_rows_before"),
                after_count.alias("bad_rows_after"),
            )
        )

    def _routes(self, orders_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [
            (self.valid, ORDER_RULES.accepted(orders_df)),
            (self.quarantine, ORDER_RULES.rejected(orders_df)),
        ]
