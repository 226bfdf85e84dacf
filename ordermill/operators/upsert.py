"""Upsert a single load into a target DataFrame by key.

A source row whose key exists in the target fully replaces every target row with that key. All other source rows are
inserted, including duplicates of a new key and rows with a null key. Nothing is deleted. A load with multiple source
rows for an existing key is ambiguous and must not be applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from ordermill.functions.numbers import total
from ordermill.operators.conform import IncompatibleSchemaError, evolve_schema
from ordermill.operators.copies import COPIES, explode_copies
from ordermill.operators.frames import all_not_null, quoted
from ordermill.operators.joins import lookup, split_by_bloom_filter, anti_join


class UpsertCounts(NamedTuple):
    """Metrics for a planned upsert. The row counts are valid only if there are no ambiguous keys."""

    ambiguous_keys: int
    rows_updated: int
    rows_inserted: int
    rows_sent: int


class Upsert:
    """An upsert of a source load into a target DataFrame.

    Source columns missing from the target are ignored. When used as a context manager, the per-key row counts are
    cached, so validating and then applying the load computes them only once.

    Matching uses only the key columns, so most rows reach the result without a shuffle. Only the target rows that may
    be replaced are shuffled or, with `is_full_export`, those that may be retained. The flag is a performance hint for
    which set is expected to be small and never changes the result.

    Raises:
        IncompatibleSchemaError: A target column is missing from the load or has an incompatible type in it.
    """

    def __init__(
        self,
        target_df: DataFrame,
        load: DataFrame,
        keys: Sequence[str],
        is_full_export: bool = False,
    ):
        missing_columns = {name.lower() for name in target_df.columns} - {
            name.lower() for name in load.columns
        }
        if missing_columns:
            raise IncompatibleSchemaError(
                f"the load lacks the columns {sorted(missing_columns)}"
            )
        self._keys = list(keys)
        self._stored = target_df
        self._load = evolve_schema(load, target_df.schema).select(
            *map(quoted, target_df.columns)
        )
        self._is_full_export = is_full_export
        self._tally = self._count_keys()

    def __enter__(self) -> Upsert:
        self._tally.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._tally.unpersist()

    def counts(self) -> UpsertCounts:
        """Count ambiguous keys and affected rows in a single Spark action."""
        source_count = col("sent_rows")
        target_count = col("stored_rows")
        counts_df = self._tally.filter(source_count > 0).agg(
            count_if((source_count > 1) & (target_count > 0)),
            total(target_count),
            total(when(target_count == 0, source_count)),
            total(source_count),
        )
        return UpsertCounts(*counts_df.first())

    def conflicts(self) -> DataFrame:
        """Return one row per ambiguous key with `sent_rows`, `sent_versions` (distinct rows) and `stored_rows`."""
        ambiguous_keys_df = self._tally.filter(
            (col("sent_rows") > 1) & (col("stored_rows") > 0)
        )
        return with_distinct_source_counts(ambiguous_keys_df, self._load, self._keys)

    def written_rows(self) -> DataFrame:
        """Return the rows inserted or updated by an unambiguous load. Duplicate target keys keep their row count."""
        duplicate_keys_df = self._tally.filter(
            (col("sent_rows") > 0) & (col("stored_rows") > 1)
        )
        extra_copies_df = explode_copies(
            duplicate_keys_df.select(
                *self._keys, (col("stored_rows") - 1).alias(COPIES)
            )
        )
        candidates_df, _ = split_by_bloom_filter(
            self._load, duplicate_keys_df.select(*self._keys)
        )
        return self._load.unionByName(
            lookup(extra_copies_df, candidates_df, self._keys, "inner")
        )

    def merged_rows(self) -> DataFrame:
        """Return the full table after applying an unambiguous load."""
        return self._untouched_rows().unionByName(self.written_rows())

    def _untouched_rows(self) -> DataFrame:
        if not self._is_full_export:
            return anti_join(self._stored, self._load.select(*self._keys))
        unmatched_keys_df = self._tally.filter(col("sent_rows") == 0).select(
            *self._keys
        )
        candidates_df, _ = split_by_bloom_filter(self._stored, unmatched_keys_df)
        return lookup(
            candidates_df, unmatched_keys_df, self._keys, "left_semi"
        ).unionByName(self._stored.filter(~all_not_null(self._keys)))

    def _count_keys(self) -> DataFrame:
        """Count `sent_rows` and `stored_rows` for every source key and, for a full export, every target key."""
        source_keys_df = self._load.select(*self._keys)
        target_keys_df = self._stored.select(*self._keys).filter(
            all_not_null(self._keys)
        )
        if not self._is_full_export:
            target_keys_df, _ = split_by_bloom_filter(target_keys_df, source_keys_df)
        all_keys_df = source_keys_df.withColumn("_sent", lit(True)).unionByName(
            target_keys_df.withColumn("_sent", lit(False))
        )
        return all_keys_df.groupBy(*self._keys).agg(
            count_if("_sent").alias("sent_rows"),
            count_if(~col("_sent")).alias("stored_rows"),
        )


def with_distinct_source_counts(
    ambiguous_keys_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `sent_versions`, the number of distinct source rows, to the row counts of each ambiguous key."""
    distinct_df = lookup(source_df, ambiguous_keys_df, keys, "inner").distinct()
    counts_df = distinct_df.groupBy(*ambiguous_keys_df.columns).agg(
        count("*").alias("sent_versions")
    )
    return counts_df.select(*keys, "sent_rows", "sent_versions", "stored_rows")
