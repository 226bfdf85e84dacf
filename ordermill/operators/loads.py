"""Compute the net result of a history of numbered loads without replaying them one by one.

`deliveries` holds every row ever received for a table, tagged with its `load_no`. Loads follow the semantics of
`ordermill.operators.upsert`, and an ambiguous load is rejected in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from ordermill.operators.changes import drop_superseded
from ordermill.operators.copies import COPIES, explode_copies
from ordermill.operators.frames import all_not_null, quoted, union_all
from ordermill.operators.joins import semi_join, lookup
from ordermill.operators.upsert import with_distinct_source_counts
from ordermill.sources.scratch import materialize

LOAD_NO = "load_no"
FIRST_LOAD = 0


def get_load_numbers(deliveries: DataFrame) -> list[int]:
    """Return the sorted distinct load numbers. There is one per source system run, regardless of data volume."""
    return sorted(
        load_no for (load_no,) in deliveries.select(LOAD_NO).distinct().collect()
    )


def get_current_source_state(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest load that contains it, plus all rows with a null key."""
    incremental = deliveries.filter(col(LOAD_NO) > FIRST_LOAD)
    return drop_superseded(deliveries, incremental, keys, LOAD_NO).drop(LOAD_NO)


class LoadHistory:
    """A dry run of upserting all loads in order. No table is modified."""

    def __init__(self, deliveries: DataFrame, keys: Sequence[str]):
        self._deliveries = deliveries
        self._keys = list(keys)
        self._later = deliveries.filter(
            (col(LOAD_NO) > FIRST_LOAD) & all_not_null(keys)
        )
        affected_rows = semi_join(deliveries, self._later.select(*keys))
        self._sent = affected_rows.groupBy(*keys, LOAD_NO).agg(
            count("*").alias("sent_rows")
        )

    @cached_property
    def refused_loads(self) -> list[int]:
        """The loads rejected for containing multiple rows for a key that an earlier accepted load inserted.

        Whether a load is rejected depends on which earlier loads were accepted, so Spark reduces the data to the
        distinct pairs of conflicting load numbers, and those few pairs are resolved in order on the driver.
        """
        rejected: set[int] = set()
        for load_no, earlier_load_no in sorted(
            self._clashes().select(LOAD_NO, "_earlier").distinct().collect()
        ):
            if earlier_load_no not in rejected:
                rejected.add(load_no)
        return sorted(rejected)

    def conflicts(self) -> DataFrame:
        """Return `sent_rows`, `sent_versions` (distinct rows) and `stored_rows` for each load and ambiguous key."""
        load_key = [LOAD_NO, *self._keys]
        # Updates preserve a key's row count, so the load that inserted the key determines how many rows are stored.
        ambiguous_keys = (
            self._clashes()
            .filter(~col("_earlier").isin(self.refused_loads))
            .groupBy(*load_key, "sent_rows")
            .agg(min_by("_earlier_rows", "_earlier").alias("stored_rows"))
        )
        return with_distinct_source_counts(ambiguous_keys, self._later, load_key)

    def final_rows(self) -> DataFrame:
        """Return the table state after the last load. `load_no` identifies the load that supplied each row's values."""
        base = self._deliveries.filter(col(LOAD_NO) == FIRST_LOAD)
        return lookup(
            base, self._fates.select(*self._keys), self._keys, "left_anti"
        ).unionByName(self.changed_rows())

    def changed_rows(self) -> DataFrame:
        """Return the `final_rows` written by incremental loads. The initial load is only read to count rows per key."""
        is_updated = col("_first") < col("_newest")[LOAD_NO]
        null_key_rows = self._deliveries.filter(
            (col(LOAD_NO) > FIRST_LOAD) & ~all_not_null(self._keys)
        )
        inserts = lookup(
            self._later,
            self._fates.filter(~is_updated).select(*self._keys),
            self._keys,
            "left_semi",
        )
        updates = explode_copies(
            self._fates.filter(is_updated).select("_newest.*", COPIES)
        )
        return union_all([null_key_rows, inserts, updates]).filter(
            ~col(LOAD_NO).isin(self.refused_loads)
        )

    @cached_property
    def _fates(self) -> DataFrame:
        """For each key in an accepted incremental load: its `_newest` row, `_first` load and `copies` in that load."""
        is_accepted = ~col(LOAD_NO).isin(self.refused_loads)
        row_struct = struct(*map(quoted, self._later.columns))
        latest = (
            self._later.filter(is_accepted)
            .groupBy(*self._keys)
            .agg(max_by(row_struct, LOAD_NO).alias("_newest"))
        )
        first_seen = (
            self._sent.filter(is_accepted)
            .groupBy(*self._keys)
            .agg(
                F.min(LOAD_NO).alias("_first"),
                min_by("sent_rows", LOAD_NO).alias(COPIES),
            )
        )
        return materialize(latest.join(first_seen, self._keys))

    def _clashes(self) -> DataFrame:
        """Pair each key that is duplicated within a load with every earlier load that contains it."""
        earlier_loads = self._sent.withColumnsRenamed(
            {LOAD_NO: "_earlier", "sent_rows": "_earlier_rows"}
        )
        duplicate_keys = self._sent.filter(
            (col(LOAD_NO) > FIRST_LOAD) & (col("sent_rows") > 1)
        )
        return lookup(
            earlier_loads,
            duplicate_keys,
            self._keys,
            "inner",
            where=col("_earlier") < col(LOAD_NO),
        )
