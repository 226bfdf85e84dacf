"""Upsert numbered loads into a bronze table as they arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.operators.changes import drop_superseded
from ordermill.operators.joins import semi_join
from ordermill.operators.loads import FIRST_LOAD, LOAD_NO, get_load_numbers
from ordermill.operators.upsert import Upsert
from ordermill.sources.extract import Dataset
from ordermill.sources.table import BATCH
from ordermill.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class BronzeUpsert(StreamJob):
    """Upserts each incoming load using the ingest job's rules. Rejected loads are logged without failing the stream.

    Rows include a `load_no`. Loads must arrive in ascending order and atomically, for example by directory rename.

    Attributes:
        changes: Append-only change log of the rows that each load inserted or updated.
        conflicts: The ambiguous keys of rejected loads, to be fixed at the source.
    """

    takes_whole_deliveries = True

    def __init__(self, spark: SparkSession, inbox: str, root: str, dataset: Dataset):
        super().__init__(spark, root)
        self.changes = self.tables.appended(f"{dataset.name}_changes")
        self.conflicts = self.tables.appended(f"{dataset.name}_conflicts")
        self._inbox = inbox
        self._dataset = dataset

    def stream(self) -> DataFrame:
        return self.arrivals(self._inbox, self._dataset.load_schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        for load_no in get_load_numbers(batch):
            self.store_load(
                batch.filter(col(LOAD_NO) == load_no).drop(LOAD_NO), load_no
            )

    def store_load(self, load_df: DataFrame, load_no: int) -> None:
        """Apply a load, unless it or a later load has already been applied or rejected."""
        if self.changes.has_batch(load_no):
            logger.warning(
                "skipped load %d, because %s has it or a later one",
                load_no,
                self.changes.location,
            )
        elif self.changes.exists():
            self._merge(load_df, load_no)
        else:
            self.write(load_df.limit(0), load_df, load_no)

    def write(self, old_df: DataFrame, new_df: DataFrame, load_no: int) -> None:
        """Append the rows in `new_df`, which supersede those in `old_df`. This commits the load."""
        self.changes.append(new_df, load_no)

    def current(self) -> DataFrame:
        return self._latest(self.changes.read(with_batch=True))

    def _merge(self, load_df: DataFrame, load_no: int) -> None:
        keys = self._dataset.key
        matched_df = self._latest(
            semi_join(self.changes.read(with_batch=True), load_df.select(*keys))
        )
        with Upsert(matched_df, load_df, keys) as upsert:
            if upsert.counts().ambiguous_keys:
                self.conflicts.append(
                    upsert.conflicts().select(lit(load_no).alias(LOAD_NO), "*"), load_no
                )
                self.changes.append(matched_df.limit(0), load_no)
                logger.warning(
                    "refused load %d; its ambiguous keys are in %s",
                    load_no,
                    self.conflicts.location,
                )
            else:
                self.write(matched_df, upsert.written_rows(), load_no)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        updates_df = versions_df.filter(col(BATCH) > FIRST_LOAD)
        return drop_superseded(versions_df, updates_df, self._dataset.key, BATCH).drop(
            BATCH
        )
