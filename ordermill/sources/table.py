"""Parquet tables with atomic commits and idempotent writes.

Spark's overwrite mode clears the directory before writing, so a failed job destroys the table. Here data is written to
a new directory and committed through a small metadata file, so the table stays readable during writes. Reads are plain
Parquet scans. Concurrent writers are not supported.

Every write applies schema evolution: new columns are added, missing ones are filled with nulls and type changes are
rejected. A write may specify a `batch`, such as a load number or a micro-batch ID. Batch IDs increase from 0, and any
ID at or below the last committed one is skipped, so jobs can restart without duplicating rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ordermill.operators.conform import evolve_schema
from ordermill.operators.frames import quoted
from ordermill.sources.files import HadoopFileSystem, join_path, parquet_writer

BATCH = "_batch"
_METADATA_FILE = "_table.json"
_DATA_DIR = "rows"


class _BaseTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._files.exists(join_path(self.location, _METADATA_FILE))

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch is not None and self._marker().get("batch", -1) >= batch

    def _marker(self) -> dict[str, Any]:
        return (
            json.loads(self._files.read_text(join_path(self.location, _METADATA_FILE)))
            if self.exists()
            else {}
        )

    def _mark(self, **updates: Any) -> None:
        self._files.replace_text(
            join_path(self.location, _METADATA_FILE),
            json.dumps(self._marker() | updates),
        )

    def _scan(self) -> tuple[DataFrame, list[str], dict[str, Any]]:
        """Return a scan of the current data directory, the quoted column names in schema order, and the metadata."""
        if not (metadata := self._marker()):
            raise FileNotFoundError(f"there is no table at {self.location}")
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.schema(schema).parquet(
            join_path(self.location, metadata["folder"])
        )
        return df, [quoted(name) for name in schema.names], metadata

    def _evolved(self, df: DataFrame) -> DataFrame:
        metadata = self._marker()
        return (
            evolve_schema(df, StructType.fromJson(metadata["schema"]))
            if metadata
            else df
        )


class Table(_BaseTable):
    """A table that is fully overwritten on every write."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        df, columns, _ = self._scan()
        return df.select(*columns)

    def overwrite(
        self,
        df: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
        note: Any = None,
        dense: bool = False,
    ) -> None:
        """Create or overwrite the table. The new data may be derived from the table itself.

        Args:
            df: The data to write.
            batch: Optional batch ID that makes the write idempotent.
            partition_by: Partition columns. Rows are rebalanced first, to spread large partitions across tasks and
                avoid splitting small partitions into tiny files.
            note: Small JSON-serializable value to store in the table metadata, such as lineage information.
            dense: Whether to use higher compression. See `parquet_writer`.
        """
        if self.has_batch(batch):
            return
        df = self._evolved(df)
        data_dir = f"{_DATA_DIR}-{uuid.uuid4().hex}"
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        parquet_writer(output_df, dense).partitionBy(*partition_by).parquet(
            join_path(self.location, data_dir)
        )
        batch_metadata = {} if batch is None else {"batch": batch}
        self._mark(
            folder=data_dir, schema=df.schema.jsonValue(), note=note, **batch_metadata
        )

    def note(self) -> Any:
        """Return the note stored in the table metadata, or None if the table does not exist."""
        return self._marker().get("note")

    def annotate(self, note: Any) -> None:
        """Update the note of an existing table without changing its data."""
        self._mark(note=note)

    def version(self) -> str:
        """Return a version identifier that changes whenever the data is overwritten."""
        return self._marker()["folder"]

    def folder(self) -> str:
        """Return the Parquet directory of the current snapshot."""
        return join_path(self.location, self.version())

    def superseded_folders(self) -> list[str]:
        """List the directories of old snapshots and uncommitted writes. Expire them only while no job is running."""
        data_dirs = [
            join_path(self.location, name)
            for name in self._files.names(self.location)
            if name.startswith(_DATA_DIR)
        ]
        return sorted(set(data_dirs) - {self.folder()})


class AppendTable(_BaseTable):
    """An append-only table, stored as a regular Parquet directory partitioned by batch ID."""

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all committed rows, optionally including the batch ID in the `_batch` column."""
        df, columns, metadata = self._scan()
        return df.filter(col(BATCH) <= metadata["batch"]).select(
            *columns, *([BATCH] if with_batch else [])
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch without rewriting existing data. The cost is independent of the table size."""
        if self.has_batch(batch):
            return
        df = self._evolved(df)
        # Partitions are published by rename, so an existing one is complete and only lacks its metadata commit.
        if not self._files.exists(self._folder_of(batch)):
            staging_dir = join_path(self.location, f"draft-{uuid.uuid4().hex}")
            df.write.parquet(staging_dir)
            self._files.move(staging_dir, self._folder_of(batch))
        else:
            # Force evaluation, because a stateful stream updates its state only when the batch is computed.
            df.write.format("noop").mode("overwrite").save()
        self._mark(folder=_DATA_DIR, schema=df.schema.jsonValue(), batch=batch)

    def next_batch(self) -> int:
        """Return the next unused batch ID, for appends that are never retries of an earlier write."""
        batch = self._marker().get("batch", -1) + 1
        while self._files.exists(self._folder_of(batch)):
            batch += 1
        return batch

    def _folder_of(self, batch: int) -> str:
        return join_path(self.location, _DATA_DIR, f"{BATCH}={batch}")


class Layer:
    """A directory of tables, such as the silver or gold layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, join_path(self.root, name))

    def appended(self, name: str) -> AppendTable:
        """Return the append-only table with the given name."""
        return AppendTable(self.spark, join_path(self.root, name))
