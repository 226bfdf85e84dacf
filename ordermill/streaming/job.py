"""Base classes for streaming jobs that read an input directory and write each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import overridden
from ordermill.sources.files import join_path
from ordermill.sources.table import AppendTable, Layer, Table

_STATE_STORE = "spark.sql.streaming.stateStore"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one root directory.

    On restart, Spark replays the last unfinished micro-batch with the same ID, and each table skips IDs it has already
    committed. Sharing a root ensures that a table never receives batch IDs from a different checkpoint.

    Attributes:
        max_batch_bytes: Maximum input size per micro-batch, so that a backlog is processed incrementally. None reads
            all available input. Does not affect results.
        takes_whole_deliveries: Whether files that arrive together must be processed as a unit. If so, they cannot be
            split across micro-batches, and `max_batch_bytes` is ignored.
    """

    output_mode = "append"
    max_batch_bytes: int | None = 16 * 2**30
    takes_whole_deliveries = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Layer(spark, root)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless given a trigger interval such as `1 minute`."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.tables.root, "checkpoint"))
            .foreachBatch(self.store)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def arrivals(self, inbox: str, schema: str) -> DataFrame:
        """Stream all Parquet files under a directory recursively, regardless of file age."""
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.max_batch_bytes and not self.takes_whole_deliveries:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(inbox)


class AggregateJob(StreamJob):
    """A streaming aggregation in update mode, where each micro-batch emits only the changed groups.

    There is no watermark, because late data must not be dropped. State therefore grows with the number of keys, and
    is kept in RocksDB rather than on the heap unless the session configures another state store provider.

    Attributes:
        state_partitions: Number of state store partitions, permanently fixed on the first run. None uses the session's
            shuffle partition count.
    """

    output_mode = "update"
    state_partitions: int | None = None

    @property
    @abstractmethod
    def table(self) -> Table | AppendTable:
        """The target table for `store_groups`."""

    @abstractmethod
    def store_groups(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the changed groups of a new micro-batch to `table`. The plan must read `updates_df` only once."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        defaults = {
            f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            # Changelogs make commits cheap but must be replayed on restart, and scheduled jobs restart on every run.
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": (
                "true" if interval else "false"
            ),
            # Tracking the row count costs an extra read per write.
            f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        }
        # A streaming query copies the session configuration at startup.
        with overridden(self.spark, overrides, defaults):
            return super().start(interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("overwrite").save()
        else:
            self.store_groups(batch, batch_id)
