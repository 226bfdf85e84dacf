"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import HadoopFileSystem, join_path, parquet_writer

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("by_products", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(shared_root(spark), "ordermill", f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back as a Parquet scan.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The files are
    deleted when the Spark application exits, or earlier when called within `materialize_with_cleanup`.
    """
    temp_dir = new_scratch_path(rows.sparkSession, "step")
    cleanup = HadoopFileSystem(rows.sparkSession).create_temporary_folder(temp_dir)
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(cleanup)
    return _materialize_to(temp_dir, rows)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate results it materialized, even on failure.

    Calls may be nested. The outer call cleans up the result of an inner call.
    """
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            result_df = build()
        finally:
            _CLEANUP_STACK.reset(token)
        return materialize(result_df)


@contextmanager
def materialized(rows: DataFrame, dense: bool = False) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit so that they do not accumulate in long-running jobs."""
    temp_dir = new_scratch_path(rows.sparkSession, "step")
    cleanup = HadoopFileSystem(rows.sparkSession).create_temporary_folder(temp_dir)
    try:
        yield _materialize_to(temp_dir, rows, dense)
    finally:
        cleanup()


def _materialize_to(directory: str, rows: DataFrame, dense: bool = False) -> DataFrame:
    location = join_path(directory, "rows")
    parquet_writer(rows, dense).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
