"""Helpers for running vectorized code inside Spark tasks on slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Target slice size, as vectorized code uses tens of bytes of memory per byte of text. One long text may exceed it.
SLICE_BYTES = 1 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the directory that the driver imported this library from to the Python workers' `PYTHONPATH`.

    Call this before defining a UDF. Workers on other machines need the library installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES` from an array of non-null strings, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def map_texts(
    text: Column, func: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply `func` to slices of a non-null text column, producing one value of the DDL type `return_type` per text."""
    add_library_to_worker_path(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(func(texts), arrow_type)

    return arrow_udf(map_slices, spark_type)(text)
