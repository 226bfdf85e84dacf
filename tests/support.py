"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.queries.statements import build_statement
from ordermill.sources.files import HadoopFileSystem

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.select(spark_partition_id(), xxhash64("*")).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def open_extract(extract_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in the extract."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(extract_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_rows(
    extract_dir: str | Path,
    statement_name: str,
    select_sql: str = "SELECT * FROM result",
) -> list[tuple]:
    """Run `select_sql` in DuckDB with the named statement as the `result` CTE and return the rows."""
    with open_extract(extract_dir) as connection:
        return connection.sql(
            f"WITH result AS ({build_statement(statement_name)}) {select_sql}"
        ).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, extract_dir: str | Path) -> None:
    """Assert that `result` has the same column names, column types and rows as `sql` run in DuckDB."""
    with open_extract(extract_dir) as connection:
        relation = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        expected_rows = to_multiset(relation.fetchall())
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    actual_rows = to_multiset(result)
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} surplus: {extra[:3]}"


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Run `check` concurrently for all selected cases of a parametrized test. Use as a fixture body.

    On small inputs Spark spends most of its time on query planning, which uses a single core. Each test calls the
    yielded function with its own parameters to get that case's result or re-raise its exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


@contextmanager
def fail_once(monkeypatch: pytest.MonkeyPatch, writing_to: str) -> Iterator[None]:
    """Fail writes to paths containing `writing_to` just before they commit, and expect the block to raise."""
    original_replace_text = HadoopFileSystem.replace_text

    def failing_replace_text(fs: HadoopFileSystem, location: str, text: str) -> None:
        if writing_to in location:
            raise OSError("power cut")
        original_replace_text(fs, location, text)

    with monkeypatch.context() as patches, pytest.raises(Exception, match="power cut"):
        patches.setattr(HadoopFileSystem, "replace_text", failing_replace_text)
        yield
