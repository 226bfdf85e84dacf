"""Stratified sharding that preserves the overall source mix in each shard, using only built-in Spark functions.

The rows of each source are ordered by a seeded hash and given evenly spaced fractional ranks between 0 and 1. Sorting
all rows by that rank interleaves the sources, so any contiguous range has the overall mix. The sorted rows are then
split into equal shards. Both rankings are range-partitioned, so no task sorts a whole source or shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ordermill.llm.columns import pack_columns
from ordermill.operators.frames import column
from ordermill.operators.ranking import running_total
from ordermill.sources.scratch import materialize

_PHASES = 1 << 30


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The result depends on the seed and the values of `source_col` and `key_col`,
    but not on the input partitioning. A null source is treated as a separate source. Every row gets a unique slot; rows
    of a source with duplicate or null keys get adjacent ranks in arbitrary order. Existing `shard` and `slot` columns
    are replaced, and all other columns are passed through. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    indexed_rows = materialize(
        df.select(
            pack_columns(df.drop("shard", "slot")).alias("row"),
            monotonically_increasing_id().alias("number"),
            column(source_col).alias("source"),
            xxhash64(lit(seed), column(key_col)).alias("lot"),
        )
    )
    sort_keys = indexed_rows.select("number", "source", "lot", lit(1).alias("one"))
    # Offset each source by its own phase. Otherwise all small sources would end up in the middle shard.
    phase = pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) / _PHASES
    fractional_ranks = running_total(
        sort_keys, ["lot", "number"], "one", by=["source"]
    ).select(
        "number",
        "source",
        "one",
        ((col("running_total") - phase) / col("grand_total")).alias("fraction"),
    )
    assignments = (
        running_total(fractional_ranks, ["fraction", "source"], "one")
        .withColumn(
            "shard", expr(f"int((running_total - 1) * {n_shards} div grand_total)")
        )
        .withColumn(
            "slot",
            expr(
                f"running_total - 1 - (shard * grand_total + {n_shards - 1}) div {n_shards}"
            ),
        )
    )
    sharded_rows = indexed_rows.select("number", "row").join(
        assignments.select("number", "shard", "slot"), "number"
    )
    return sharded_rows.select("row.*", "shard", "slot")


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. A shard's file names sort in slot order."""
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
