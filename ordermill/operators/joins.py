"""Skew-tolerant joins for data in which one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ordermill.operators.frames import (
    column,
    all_not_null,
    quoted,
    get_shuffle_partitions,
)
from ordermill.sources.scratch import materialize

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8
# Maximum Bloom filter size in 64-bit words. With three million keys, the false positive rate is about 2%.
FILTER_WORDS = 1 << 19


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join facts to a dimension on shared key columns without sending all of a hot key's facts to one task.

    No broadcast hint is used. Spark broadcasts the dimension if its size is under the session's threshold. Otherwise
    both sides are shuffled, and adaptive execution splits the partition of a hot or null key across many tasks.

    Skew join handling only applies when both inputs come directly from a shuffle and no later step relies on the
    join's partitioning. A plain join violates the first condition when the dimension was aggregated by the join key,
    and the second when a `groupBy` on the key follows. Joining on a one-to-one function of the keys, rather than the
    keys themselves, satisfies both.

    Args:
        facts: The large, possibly skewed side.
        dimension: The lookup side. Unless the join is `inner`, it must have only a few rows per key.
        keys: Join key columns, present on both sides. The result keeps those from `facts`.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        where: An additional join condition.
        nulls_match: Whether null keys match each other (null-safe equality).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}

    def key_equality_sql(key: str) -> str:
        is_integral = all(
            isinstance(df.schema[key].dataType, IntegralType)
            for df in (facts, dimension)
        )
        if is_integral and not nulls_match:
            # The key is still a single integer, so a broadcast join keeps Spark's fast hash table for integer keys.
            return f"~{quoted(key)} = ~{aliases[key]}"
        return f"{quoted(key)} <=> {aliases[key]}"

    keys_equal = expr(" AND ".join(map(key_equality_sql, keys)))
    lookup_df = (
        dimension if nulls_match else dimension.filter(all_not_null(keys))
    ).withColumnsRenamed(aliases)
    return facts.join(
        lookup_df, keys_equal if where is None else keys_equal & where, how
    ).drop(*aliases.values())


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    counts: DataFrame,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup` that salts hot and null keys, so skew handling needs neither adaptive execution nor large inputs.

    Each key gets salts in proportion to its fact count, and its dimension rows are replicated once per salt. The salt
    budget is a fixed multiple of the shuffle partition count. This bounds both the replication and the broadcast list
    of hot keys, which contains only their hashes.

    Args:
        facts: The large, possibly skewed side.
        dimension: The lookup side. Its `key` must have the same type as in `facts`.
        key: Join key column, present on both sides.
        counts: Two columns: each distinct key and its fact count. Affects only the distribution, never the result.
        salt_by: A value that varies among a key's facts, such as their id. Salts are deterministic across task retries.
        how: Join type, as for `lookup`.
    """
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    counts = counts.toDF("key", "n_facts")
    total_facts = counts.agg(F.sum("n_facts")).first()[0] or 1
    quota = ceil(col("n_facts") / total_facts * n_salts)
    hot_keys = materialize(
        counts.filter(quota > 1)
        .groupBy(xxhash64("key").alias("_key_hash"))
        .agg(F.max(quota).alias("_n_salts"))
    )

    def with_n_salts(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(column(key)) == col("_key_hash"), "left"
        ).drop("_key_hash")
        return joined.withColumn(
            "_n_salts",
            coalesce(when(column(key).isNull(), n_salts), "_n_salts", lit(1)),
        )

    all_salts = explode(sequence(lit(0).cast("long"), col("_n_salts") - 1))
    # Materialize to give the planner an accurate size, so a small dimension is broadcast and facts are not shuffled.
    replicated_dim = materialize(
        with_n_salts(dimension).withColumn("_salt", all_salts).drop("_n_salts")
    )
    salted_facts = (
        with_n_salts(facts)
        .withColumn("_salt", pmod(xxhash64(salt_by), "_n_salts"))
        .drop("_n_salts")
    )
    return lookup(salted_facts, replicated_dim, [key, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, keys: DataFrame, nulls_match: bool = False) -> DataFrame:
    """Return the rows whose key appears in `keys`, a DataFrame of only the key columns that may contain duplicates.

    If the keys are small enough to broadcast, rows are filtered during the scan. Use this to prefilter a very large
    dimension before left-joining a few facts to it, which would otherwise shuffle the entire dimension.
    """
    return lookup(
        df, keys.distinct(), keys.columns, "left_semi", nulls_match=nulls_match
    )


def anti_join(df: DataFrame, keys: DataFrame, nulls_match: bool = False) -> DataFrame:
    """Return the rows that `semi_join` excludes. Only rows that pass the Bloom filter are ever shuffled.

    Both DataFrames are read twice, as in `split_by_bloom_filter`.
    """
    hits, misses = split_by_bloom_filter(df, keys)
    return misses.unionByName(
        lookup(
            hits, keys.distinct(), keys.columns, "left_anti", nulls_match=nulls_match
        )
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys` and rows whose key definitely is not.

    The keys are broadcast as a Bloom filter of bounded size. More keys mean more false positives in the first output,
    so follow it with an exact check. Rows with the same key go to the same output, and null is treated as a regular
    key. Each output reads both inputs, so pass materialized or cached DataFrames.
    """
    key_hash = xxhash64(*map(column, keys.columns))
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, (shiftrightunsigned(key_hash, n) % 64).cast("int")
        )
        for n in (40, 46, 52)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    # Equal values only have equal hashes if their types match.
    cast_keys = keys.select(
        *[
            column(key).try_cast(df.schema[key].dataType).alias(key)
            for key in keys.columns
        ]
    )
    bloom_filter = broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
