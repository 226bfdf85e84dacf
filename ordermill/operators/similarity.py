"""An exact edit-distance join that avoids an all-pairs string comparison."""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    call_function,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from ordermill.operators.joins import lookup

# Prefiltering a string against this many targets is cheaper than computing and shuffling one of its signatures.
FEW_TARGETS = 16
# Targets up to this length are always indexed by deletion variants, and longer ones usually by segments.
SHORT_TEXT_LENGTH = 24


def fuzzy_join(
    probes: DataFrame,
    targets: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Join each probe to every target in the same block within `max_distance` edits, with no false negatives.

    A string can have hundreds of signatures, so in blocks of up to a few thousand targets it is cheaper to shuffle it
    once and prefilter it against every target by length and character set. In larger blocks, strings are joined on
    signatures that any matching pair must share, and only those candidate pairs are prefiltered and scored:

    * Short strings that match become equal after deleting up to `max_distance` characters from each. These deletion
      variants stay selective even when all strings end in `street`.
    * Long strings would have too many variants. If a target is split into `max_distance + 1` segments, at least one
      appears unchanged in the probe at nearly the same position (Li, Deng, Wang and Feng, VLDB 2012).

    Many long strings may share a segment, such as addresses in one building. If a block has more strings of one length
    than that length squared, they are treated as short. The work per string is therefore bounded by its length,
    regardless of block size.

    Args:
        probes: Distinct rows of `block_keys` and `text_col`.
        targets: Distinct rows of the same columns. Read twice.
        block_keys: Blocking columns, which must be equal and non-null for a pair to match.
        text_col: The string column to compare.
        max_distance: Maximum number of insertions, deletions and substitutions. Intended to be 1 or 2.

    Returns:
        The blocking columns, the probe's `text_col`, the target's string as `match`, and their `distance`.
    """
    length = col("_length")
    text_count = col("_texts")
    length_counts = targets.groupBy(
        *block_keys, F.length(text_col).alias("_length")
    ).agg(count("*").alias("_texts"))
    signatures_per_text = F.sum(
        text_count * _max_variant_count(length, max_distance)
    ) / F.sum(text_count)
    block_stats = length_counts.groupBy(*block_keys).agg(
        (F.sum(text_count) > FEW_TARGETS * signatures_per_text).alias("_crowded"),
        greatest(
            F.max(when(text_count > length**2, length)), lit(SHORT_TEXT_LENGTH)
        ).alias("_short"),
    )

    def with_signatures(df: DataFrame, slack: int) -> DataFrame:
        signatures = when(
            col("_crowded"),
            _signatures(col(text_col), col("_short"), max_distance, slack),
        )
        enriched = lookup(df, block_stats, block_keys, "inner").withColumn(
            "_used", _character_bitmask(col(text_col))
        )
        signature = explode(signatures.otherwise(array(lit(0))))
        return enriched.select(
            *block_keys, text_col, "_used", signature.alias("_signature")
        )

    # Force a sort-merge join: the planner's size estimate ignores rows added by explode and could trigger a broadcast.
    index = (
        with_signatures(targets, slack=0)
        .withColumnsRenamed({text_col: "match", "_used": "_match_used"})
        .hint("merge")
    )
    candidates = lookup(
        with_signatures(probes, slack=max_distance),
        index,
        ["_signature", *block_keys],
        "inner",
    )
    # One edit changes the length by at most one and flips at most two bits of the character bitmask.
    similar_length = F.abs(F.length(text_col) - F.length("match")) <= max_distance
    similar_characters = (
        bit_count(col("_used").bitwiseXOR(col("_match_used"))) <= 2 * max_distance
    )
    distance = when(
        similar_characters & similar_length,
        levenshtein(text_col, "match", max_distance),
    )
    scored = candidates.select(
        *block_keys, text_col, "match", distance.alias("distance")
    )
    return scored.filter(col("distance") >= 0).distinct()


def _character_bitmask(text: Column) -> Column:
    """Return a 64-bit mask of the characters in `text`. Different characters can map to the same bit."""
    one = lit(1).cast("long")
    bits = transform(
        split(text, ""),
        lambda character: call_function("shiftleft", one, F.ascii(character) % 64),
    )
    return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))


def _max_variant_count(length: Column, deletions: int) -> Column:
    """Return the maximum number of deletion variants for a string, with `length` capped at `SHORT_TEXT_LENGTH`."""
    counts = [
        sum(comb(n, k) for k in range(deletions + 1))
        for n in range(SHORT_TEXT_LENGTH + 1)
    ]
    return get(lit(counts), least(length, lit(SHORT_TEXT_LENGTH)))


def _signatures(text: Column, cutoff: Column, edits: int, slack: int) -> Column:
    """Return signature hashes for matching targets whose length and segment positions differ by up to `slack`."""
    empty = array().cast("array<bigint>")
    variants = when(
        F.length(text) - slack <= cutoff, _deletion_variants(text, edits)
    ).otherwise(empty)
    segments = when(
        F.length(text) + slack > cutoff, _segment_signatures(text, edits + 1, slack)
    ).otherwise(empty)
    return array_distinct(concat(variants, segments))


def _deletion_variants(
    text: Column, deletions: int, first_position: Column | None = None
) -> Column:
    """Hash each variant of `text` with up to `deletions` characters removed. Deleting past the end is a no-op."""
    if deletions == 0:
        return array(xxhash64(text))
    positions = sequence(
        lit(1) if first_position is None else first_position, F.length(text) + 1
    )
    return flatten(
        transform(
            positions,
            lambda pos: _deletion_variants(
                overlay(text, lit(""), pos, 1), deletions - 1, pos
            ),
        )
    )


def _segment_signatures(text: Column, n_segments: int, slack: int) -> Column:
    offsets = sequence(lit(-slack), lit(slack))

    def hash_segment(length: Column, i: Column) -> Column:
        start = (length * i / n_segments).cast("int")
        end = (length * (i + 1) / n_segments).cast("int")
        return transform(
            offsets,
            lambda shift: xxhash64(
                length, i, text.substr(start + shift + 1, end - start)
            ),
        )

    def hash_all_segments(length: Column) -> Column:
        return flatten(
            transform(
                sequence(lit(0), lit(n_segments - 1)), lambda i: hash_segment(length, i)
            )
        )

    return flatten(
        transform(
            offsets,
            lambda length_delta: hash_all_segments(F.length(text) + length_delta),
        )
    )
