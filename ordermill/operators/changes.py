"""Change data capture (CDC) between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from ordermill.operators.frames import all_of, quoted
from ordermill.operators.joins import lookup

CHANGE_KIND = "change_kind"
ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"


def drop_superseded(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop rows whose key has a higher version in `updates`.

    Only `updates` is aggregated. If it is small enough to broadcast, `df` is filtered without a shuffle.
    """
    latest_versions = updates.groupBy(*keys).agg(F.max(version_col).alias("_newest"))
    return lookup(
        df, latest_versions, keys, "left_anti", where=col(version_col) < col("_newest")
    )


def get_latest_records(
    history: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key, dropping `version_col`."""
    row_struct = struct(*map(quoted, history.drop(version_col).columns))
    return (
        history.groupBy(*keys)
        .agg(max_by(row_struct, version_col).alias("_row"))
        .select("_row.*")
    )


def diff(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed keys with their `change_kind` and new values. Keys, including null, must be unique on each side."""
    value_cols = [name for name in after.columns if name not in keys]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*map(quoted, (*keys, *value_cols))).alias(alias))

    old, new = col("_old"), col("_new")
    joined_df = pack_as_struct(before, "_old").join(
        pack_as_struct(after, "_new"),
        all_of(old[k].eqNullSafe(new[k]) for k in keys),
        "full",
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *[coalesce(new[key], old[key]).alias(key) for key in keys],
        when(old.isNull(), ADDED)
        .when(new.isNull(), REMOVED)
        .otherwise(CHANGED)
        .alias(CHANGE_KIND),
        *[new[name].alias(name) for name in value_cols],
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the output of `diff` into `df`, upserting added and changed rows and deleting removed ones."""
    unchanged_df = lookup(
        df, changes.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged_df.unionByName(
        changes.filter(col(CHANGE_KIND) != REMOVED).select(*map(quoted, df.columns))
    )
