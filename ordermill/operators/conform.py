"""Conform DataFrames to a target schema: renaming, casting and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NullType, StructField, StructType

from ordermill.operators.frames import column, quoted

# Within a chain, each type can be cast losslessly to any later type.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class IncompatibleSchemaError(ValueError):
    """Raised when an incoming column cannot be safely cast to the stored column's type."""


def conform(
    df: DataFrame, columns: Mapping[str, Column], replaces: Sequence[str] = ()
) -> DataFrame:
    """Compute `columns` in one projection, drop the inputs that they replace, and pass all other columns through.

    Names are matched case-insensitively, so `quantity` can replace `Quantity` regardless of session settings.
    """
    excluded = {name.lower() for name in (*columns, *replaces)}
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in excluded
    ]
    return df.select(
        *[expression.alias(name) for name, expression in columns.items()],
        *passthrough_cols,
    )


def move_columns_first(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Reorder the columns so that `col_names` come first."""
    return df.select(
        *map(
            quoted,
            [*col_names, *(name for name in df.columns if name not in col_names)],
        )
    )


def evolve_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align `df` with the stored schema, filling missing columns with null and placing new columns last.

    Raises:
        IncompatibleSchemaError: A column cannot be cast losslessly to its stored type.
    """
    if df.dtypes[: len(stored_schema)] == [
        (field.name, field.dataType.simpleString()) for field in stored_schema
    ]:
        return df
    incoming_fields = {field.name.lower(): field for field in df.schema}
    return conform(
        df,
        {
            f.name: _cast_to_stored_type(incoming_fields.get(f.name.lower()), f)
            for f in stored_schema
        },
    )


def _cast_to_stored_type(incoming: StructField | None, stored: StructField) -> Column:
    if incoming is None or isinstance(incoming.dataType, NullType):
        return lit(None).cast(stored.dataType)
    from_type = incoming.dataType.simpleString()
    to_type = stored.dataType.simpleString()
    if from_type == to_type:
        return column(incoming.name)
    if any(
        from_type in chain and to_type in chain[chain.index(from_type) :]
        for chain in _WIDENING_CHAINS
    ):
        return column(incoming.name).cast(stored.dataType)
    raise IncompatibleSchemaError(
        f"column {stored.name} is stored as {to_type}, but the new rows have {from_type}"
    )
