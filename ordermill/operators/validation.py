"""Named validation rules that split a DataFrame into accepted and rejected rows without dropping any."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, nullif, when

from ordermill.operators.frames import any_of

REJECT_REASONS = "reject_reasons"


@dataclass(frozen=True)
class ValidationRules:
    """A mapping of reject reasons to the SQL conditions that trigger them.

    A condition that evaluates to null is treated as false, so every row is either accepted or rejected.
    """

    conditions: Mapping[str, str]

    def faults(self) -> dict[str, Column]:
        """Map each reject reason to a non-null boolean column that flags violations."""
        return {
            reason: expr(condition).eqNullSafe(True)
            for reason, condition in self.conditions.items()
        }

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true if the row violates any rule."""
        return any_of(self.faults().values())

    def reasons(self) -> Column:
        """Return the comma-separated reject reasons in rule order, or an empty string for a valid row."""
        return concat_ws(
            ",",
            *[
                when(is_violated, reason)
                for reason, is_violated in self.faults().items()
            ],
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        return df.filter(~self.is_broken())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate any rule, with their `reject_reasons`."""
        return df.filter(self.is_broken()).withColumn(REJECT_REASONS, self.reasons())

    def judged(self, df: DataFrame) -> DataFrame:
        """Return all rows with an `is_invalid` flag and `reject_reasons` (null for valid rows)."""
        return df.withColumns(
            {
                "is_invalid": self.is_broken(),
                REJECT_REASONS: nullif(self.reasons(), lit("")),
            }
        )
