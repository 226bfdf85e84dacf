"""Exact decimal types for monetary amounts, and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, try_divide

PRICE = "decimal(10,2)"
MONEY = "decimal(38,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` decimal type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as `MONEY`, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(number: Column | str) -> Column:
    """Sum a numeric column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(number))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Dividing wide decimals would keep only six places."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def log_scale(number: Column | str) -> Column:
    """Apply ln(1 + x) to reduce skew in counts and revenues. Negative and null inputs are treated as 0."""
    return log1p(greatest(_as_double(number), lit(0.0)))


def _as_double(number: Column | str) -> Column:
    return (col(number) if isinstance(number, str) else number).cast("double")
