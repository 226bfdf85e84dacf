"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    lit,
    make_date,
    month,
    pmod,
    to_date,
    year,
)


def month_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(to_date(date_col), "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, an integer index for cheap grouping, subtraction and sequences."""
    return year(date_col) * 12 + month(date_col) - 1


def month_number_to_label(month_index: Column) -> Column:
    """Format a `month_number` index as `yyyy-MM`."""
    return month_label(
        make_date(floor(month_index / 12), pmod(month_index, lit(12)) + 1, lit(1))
    )


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional wall-clock hours between two timestamp columns."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double") / 3600
