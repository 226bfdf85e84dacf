"""Read and write the ZIP code directory as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_zip_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file or directory with all columns as strings, to preserve leading zeros in ZIP codes.

    Quoted fields may contain commas, quotes and line breaks. Empty fields are read as null.
    """
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, inferSchema=False).csv(
        location
    )
    return df.select(*[nullif(df[name], lit("")).alias(name) for name in df.columns])


def write_zip_csv(zips_df: DataFrame, location: str) -> None:
    """Write the ZIP code directory to a new location in the format that `read_zip_csv` expects."""
    zips_df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(location)
