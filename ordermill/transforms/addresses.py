"""Address transforms: parse the address line, standardise place names, look up the ZIP code and validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from ordermill.functions import text
from ordermill.operators.conform import conform, move_columns_first
from ordermill.operators.joins import lookup
from ordermill.operators.validation import ValidationRules

PLACE_KEYS = ("city_key", "state_key")

# A street may contain ASCII letters and digits, spaces, periods, commas and hyphens. A city needs no such rule, because
# cleaning has already removed every other character from it.
ADDRESS_RULES = ValidationRules(
    {
        "no_house_number": "house_number IS NULL",
        "bad_street_character": r"street NOT RLIKE r'^[\p{Alnum} .,-]*\z'",
        "no_city": "city IS NULL",
    }
)

_SILVER_COLUMNS = (
    "id",
    "house_number",
    "street",
    "city",
    "state",
    "country",
    "postal_code",
    "created_on",
)


def clean_addresses(raw_df: DataFrame) -> DataFrame:
    """Parse house number and street, and standardise city, state and country. Retains the original `addressline`."""
    columns = {
        "id": col("id"),
        "house_number": text.house_number("addressline"),
        "street": text.extract_street_name("addressline"),
        "city": text.normalize_place_name("city"),
        "state": text.normalize_place_name("state"),
        "country": text.normalize_country_name("country"),
        "created_on": col("createdOn"),
    }
    return conform(raw_df, columns, replaces=["createdOn"])


def with_place_keys(addresses: DataFrame) -> DataFrame:
    """Add the ZIP lookup join keys, `city_key` and `state_key`, to cleaned addresses."""
    return addresses.withColumns(
        {
            "city_key": text.place_join_key("city"),
            "state_key": text.place_join_key("state"),
        }
    )


def clean_zips(zips: DataFrame) -> DataFrame:
    """Convert empty ZIP, city and state values to null, and replace city and state names with join keys."""
    zip_code, city, state = (
        nullif(col(name), lit("")) for name in ("zip", "city", "state_name")
    )
    columns = {
        "zip": zip_code,
        "city_key": text.place_join_key(city),
        "state_key": text.place_join_key(state),
    }
    return conform(zips, columns, replaces=["city", "state_name"])


def zip_lookup(zips: DataFrame) -> DataFrame:
    """Build a lookup table with one row per city and state, so joining to it never duplicates addresses.

    `postal_code` is the city's smallest ZIP, which keeps reruns deterministic. It identifies the city rather than the
    street whenever `zip_count` is above 1.
    """
    distinct_zips = clean_zips(zips).select(*PLACE_KEYS, "zip").distinct()
    return distinct_zips.groupBy(*PLACE_KEYS).agg(
        F.min("zip").alias("postal_code"), count("zip").alias("zip_count")
    )


def attach_postal_code(addresses: DataFrame, zip_lookup_df: DataFrame) -> DataFrame:
    """Add `postal_code` to cleaned addresses from a `zip_lookup` table; null if the city and state have no match."""
    joined_df = lookup(
        with_place_keys(addresses),
        zip_lookup_df.select(*PLACE_KEYS, "postal_code"),
        PLACE_KEYS,
    )
    return move_columns_first(joined_df.drop(*PLACE_KEYS), _SILVER_COLUMNS)


def enrich_addresses(raw_df: DataFrame, zip_lookup_df: DataFrame) -> DataFrame:
    """Clean raw addresses and add ZIP codes from a `zip_lookup` table."""
    return attach_postal_code(clean_addresses(raw_df), zip_lookup_df)


def route_addresses(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched addresses into silver and quarantine rows. Both outputs scan the input, so materialize it first.

    Every input row appears in exactly one output. Quarantine rows keep the original address line and list their
    validation errors for manual correction.
    """
    return (
        ADDRESS_RULES.accepted(enriched).drop("addressline"),
        ADDRESS_RULES.rejected(enriched.withColumn("is_invalid", lit(True))),
    )
