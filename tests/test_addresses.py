"""Test address parsing, cleaning, ZIP matching and routing. All addresses are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from ordermill.functions import text
from ordermill.reports.addresses import suggest_repairs
from ordermill.sources.extract import ADDRESSES
from ordermill.transforms.addresses import (
    clean_addresses,
    enrich_addresses,
    route_addresses,
    zip_lookup,
)
from tests.support import to_multiset, make_df

ZIPS = [
    ("02109", "Boston", "Massachusetts"),
    ("02108", "Boston", "Massachusetts"),
    ("55101", "Saint Paul", "Minnesota"),
    ("80202", "Denver", "Colorado"),
    ("27103", "Winston-Salem", "North Carolina"),
    ("27101", "Winston Salem", "North Carolina"),
    ("95110", "San Jose", "California"),
    ("00001", "Boston", None),
    ("00002", "", "Colorado"),
]

# Input address line, then the expected house number, street and reject reasons.
ADDRESS_LINE_CASES = [
    ("12 oak  STREET", 12, "Oak Street", None),
    ("No. 007, elm ave.", 7, "Elm Ave.", None),
    ("221B north-west lane", 221, "B North-west Lane", None),
    ("Apt 4, 120 Oak St", 4, "120 Oak St", None),
    ("canal street 9", 9, "", None),
    ("\n9\t.\x0bmill\r\nroad\n", 9, "Mill Road", None),
    ("0000000000000000000000042 a", 42, "A", None),
    ("9223372036854775807 a", 2**63 - 1, "A", None),
    ("9223372036854775808 a", None, "A", "no_house_number"),
    ("old mill road", None, "Old Mill Road", "no_house_number"),
    ("8 O'Hara St", 8, "O'hara St", "bad_street_character"),
    ("8 élm st", 8, "Élm st", "bad_street_character"),
    ("8 elm\u0085", 8, "Elm\u0085", "bad_street_character"),
    ("１２ oak", None, "１２ Oak", "no_house_number,bad_street_character"),
    ("1 " + "a " * 3000 + "!", 1, "A " * 3000 + "!", "bad_street_character"),
    ("", None, "", "no_house_number"),
    (None, None, None, "no_house_number"),
]

# Raw city and state, then the expected normalized city, normalized state and ZIP code.
PLACE_CASES = [
    (" BOSTON ", "massachusetts", "Boston", "Massachusetts", "02108"),
    ("st. paul", "MINNESOTA", "St Paul", "Minnesota", None),
    ("den4ver", "Colorado#", "Den Ver", "Colorado", "80202"),
    ("winston-salem", "north_carolina", "Winston-salem", "North Carolina", "27101"),
    ("San José", "California", "San Jos", "California", None),
    ("Denver", "CO", "Denver", "Co", None),
    ("Boston", None, "Boston", None, None),
    ("42", "Colorado", "", "Colorado", None),
]


def route(spark, rows, schema=ADDRESSES.schema):
    zip_lookup_df = zip_lookup(
        make_df(spark, "zip string, city string, state_name string", ZIPS)
    )
    return route_addresses(
        enrich_addresses(make_df(spark, schema, rows), zip_lookup_df)
    )


def test_each_address_line_is_parsed_and_either_accepted_or_rejected(spark):
    rows = [
        (address_id, case[0], "Boston", "Massachusetts", "usa", None)
        for address_id, case in enumerate(ADDRESS_LINE_CASES)
    ]
    accepted_df, rejected_df = route(spark, rows)
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    expected = [
        (address_id, *case[1:]) for address_id, case in enumerate(ADDRESS_LINE_CASES)
    ]
    assert to_multiset(
        combined_df.select("id", "house_number", "street", "reject_reasons")
    ) == to_multiset(expected)
    assert to_multiset(rejected_df.select("addressline", "is_invalid")) == to_multiset(
        (case[0], True) for case in ADDRESS_LINE_CASES if case[3]
    )


def test_normalizes_city_and_state_and_assigns_lowest_zip(spark):
    accepted_df, _ = route(
        spark, [(1, "1 a", city, state, None, None) for city, state, *_ in PLACE_CASES]
    )
    assert to_multiset(
        accepted_df.select("city", "state", "postal_code")
    ) == to_multiset(case[2:] for case in PLACE_CASES)


def test_quarantines_address_with_missing_city(spark):
    accepted_df, rejected_df = route(
        spark, [(1, "12 Oak St", None, "Utah", None, None)]
    )
    assert accepted_df.isEmpty()
    assert rejected_df.first().reject_reasons == "no_city"


def test_suggests_only_repairs_that_pass_validation(spark):
    repairs = {
        ("８ O'Héra St #B", "Boston"): "8 OHera St B",
        ("4\u00a0Pe\u0301n’s Way!", "Boston"): "4 Pens Way",
        ("old mill road", "Boston"): None,
        ("8 élm st", None): None,
        (None, "Boston"): None,
    }
    _, rejected_df = route(
        spark, [(1, line, city, "Utah", None, None) for line, city in repairs]
    )
    expected = to_multiset(
        (line, suggestion) for (line, _), suggestion in repairs.items()
    )
    assert (
        to_multiset(
            suggest_repairs(rejected_df).select("addressline", "suggested_line")
        )
        == expected
    )


def test_unknown_columns_pass_through(spark):
    accepted_df, _ = route(
        spark,
        [(1, "1 a", "x", "y", "z", None, 3)],
        f"{ADDRESSES.schema}, `floor.no` int",
    )
    assert accepted_df.first()["floor.no"] == 3


def test_cleaning_is_idempotent(spark):
    rows = [
        (1, None, city, state, " united\t états ", None)
        for city, state, *_ in PLACE_CASES
    ]
    cleaned_df = clean_addresses(make_df(spark, ADDRESSES.schema, rows)).select(
        "city", "state", "country"
    )
    recleaned_df = cleaned_df.select(
        text.normalize_place_name("city"),
        text.normalize_place_name("state"),
        text.normalize_country_name("country"),
    )
    assert to_multiset(recleaned_df) == to_multiset(cleaned_df)
    assert cleaned_df.filter(col("country") != "UNITED ÉTATS").isEmpty()
