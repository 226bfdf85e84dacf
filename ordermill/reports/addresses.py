"""Address quality reports: ZIP match coverage, duplicate detection, quarantine impact and suggested repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from ordermill.functions import business, text
from ordermill.functions.numbers import sum_money, zero_if_null, total
from ordermill.operators.components import aggregate_by_component
from ordermill.operators.frames import all_of
from ordermill.operators.joins import lookup
from ordermill.operators.similarity import fuzzy_join
from ordermill.operators.validation import REJECT_REASONS
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.sources.scratch import materialize
from ordermill.transforms.addresses import ADDRESS_RULES, PLACE_KEYS, with_place_keys
from ordermill.transforms.customers import get_vip_ids
from ordermill.transforms.kpis import with_revenue

_ADDRESS_KEYS = ("state_key", "city_key", "street_key", "house_number")
_BLOCKING_KEYS = ("state_key", "city_key", "house_number")


def zip_match_coverage(addresses: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Count addresses per state with no ZIP match, a unique match or an ambiguous match."""
    zip_count = zero_if_null("zip_count")

    def count_addresses_if(condition: Column) -> Column:
        return total(when(condition, col("address_rows")))

    return (
        _match_places_to_zips(addresses, zip_lookup)
        .groupBy("state")
        .agg(
            F.sum("address_rows").alias("address_rows"),
            count_addresses_if(zip_count == 0).alias("unmatched_rows"),
            count_addresses_if(zip_count == 1).alias("single_zip_rows"),
            count_addresses_if(zip_count > 1).alias("several_zip_rows"),
            count_if(zip_count == 0).alias("unmatched_cities"),
        )
    )


def suggest_cities(
    addresses: DataFrame, zip_lookup: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each city with no ZIP match, suggest the most similar city name in the same state from the ZIP directory.

    Suggestions must be within `max_distance` edits. Ties are broken alphabetically.
    """
    unmatched = _match_places_to_zips(addresses, zip_lookup).filter(
        col("postal_code").isNull() & all_of(map(text.has_text, PLACE_KEYS))
    )
    unmatched_cities = materialize(
        unmatched.groupBy("state_key", "city_key").agg(
            F.sum("address_rows").alias("address_rows")
        )
    )
    known_cities = materialize(
        zip_lookup.dropna(subset=[*PLACE_KEYS, "postal_code"]).select(*PLACE_KEYS)
    )
    best_matches = (
        fuzzy_join(
            unmatched_cities, known_cities, ["state_key"], "city_key", max_distance
        )
        .groupBy(*PLACE_KEYS)
        .agg(F.min(struct("distance", "match")).alias("nearest"))
    )
    return lookup(unmatched_cities, best_matches, PLACE_KEYS).select(
        *unmatched_cities.columns,
        col("nearest.match").alias("suggested_city_key"),
        col("nearest.distance").alias("edit_distance"),
    )


def duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return addresses stored under multiple ids, one row per id, with the smallest id as `master_id`.

    Addresses are matched on house number, street, city and state, ignoring case, whitespace and punctuation.
    """
    address_keys = _distinct_address_keys(addresses).filter(_has_complete_address_key())
    master_records = address_keys.groupBy(*_ADDRESS_KEYS).agg(
        F.min("id").alias("master_id"), count("*").alias("id_count")
    )
    return lookup(
        address_keys, master_records.filter(col("id_count") > 1), _ADDRESS_KEYS, "inner"
    )


def address_clusters(addresses: DataFrame, max_distance: int = 2) -> DataFrame:
    """Cluster ids for the same physical address using connected components over exact and fuzzy street matches.

    Each id gets a `cluster_id` (the smallest id in its cluster) and a `cluster_size`. Exact duplicates are linked to
    one master record rather than pairwise, and only master records are fuzzy-matched on street.
    """
    address_keys = _distinct_address_keys(addresses)
    master_records = materialize(
        address_keys.filter(_has_complete_address_key())
        .groupBy(*_ADDRESS_KEYS)
        .agg(F.min("id").alias("master_id"))
    )
    exact_edges = lookup(address_keys, master_records, _ADDRESS_KEYS, "inner").select(
        "id", "master_id"
    )

    multi_street_blocks = (
        master_records.groupBy(*_BLOCKING_KEYS).count().filter(col("count") > 1)
    )
    candidates = materialize(
        lookup(master_records, multi_street_blocks, _BLOCKING_KEYS, "left_semi")
    )
    street_matches = fuzzy_join(
        candidates, candidates, _BLOCKING_KEYS, "street_key", max_distance
    )
    right_candidates = candidates.withColumnsRenamed(
        {"street_key": "match", "master_id": "id"}
    )
    fuzzy_edges = lookup(
        lookup(
            street_matches.filter(col("street_key") < col("match")),
            candidates,
            _ADDRESS_KEYS,
            "inner",
        ),
        right_candidates,
        [*_BLOCKING_KEYS, "match"],
        "inner",
    ).select("id", "master_id")

    return aggregate_by_component(
        address_keys.select(col("id").alias("address_id")).distinct(),
        "address_id",
        exact_edges.unionByName(fuzzy_edges),
        F.min("address_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )


def quarantine_impact(
    addresses: DataFrame,
    orders: DataFrame,
    revenue: DataFrame,
    customers: DataFrame,
    policy: BusinessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize the business impact of each address id whose rows are all quarantined, to help prioritize fixes.

    Valid orders for these addresses are excluded from the regional KPIs and classified as Regional even in a capital.
    `coupons_withheld` is the coupon value VIPs lost as a result. `addresses` holds all cleaned addresses, valid or not.
    """
    address_flags = addresses.groupBy(col("id").alias("address_id")).agg(
        bool_and(ADDRESS_RULES.is_broken()).alias("is_blocked"),
        bool_or(business.is_metropolitan("city", policy)).alias("metropolitan"),
    )
    affected_orders = with_revenue(
        lookup(orders, address_flags.filter("is_blocked"), "address_id", "inner"),
        revenue,
    )
    orders_with_vip_flag = lookup(
        affected_orders,
        get_vip_ids(customers).withColumn("vip", lit(True)),
        "customer_id",
    )
    return orders_with_vip_flag.groupBy("address_id").agg(
        count("*").alias("order_count"),
        F.max("order_date").alias("last_order_date"),
        sum_money("order_revenue").alias("revenue"),
        F.sum(business.coupon_amount(col("vip"), col("metropolitan"), policy)).alias(
            "coupons_withheld"
        ),
    )


def suggest_repairs(quarantined: DataFrame) -> DataFrame:
    """Return each quarantined address with a `suggested_line`, set only if normalizing the line makes it valid.

    No rows are released from quarantine: suggestions must be reviewed manually and applied in the source system.
    """
    normalized = quarantined.withColumn(
        "line", text.normalize_address_line("addressline")
    )
    parsed = normalized.withColumns(
        {
            "house_number": text.house_number("line"),
            "street": text.extract_street_name("line"),
        }
    )
    suggestion = when(~ADDRESS_RULES.is_broken(), col("line"))
    return parsed.select(
        "id", "addressline", REJECT_REASONS, suggestion.alias("suggested_line")
    )


def _match_places_to_zips(addresses: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Count `address_rows` per distinct city and state spelling and left-join the counts to `zip_lookup`."""
    place_counts = addresses.groupBy("state", "city").agg(
        count("*").alias("address_rows")
    )
    return lookup(with_place_keys(place_counts), zip_lookup, PLACE_KEYS)


def _distinct_address_keys(addresses: DataFrame) -> DataFrame:
    keyed = with_place_keys(addresses.dropna(subset="id")).withColumn(
        "street_key", text.street_join_key("street")
    )
    return materialize(keyed.select(*_ADDRESS_KEYS, "id").distinct())


def _has_complete_address_key() -> Column:
    return all_of(text.has_text(key) for key in (*PLACE_KEYS, "street_key"))
